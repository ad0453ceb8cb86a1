"""Column profiles: stored order, Spark type names, flags and NULL counts."""

from __future__ import annotations

import pytest

from paytables.plans import profile
from tests.conftest import duck_connect, sf_dir

PAYMENT_TYPES = [
    ("id", "string"),
    ("credit_card_id", "string"),
    ("company_id", "string"),
    ("user_id", "bigint"),
    ("lat", "double"),
    ("longitude", "double"),
    ("timestamp", "timestamp_ntz"),
    ("amount", "decimal(10,2)"),
    ("declined", "tinyint"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_columns_match_the_tables(spark, sf):
    folder = sf_dir(sf)
    rows = profile.run_profile_columns(spark, folder).collect()
    con = duck_connect(folder)
    for r in rows:
        nulls = con.execute(
            f'SELECT count(*) - count("{r.column_name}") FROM {r.table_name}'
        ).fetchone()[0]
        assert r.null_count == nulls, (r.table_name, r.column_name)
        assert r.is_key == (r.column_name == "id")
        assert r.is_required == (r.table_name == "credit_card" or r.column_name == "id")
    payment = sorted((r.ordinal_position, r.column_name, r.data_type) for r in rows if r.table_name == "payment")
    assert [(c, t) for _, c, t in payment] == PAYMENT_TYPES
    assert [p for p, _, _ in payment] == list(range(1, 10))
    assert {r.table_name for r in rows} == {"company", "credit_card", "card_user", "payment"}
