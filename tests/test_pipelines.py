"""Multi-step jobs on small tables built here: refusals stop later steps,
rejected rows carry their reason, side lists are complete.

Ids, names and IBANs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paytables.contracts import CARD_FIX, CARD_USER, COMPANY, CREDIT_CARD, PAYMENT_SCHEMA
from paytables.plans import loads, maintenance
from paytables.sources import TableStore, WriteRefused

T0 = dt.datetime(2021, 3, 4, 5, 6, 7)


def _pay(spark, rows):
    return spark.createDataFrame(
        [(i, card, co, user, 1.0, 2.0, T0, Decimal("10.00"), 0) for i, card, co, user in rows],
        PAYMENT_SCHEMA,
    )


def _cards(spark, rows):
    return spark.createDataFrame(rows, CREDIT_CARD.schema)


def _store(spark, tmp_path, **tables):
    store = TableStore(spark, str(tmp_path / "store"))
    for name, df in tables.items():
        store.overwrite(name, df)
    return store


def test_full_refresh_stops_after_a_refused_load(spark, tmp_path):
    company = spark.createDataFrame([("b-1", "A", None, None, None)], COMPANY.schema)
    users = spark.createDataFrame([("1", "N", "S", None), ("1", "M", "T", None)], CARD_USER.schema)
    store = _store(
        spark,
        tmp_path,
        company_feed=company,
        user_feed=users,
        credit_card=_cards(spark, [("c1", "ES", "1", "1234", "123", "1/2/22")]),
        payment=_pay(spark, [("t1", "c1", "b-1", 1)]),
    )
    results, _ = loads.full_refresh(store)
    assert [(r.table, r.rows_written) for r in results] == [("company", 1), ("user", 0)]
    assert not store.has("transaction")


def test_record_transactions_rejects_with_reasons_and_adds_parents_first(spark, tmp_path):
    store = _store(
        spark,
        tmp_path,
        payment=_pay(spark, [("old", "c1", "b-1", 1)]),
        payment_batch=_pay(
            spark,
            [("old", "c1", "b-1", 1), ("new", "c2", "b-9", 1), ("new", "c2", "b-9", 1),
             ("twin", "c1", "b-1", 1), ("twin", "c1", "b-2", 1), ("lost", "c7", "b-1", 1)],
        ),
        credit_card=_cards(spark, [("c1", "ES", "1", "1234", "123", "1/2/22")]),
        card_batch=_cards(spark, [("c2", "FR", "2", "4321", "321", "3/4/25")] * 2),
        company=spark.createDataFrame([("b-1", "A", None, None, None)], COMPANY.schema),
    )
    result = maintenance.record_transactions(store)
    assert [r.id for r in result.table.collect()] == ["new"]
    rejected = result.side["rejected"].select("id", "reason").distinct().collect()
    reasons = sorted((r.id, r.reason) for r in rejected)
    assert reasons == [("lost", "unknown card"), ("old", "id exists"), ("twin", "id has differing rows")]
    assert sorted(r.id for r in store.read("credit_card").collect()) == ["c1", "c2"]
    companies = sorted((r.id, r.company_name) for r in store.read("company").collect())
    assert companies == [("b-1", "A"), ("b-9", None)]
    assert result.side["card_link"].isEmpty() and result.side["company_link"].isEmpty()
    assert result.counts == {"cards": 1, "companies": 1, "transactions": 1}


def test_iban_correction_takes_the_latest_and_lists_unknown_cards(spark, tmp_path):
    t1, t2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    store = _store(
        spark,
        tmp_path,
        credit_card=_cards(
            spark,
            [("c1", "OLD1", "1", "1234", "123", "1/2/22"), ("c2", "OLD2", "2", "1234", "123", "1/2/22")],
        ),
        card_fix=spark.createDataFrame(
            [("c1", "A", t1), ("c1", "B", t2), ("c1", "C", t2), ("c2", None, t2), ("zz", "Z", t1)],
            CARD_FIX.schema,
        ),
    )
    result = maintenance.card_iban_correction(store)
    assert sorted((r.id, r.iban) for r in result.table.collect()) == [("c1", "C"), ("c2", "OLD2")]
    assert [r.card_id for r in result.side["unknown_cards"].collect()] == ["zz"]


def test_schema_upgrade_refuses_users_that_convert_to_the_same_id(spark, tmp_path):
    store = _store(
        spark,
        tmp_path,
        card_user=spark.createDataFrame([("7", "A", "B", None), ("007", "C", "D", None)], CARD_USER.schema),
        payment=_pay(spark, [("t1", "c1", "b-1", 7)]),
        company=spark.createDataFrame([("b-1", "A", None, None, "w")], COMPANY.schema),
        credit_card=_cards(spark, [("c1", "ES", "1", "1234", "123", "1/2/22")]),
    )
    with pytest.raises(WriteRefused):
        maintenance.schema_upgrade(store)
    assert not store.has("data_user")


def test_card_onboarding_refuses_a_null_required_value_and_keeps_nothing(spark, tmp_path):
    feed = _cards(
        spark,
        [("c1", "ES", "1", "1234", "123", "1/2/22"), ("c2", "ES", None, "1234", "123", "02/30/22")],
    )
    store = _store(spark, tmp_path)
    with pytest.raises(WriteRefused) as refused:
        loads.onboard_cards(store, feed)
    assert [(r.column_name, r.null_count) for r in refused.value.violations.collect()] == [("pan", 1)]
    assert not store.has("credit_card")
    ok = loads.onboard_cards(store, feed.fillna({"pan": "2"}))
    assert ok.rows_written == 2
    assert [r.id for r in ok.side["unparseable_expiry"].collect()] == ["c2"]
