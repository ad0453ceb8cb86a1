"""Marketing jobs and table upkeep, on small tables built here and on the given ones.

Names, ids and amounts built below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytables.contracts import COMPANY, PAYMENT_SCHEMA
from paytables.plans import marketing, model, upkeep
from paytables.sources import TableStore, read_tables
from tests.conftest import sf_dir

T0 = dt.datetime(2020, 5, 1, 10)


def _payments(spark, rows):
    full = [
        (str(i), None, company, user, lat, 0.0, time, None if amount is None else Decimal(amount), 0)
        for i, (company, user, lat, time, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


@pytest.fixture()
def small(spark):
    company = spark.createDataFrame(
        [
            ("a", " Éxample ", "1", "Spain", None),
            ("b", None, "2", "spain ", None),
            ("c", "Other", None, "SPAIN", None),
            ("d", "Other", None, "France", None),
            ("e", "Idle", None, "Spain", None),
            ("f", "No country", None, None, None),
        ],
        COMPANY.schema,
    )
    payment = _payments(spark, [
        ("a", 1, 0.0, T0, 5), ("a", 2, 0.0, T0, 5), ("a", None, 0.0, T0, 5),
        ("b", 1, 91.0, None, 3), ("b", 1, 0.0, T0, None), ("b", None, None, T0, 2), ("b", 3, 0.0, T0, 1),
        ("c", 3, 0.0, dt.datetime(2001, 1, 1), None), ("d", 1, 0.0, T0, 1), ("f", 1, 0.0, T0, 1),
    ])
    return payment, company


def test_rivals(small):
    payment, company = small
    got = {r.company_id: tuple(r)[4:] for r in marketing.campaign_rivals(payment, company, "example").collect()}
    assert got == {"b": (4, Decimal(6), 1), "c": (1, None, 0), "e": (0, None, 0)}
    assert marketing.campaign_rivals(payment, company, "nobody").isEmpty()
    with pytest.raises(ValueError):
        marketing.campaign_rivals(payment, company, "OTHER")


def test_share_below(spark):
    values = [3.0, 1.0, 1.0, 2.0, 3.0, 9.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: r.v_share for r in marketing.share_below(rows, "v").collect()}
    assert got == {v: sum(w < v for w in values) / len(values) for v in values}


@pytest.mark.parametrize("sf", ["sf0.1", "sf0.001", "odd"])
def test_segments_are_near_their_centres(spark, sf):
    tables = read_tables(spark, sf_dir(sf), "payment", "company")
    rows = marketing.company_segments(*tables).collect()
    below = [
        {v: sum(r[m] < v for r in rows) / len(rows) for v in {r[m] for r in rows}} for m in marketing.MEASURES
    ]
    groups = defaultdict(list)
    for r in rows:
        groups[r.segment].append([below[i][r[m]] for i, m in enumerate(marketing.MEASURES)])
    centres = {s: [sum(axis) / len(axis) for axis in zip(*points)] for s, points in groups.items()}

    def far(point, segment):
        return sum((a - b) ** 2 for a, b in zip(point, centres[segment]))

    wrong = sum(far(p, s) > min(far(p, t) for t in centres) + 1e-12 for s, ps in groups.items() for p in ps)
    assert set(groups) == {1, 2, 3, 4, 5} and wrong <= len(rows) / 100
    assert sorted(rows) == sorted(marketing.company_segments(*tables).collect())


def test_forecast(spark):
    times = [(2020, 2)] * 4 + [(2019, 11)] * 24 + [(2017, 11)] * 7 + [(2019, 12)]
    payment = _payments(spark, [("a", 1, 0.0, dt.datetime(y, m, 3), 1) for y, m in times] + [("b", 1, 0.0, None, 1)])
    got = sorted(tuple(r) for r in marketing.company_volume_forecast(payment).collect())
    assert got == [
        ("a", dt.date(2019, 12, 1), 24 / 12 , 1),
        ("a", dt.date(2020, 1, 1), 24 / 12, 0),
        ("a", dt.date(2020, 2, 1), 24 / 12, 4),
        *[("a", dt.date(2020, m, 1), 29 / 12, None) for m in (3, 4, 5)],
    ]
    assert marketing.company_volume_forecast(payment.limit(0)).isEmpty()


def test_forecast_follows_growth_and_season(spark):
    """Some companies double in half a year, the others don't; all sell twice as much each December."""
    rows = []
    for month in range(60):  # the last is December 2024
        at = dt.datetime(2020 + month // 12, month % 12 + 1, 5)
        busy = 2 if at.month == 12 else 1
        rows += [(at, f"flat{i}", 20 * busy) for i in range(8)]
        rows += [(at, f"up{i}", round(busy * 4 * 2 ** (max(month - 36, 0) / 6))) for i in range(8)]
    table = spark.createDataFrame(rows, "timestamp timestamp_ntz, company_id string, n int")
    payment = table.selectExpr("timestamp", "company_id", "explode(sequence(1, n))")
    found = {(r.company_id, r.month): r for r in marketing.company_volume_forecast(payment).collect()}
    counts = {(c, t.date().replace(day=1)): n for t, c, n in rows}
    error = plain = 0
    for (company, month), row in found.items():
        if row.actual_tx is not None:
            assert row.actual_tx == counts[company, month]
            before = [n for (c, m), n in counts.items() if c == company and dt.date(2023, 10, 1) <= m < dt.date(2024, 10, 1)]
            error += (row.expected_tx - row.actual_tx) ** 2
            plain += (sum(before) / 12 - row.actual_tx) ** 2
    assert error < plain / 3
    december, march = (found["flat1", month].expected_tx for month in (dt.date(2024, 12, 1), dt.date(2025, 3, 1)))
    assert december > 1.5 * march and found["up1", dt.date(2025, 3, 1)].expected_tx > 60


def test_company_cleanup(spark, small):
    store = TableStore.for_session(spark)
    for name, rows in zip(("payment", "company"), small):
        store.overwrite(name, rows)
    result = upkeep.company_table_cleanup(store)
    # Three spellings, one company each: the smallest wins.
    assert {r.id: r.country for r in result.table.collect()} == {
        "a": "SPAIN", "b": "SPAIN", "c": "SPAIN", "d": "France", "f": None
    }
    assert [r.id for r in result.side["removed"].collect()] == ["e"]
    assert {tuple(r) for r in result.side["countries"].collect()} == {("Spain", "SPAIN"), ("spain ", "SPAIN")}
    before = Counter(result.table.collect())
    assert Counter(upkeep.company_table_cleanup(store).table.collect()) == before


def test_changes_by_condition_rewrite_only_segments_they_hit(spark, small):
    payment, _ = small
    store = TableStore.for_session(spark)
    store.overwrite("payment", payment.where("company_id = 'a'"))
    store.append("payment", payment.where("company_id != 'a'"))
    untouched = store.paths("payment")[0]
    assert upkeep.coordinate_repair(store).counts == {"changed": 1}
    assert upkeep.payment_retention(store).counts == {"removed": 1}
    assert untouched in store.paths("payment")
    left = store.read("payment")
    assert left.count() == 9 and left.where(F.col("lat") > 90).isEmpty()


def test_decline_model_finds_bursts(spark):
    """Made-up payments: on every fifth day, all but the first are declined."""
    rows = [
        (f"{day}-{i}", None, f"c{day % 3}", 1, 0.0, 0.0,
         dt.datetime(2022, 9, 1, 8) + dt.timedelta(days=day, minutes=i), Decimal(10), int(day % 5 == 0 and i > 0))
        for day in range(240) for i in range(8)
    ]
    payment = spark.createDataFrame(rows + rows[:50], PAYMENT_SCHEMA)
    company, cards = read_tables(spark, sf_dir("sf0.001"), "company", "credit_card")
    scored = model.decline_risk_model(payment, company, cards)
    assert scored.count() == sum(r[6] >= dt.datetime(2023, 1, 1) for r in rows)
    assert model.held_out_auc(scored) > 0.85
