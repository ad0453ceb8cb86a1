"""Reports and repairs over small tables built by hand, with their expected rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytables.contracts import CARD_USER, COMPANY, CREDIT_CARD, PAYMENT_SCHEMA
from paytables.plans import analytics, checks, loads, maintenance, views
from paytables.sources import TableStore, WriteRefused
from paytables.streaming import feeds

DAY = dt.datetime(2018, 7, 20, 10, 0)


def payments(spark, *rows):
    """Rows of (id, company, amount, time); the rest is the same for all."""
    full = [(i, "c1", c, 1, 1.0, 2.0, t, None if a is None else Decimal(a), 0) for i, c, a, t in rows]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


@pytest.fixture(scope="module")
def companies(spark):
    rows = [
        ("a", "Named", "1", "Spain", None), ("b", "Peer", "2", "Spain", None), ("c", None, "3", "Spain", None),
        ("d", "Abroad", "4", "Italy", None), ("e", "Idle", "5", None, None), ("f", "Peer", "6", None, None),
    ]
    return spark.createDataFrame(rows, COMPANY.schema)


@pytest.fixture(scope="module")
def sales(spark):
    return payments(
        spark, ("1", "a", "350", DAY), ("2", "b", "400", DAY), ("3", "b", "400.01", DAY), ("4", "c", "360", DAY),
        ("5", "d", "370", None), ("6", None, "380", DAY), ("7", "unknown", "390", DAY), ("8", "f", None, DAY),
        ("8", "f", None, DAY), ("9", "d", "355", DAY + dt.timedelta(days=1)),
    )


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_outliers_among_payments_without_a_company(spark):
    rows = [(str(i), None, "10", DAY) for i in range(30)] + [("high", None, "9000", DAY)]
    assert ids(analytics.amount_outliers_by_company(payments(spark, *rows))) == ["high"]


def test_digest_tells_microseconds_apart(spark):
    rows = payments(spark, ("1", "a", "5", DAY), ("1", "a", "5", DAY.replace(microsecond=1)), ("1", "a", "5", DAY))
    assert rows.select(feeds.row_digest(rows.columns)).distinct().count() == 2


def test_phone_formats(spark):
    phones = ["01 234 567 89", "+17 23456789", "012-345-6789", None, "", "012-345-6789\n", " 01 234 567 89", "٠1 234 567 89"]
    rows = spark.createDataFrame([(str(i), "n", p, "c", None) for i, p in enumerate(phones)], COMPANY.schema)
    assert ids(checks.company_phone_formats(rows, rows.limit(0))) == ["4", "5", "6", "7"]


def test_rerun_empties_a_day_whose_payments_are_gone(spark, tmp_path):
    store, target = TableStore.for_session(spark), str(tmp_path / "days")
    later = DAY + dt.timedelta(days=1)
    rows = payments(spark, ("1", "a", "5", DAY), ("2", "a", "5", later), ("3", "a", "5", None))
    store.overwrite("payment", rows)
    maintenance.payment_by_day_export(store, path=target)
    store.overwrite("payment", rows.where("id = '2'"))
    table, _ = maintenance.payment_by_day_export(store, days=[DAY.date(), None], path=target)
    assert ids(table) == ["2"]


def test_load_sets_conflicts_aside_and_refuses_null_ids(spark):
    store = TableStore.for_session(spark)
    rows = payments(spark, ("1", "a", "5", DAY), ("1", "a", "5", DAY), ("2", "a", "5", DAY), ("2", "a", "6", DAY))
    result = loads.load_payments(store, rows)
    assert (result.rows_read, result.rows_written, result.rows_set_aside) == (rows.count(), 1, 2)
    with pytest.raises(WriteRefused):
        loads.load_payments(store, rows.withColumn("id", F.lit(None).cast("string")))


def test_upsert_stores_conflicting_rows(spark):
    store = TableStore.for_session(spark)
    store.overwrite("payment", payments(spark, ("1", "a", "5", DAY)))
    store.overwrite("payment_batch", payments(spark, ("2", "a", "5", DAY), ("2", "a", "6", DAY), ("1", "a", "7", DAY)))
    maintenance.payment_upsert(store)
    assert ids(store.read("payment_upsert_batch_conflicts")) == ["2", "2"]
    assert [r.amount for r in store.read("payment").collect()] == [Decimal(7)]


def test_a_missing_id_is_a_broken_key(spark, sales):
    rows = sales.where("id IN ('1', '8')").unionByName(payments(spark, (None, "a", "1", DAY)))
    found = {r.id: (r.row_count, r.distinct_rows) for r in checks.payment_duplicate_keys(rows).collect()}
    assert found == {"8": (2, 1), None: (1, 1)}


def test_technical_report_joins_three_parents(spark, sales, companies):
    users = spark.createDataFrame([("1", "Ada", "Roe", None)], CARD_USER.schema)
    cards = spark.createDataFrame([("c1", "ES1", "4", "1", "1", "1/1/20")], CREDIT_CARD.schema)
    found = [tuple(r) for r in views.technical_report(sales, users, cards, companies).collect()]
    assert len(found) == 8 and found[0] == ("9", "Ada", "Roe", "ES1", "Abroad")
    assert "7" not in {r[0] for r in found} and found == sorted(found, key=lambda r: r[0], reverse=True)
