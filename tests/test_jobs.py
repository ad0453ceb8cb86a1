"""Reports, checked writes and views on small tables built here.

Names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytables.contracts import COMPANY, CREDIT_CARD, PAYMENT_SCHEMA
from paytables.plans import loads, maintenance, views
from paytables.sources import TableStore, WriteRefused

T0 = dt.datetime(2020, 5, 1, 10, 0, 0)


def _payments(spark, rows):
    full = [
        (i, card, co, user, 0.0, 0.0, ts, None if amt is None else Decimal(amt), dec)
        for i, card, co, user, ts, amt, dec in rows
    ]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def _companies(spark, rows):
    return spark.createDataFrame(rows, COMPANY.schema)


@pytest.fixture()
def small(spark):
    company = _companies(
        spark,
        [
            ("b-1", "Alpha", "1", "Germany", None),
            ("b-2", None, "2", "Germany", None),
            ("b-3", "Gamma", "3", "germany", None),
            ("b-4", "Target Co", "4", "Germany", None),
            ("b-5", "Idle", "5", "France", None),
        ],
    )
    payment = _payments(
        spark,
        [
            ("t1", "c1", "b-1", 1, T0, "10.00", 0),
            ("t1", "c1", "b-1", 1, T0, "10.00", 0),
            ("t2", "c1", "b-2", 1, T0, "20.00", 1),
            ("t3", "c2", "b-3", 2, None, None, None),
            ("t4", "c2", "b-4", None, T0, "5.00", 0),
            ("t5", "c9", "b-9", 7, T0, "999.00", 0),
        ],
    )
    return payment, company


def test_marketing_view_counts_only_approved_and_refreshes(spark, small, tmp_path):
    payment, company = small
    store = TableStore(spark, str(tmp_path / "store"))
    store.overwrite("payment", payment)
    store.overwrite("company", company)
    views.define_views(store)
    first = {r.Company_Name: r.Average for r in spark.table(views.MARKETING_VIEW).collect()}
    assert first == {"Alpha": 10.0, "Target Co": 5.0}
    store.append("payment", _payments(spark, [("t8", "c1", "b-1", 1, T0, "20.01", 0)]))
    second = {r.Company_Name: r.Average for r in spark.table(views.MARKETING_VIEW).collect()}
    assert second["Alpha"] == 13.337


def test_refused_load_writes_nothing_and_keeps_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    good = spark.createDataFrame([("b-1", "A", None, None, None)], COMPANY.schema)
    store.overwrite("company", good)
    bad = spark.createDataFrame(
        [("b-1", "A", None, None, None), ("b-1", "B", None, None, None)], COMPANY.schema
    )
    with pytest.raises(WriteRefused):
        loads.load_keyed(store, "company", bad, "company")
    assert store.read("company").collect() == good.collect()


def test_card_migration_refuses_while_violations_exist(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    cards = spark.createDataFrame(
        [
            ("CcU-1", "ES00", "1111", "1234", "083", "09/24/16"),
            ("CcU-2", "ES01", "2222", "12345", "abc", "02/30/16"),
        ],
        CREDIT_CARD.schema,
    )
    store.overwrite("credit_card", cards)
    result = maintenance.card_migration(store)
    found = sorted((r.id, r.column_name) for r in result.side["violations"].collect())
    assert found == [("CcU-2", "cvv"), ("CcU-2", "expiring_date"), ("CcU-2", "pin")]
    assert result.counts["written"] == 0
    assert store.read("credit_card").columns == CREDIT_CARD.columns
    fixed = cards.where(F.col("id") == "CcU-1")
    store.overwrite("credit_card", fixed)
    done = maintenance.card_migration(store)
    assert done.counts["written"] == 1
    row = store.read("credit_card").collect()[0]
    assert (row.cvv, row.expiring_date, row.fecha_actual) == (83, "2016-09-24", None)


def test_pan_drop_fails_without_the_column(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.overwrite("credit_card", spark.createDataFrame([("CcU-1", "ES")], "id string, iban string"))
    with pytest.raises(KeyError):
        maintenance.card_pan_drop(store)


def test_day_export_reads_one_day_and_reruns_only_some_days(spark, tmp_path):
    d1, d2 = dt.datetime(2020, 5, 1, 8), dt.datetime(2020, 5, 2, 9)
    store = TableStore(spark, str(tmp_path / "store"))
    store.overwrite(
        "payment",
        _payments(
            spark,
            [("t1", "c1", "b-1", 1, d1, "1.00", 0), ("t2", "c1", "b-1", 1, d2, "2.00", 0),
             ("t3", "c1", "b-1", 1, None, "3.00", 0)],
        ),
    )
    target = str(tmp_path / "by_day")
    table, _ = maintenance.payment_by_day_export(store, path=target)
    assert table.count() == 3
    day1 = spark.read.parquet(f"{target}/day=2020-05-01")
    assert [r.id for r in day1.collect()] == ["t1"]
    store.overwrite("payment", _payments(spark, [("t9", "c1", "b-1", 1, d2, "9.00", 0)]))
    table, _ = maintenance.payment_by_day_export(store, days=[d2.date()], path=target)
    got = sorted((r.id, r.day) for r in table.collect())
    assert got == [("t1", d1.date()), ("t3", None), ("t9", d2.date())]
