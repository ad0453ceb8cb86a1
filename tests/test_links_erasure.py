"""Declared links, purged versions and impossible travel on small tables built here.

Ids, card numbers and places below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paytables.contracts import CARD_USER, COMPANY, CREDIT_CARD, PAYMENT_CANCEL, PAYMENT_SCHEMA
from paytables.plans import erasure, links, travel
from paytables.sources import TableStore, WriteRefused

T0 = dt.datetime(2022, 3, 4, 12)


def _pay(spark, rows):
    full = [(i, card, co, user, lat, lon, ts, Decimal("1.00"), 0) for i, card, co, user, lat, lon, ts in rows]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def _cards(spark, ids):
    return spark.createDataFrame([(i, "ES", "4000", "1234", "123", "1/2/22") for i in ids], CREDIT_CARD.schema)


def test_links_add_parents_and_refuse_orphans(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.overwrite("payment", _pay(spark, [
        ("t1", "c1", "b-1", 7, 0.0, 0.0, T0), ("t2", "c9", "b-2", 8, 0.0, 0.0, T0),
        ("t2", "c9", "b-2", 8, 0.0, 0.0, T0), ("t3", None, None, None, 0.0, 0.0, T0),
    ]))
    store.overwrite("credit_card", _cards(spark, ["c1"]))
    store.overwrite("card_user", spark.createDataFrame([("007", "N", "S", None)], CARD_USER.schema))
    store.overwrite("company", spark.createDataFrame([("b-1", "A", None, None, None)], COMPANY.schema))
    got = {r.column_name: tuple(r)[2:] for r in links.declare_payment_links(store).collect()}
    assert got == {"credit_card_id": (0, 2, False), "user_id": (1, 0, True), "company_id": (1, 0, True)}
    assert store.read("payment_links_credit_card_id").count() == 2

    before = sorted(store.read("payment").collect(), key=str)
    with pytest.raises(WriteRefused):
        store.append("payment", _pay(spark, [("t4", "c1", "b-3", 7, 0.0, 0.0, T0)]))
    with pytest.raises(WriteRefused):
        store.overwrite("company", store.read("company").where("id = 'b-1'"))
    assert sorted(store.read("payment").collect(), key=str) == before
    assert store.read("company").count() == 2
    store.append("payment", _pay(spark, [("t4", "c8", "b-2", 7, 0.0, 0.0, T0)]))
    again = links.declare_payment_links(store).collect()
    assert sum(r.parents_added for r in again) == 0


def test_a_negative_user_gets_one_parent_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.overwrite("payment", _pay(spark, [("t1", "c1", "b-1", -5, 0.0, 0.0, T0)]))
    store.overwrite("credit_card", _cards(spark, ["c1"]))
    store.overwrite("card_user", spark.createDataFrame([], CARD_USER.schema))
    store.overwrite("company", spark.createDataFrame([("b-1", "A", None, None, None)], COMPANY.schema))
    runs = [{r.column_name: tuple(r)[2:] for r in links.declare_payment_links(store).collect()} for _ in range(2)]
    assert [run["user_id"] for run in runs] == [(1, 1, False), (0, 1, False)]


def test_purge_leaves_no_card_number_and_no_deleted_payment(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _cards(spark, ["c1", "c2"]).write.parquet(feed)
    store = TableStore(spark, str(tmp_path / "store"))
    store.adopt("credit_card", feed, CREDIT_CARD.schema)
    store.overwrite("credit_card", store.read("credit_card"))
    rows = [("t1", "c1", "b-1", 1, 0.0, 0.0, T0), ("t2", "c1", "b-1", 1, 0.0, 0.0, T0)]
    store.overwrite("payment", _pay(spark, rows))
    store.append("payment", _pay(spark, [("t3", "c1", "b-1", 1, 0.0, 0.0, T0)]))
    store.overwrite("payment_cancel", spark.createDataFrame(
        [("t1", *[None] * (len(PAYMENT_CANCEL.schema) - 1))], PAYMENT_CANCEL.schema))
    got = sorted(tuple(r) for r in erasure.removed_data_purge(store).collect())
    assert got == [("credit_card", 2, 2, 0), ("payment", 2, 1, 0)]
    everything = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True)
    assert "pan" not in everything.parquet(f"{store.root}/credit_card").columns
    assert sorted(r.id for r in everything.parquet(f"{store.root}/payment").collect()) == ["t2", "t3"]
    assert spark.read.parquet(feed).where("pan = '4000'").count() == 2


def test_impossible_travel_compares_neighbours_within_and_across_days(spark):
    hour = dt.timedelta(hours=1)
    payment = _pay(spark, [
        ("a", "c1", "b", 1, 0.0, 0.0, T0),
        ("a", "c1", "b", 1, 0.0, 0.0, T0),  # a copy counts once
        ("b", "c1", "b", 1, 0.0, 90.0, T0 + hour),
        ("c", "c1", "b", 1, 0.0, 0.0, T0 + 13 * hour),  # the next day, 834 km/h
        ("d", "c1", "b", 1, 0.0, 20.0, T0 + 14 * hour),
        ("e", "c2", "b", 1, 0.0, 0.0, T0 + 11 * hour),
        ("f", "c2", "b", 1, 0.0, 180.0, T0 + 13 * hour),  # across midnight
        ("g", "c2", "b", 1, float("nan"), 0.0, T0 + 13 * hour),
        ("h", None, "b", 1, 0.0, 0.0, T0),
    ])
    got = sorted(travel.impossible_travel(payment).collect(), key=lambda r: r.id)
    assert [(r.previous_id, r.id, r.hours) for r in got] == [("a", "b", 1.0), ("c", "d", 1.0), ("e", "f", 2.0)]
    assert got[0].distance_km == pytest.approx(10007.543, abs=0.01)
