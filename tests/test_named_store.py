"""Stored tables found again by name, and runs that go on from the day before.

Ids and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from pathlib import Path

import pytest

from paytables.contracts import CARD_FIX, CARD_USER, COMPANY, CREDIT_CARD, PAYMENT_CANCEL, PAYMENT_SCHEMA
from paytables.plans import links, replay
from paytables.sources import TableStore, WriteRefused

T0 = dt.datetime(2025, 1, 1, 8)


def payments(spark, *ids):
    return spark.createDataFrame([(i, "c1", "b-1", 7, None, None, T0, Decimal(1), 0) for i in ids], PAYMENT_SCHEMA)


def cards(spark, *ids):
    return spark.createDataFrame([(i, f"iban's {i}", "4", "1", "1", "1/2/22") for i in ids], CREDIT_CARD.schema)


def new_name() -> str:
    return f"shop_{uuid.uuid4().hex[:8]}"


def test_another_session_finds_tables_and_links(spark):
    name = new_name()
    store = TableStore.named(spark, name)
    store.overwrite("payment", payments(spark, "t1"))
    store.append("payment", payments(spark, "t2"))
    store.overwrite("credit_card", cards(spark, "c1"))
    store.overwrite("card_user", spark.createDataFrame([("7", "N", "S", None)], CARD_USER.schema))
    store.overwrite("company", spark.createDataFrame([("b-1", "A", None, None, None)], COMPANY.schema))
    links.declare_payment_links(store)

    later = spark.newSession()
    assert sorted(r.id for r in later.table(f"{name}.payment").collect()) == ["t1", "t2"]
    again = TableStore.named(later, name, links.PAYMENT_LINKS)
    assert again.read("payment").schema == store.read("payment").schema and len(again.links) == 3
    with pytest.raises(WriteRefused):
        again.overwrite("credit_card", cards(later, "c2"))
    # Only the segment that holds the payment is rewritten, also one of an earlier session.
    wanted = later.createDataFrame([("t2",)], "id string")
    touched = again.segments_holding("payment", "id", wanted)
    assert len(touched) == 1
    again.rewrite_segments("payment", touched, lambda rows: rows.where("id != 't2'"))
    assert [r.id for r in spark.table(f"{name}.payment").collect()] == ["t1"]
    assert TableStore.named(spark, new_name()).segments == {}


def test_replay_stopped_and_continued(spark):
    day = lambda d, h=0: T0 + dt.timedelta(days=d, hours=h)
    fixes = [("c1", "A", day(0)), ("c1", "B", day(0, 1)), ("c1", "B", day(3)), ("c9", "X", day(1)), ("c2", None, day(5))]
    cancels = [("t1", day(0)), ("t1", day(1)), ("t2", day(3)), ("t3", day(3)), (None, day(4)), ("T4", day(3))]
    results = []
    for stop in (None, day(1).date()):
        name = new_name()
        store = TableStore.named(spark, name)
        store.overwrite("payment", payments(spark, "t1", "t1", "t2", "t3", "t4"))
        store.overwrite("credit_card", cards(spark, "c1", "c2"))
        store.overwrite("card_fix", spark.createDataFrame(fixes, CARD_FIX.schema))
        store.overwrite("payment_cancel", spark.createDataFrame(cancels, PAYMENT_CANCEL.schema))
        if stop:
            assert replay.daily_runs_replay(spark, name, last_day=stop).count() == 2
        results.append(sorted(tuple(r)[1:] for r in replay.daily_runs_replay(spark.newSession(), name).collect()))
        unmatched = [tuple(r)[1:] for r in spark.table(f"{name}.unmatched_requests").collect()]
        assert sorted(unmatched) == [("credit_card", "c9"), ("payment", "T4"), ("payment", "t1")]
        assert {r.id: r.iban for r in spark.table(f"{name}.credit_card").collect()} == {"c1": "B", "c2": "iban's c2"}
    assert results[0] == results[1] == sorted([(1, 2, 3), (0, 0, 3), (0, 2, 1), (0, 0, 1), (0, 0, 1)])


def test_replay_rewrites_the_unrequested_rows_once(spark):
    name = new_name()
    store = TableStore.named(spark, name)
    store.overwrite("payment", payments(spark, *[f"t{i}" for i in range(50)]))
    store.overwrite("credit_card", cards(spark, "c1", "c2"))
    store.overwrite("card_fix", spark.createDataFrame([("c1", "A", T0), ("c1", "B", T0 + dt.timedelta(days=1))], CARD_FIX.schema))
    cancels = [(f"t{i}", T0 + dt.timedelta(days=i)) for i in range(4)]
    store.overwrite("payment_cancel", spark.createDataFrame(cancels, PAYMENT_CANCEL.schema))
    assert [r.payments_left for r in replay.daily_runs_replay(spark, name).orderBy("day").collect()] == [49, 48, 47, 46]
    versions = [spark.read.parquet(str(path)) for path in Path(store.root.removeprefix("file:"), "payment").iterdir()]
    assert sum(rows.where("id = 't40'").count() for rows in versions) == 2  # as stored first, and once set apart
