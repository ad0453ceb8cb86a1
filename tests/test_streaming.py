"""Streaming jobs stopped and restarted between arrivals give the batch answer.

Payments below are made up for the test; the second arrival holds late rows
and repeats of the first.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paytables.contracts import PAYMENT_SCHEMA
from paytables.plans import analytics
from paytables.sources import stream_table
from paytables.streaming import changelog, feeds
from paytables.streaming.feeds import StreamRun


def _rows(spark, rows):
    return spark.createDataFrame(
        [(i, "c1", co, 1, 0.0, -0.0, ts, None if a is None else Decimal(a), d) for i, co, ts, a, d in rows],
        PAYMENT_SCHEMA,
    )


DAY1 = dt.datetime(2020, 1, 1, 9)
DAY2 = dt.datetime(2020, 1, 2, 9)
OLD = dt.datetime(2016, 6, 1, 12)

FIRST = [
    ("a", "b-1", DAY1, "1.00", 0),
    ("b", "b-1", DAY1, "2.00", 1),
    ("c", "b-2", None, "3.00", 0),
    ("d", "b-2", DAY2, None, None),
]
SECOND = [
    ("a", "b-1", DAY1, "1.00", 0),  # exact repeat of a row that already arrived
    ("a", "b-1", DAY1, "9.00", 0),  # same id, different amount
    ("e", "b-3", OLD, "4.00", 1),  # years late
    ("f", "b-1", DAY2, "5.00", 0),
]


def _arrive(spark, landing, rows):
    _rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{landing}/payment.parquet")


def _run_twice(spark, tmp_path, start, **kwargs):
    landing = str(tmp_path / "landing")
    run = StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    for rows in (FIRST, SECOND, []):
        if rows:
            _arrive(spark, landing, rows)
        query = start(stream_table(spark, landing, "payment"), run, **kwargs)
        query.awaitTermination()
        assert query.exception() is None
    everything = _rows(spark, FIRST + SECOND)
    return run, everything


def test_daily_sales_survive_restarts(spark, tmp_path):
    run, everything = _run_twice(spark, tmp_path, feeds.daily_sales_stream)
    got = sorted(tuple(r) for r in feeds.daily_sales_log(run).read(spark).collect())
    per_day = analytics.company_daily_sales(everything).groupBy("day").agg(
        F.sum("tx_count"), F.sum("total_amount").cast("decimal(20,2)")
    )
    want = sorted(tuple(r) for r in per_day.collect())
    assert got == want
    assert (dt.date(2016, 6, 1), 1, Decimal("4.00")) in got


def test_company_sales_survive_restarts(spark, tmp_path):
    run, _ = _run_twice(spark, tmp_path, feeds.company_sales_stream)
    rows = feeds.company_sales_log(run).read(spark).collect()
    got = {r.company_id: (r.tx_count, r.approved_amount, r.last_ts) for r in rows}
    assert got == {
        "b-1": (5, Decimal("16.00"), DAY2),
        "b-2": (2, Decimal("3.00"), DAY2),
        "b-3": (1, None, OLD),
    }


def test_decline_alerts_reach_the_threshold_across_arrivals(spark, tmp_path):
    run, _ = _run_twice(spark, tmp_path, feeds.decline_alert_stream, threshold=1)
    got = sorted(tuple(r) for r in feeds.decline_alert_log(run).read(spark).collect())
    assert got == [
        ("b-1", DAY1.replace(hour=0), DAY2.replace(hour=0), 1),
        ("b-3", OLD.replace(hour=0), OLD.replace(hour=0) + dt.timedelta(days=1), 1),
    ]


def test_ingest_keeps_each_distinct_row_once(spark, tmp_path):
    run, everything = _run_twice(spark, tmp_path, feeds.payment_ingest)
    got = feeds.read_ingested(spark, run, PAYMENT_SCHEMA)
    assert sorted(got.collect()) == sorted(everything.distinct().collect())
    assert got.count() == 7


def test_change_log_replay_overwrites_its_batch_and_latest_batch_wins(spark, tmp_path):
    from paytables.streaming import KeyedChangeLog

    log = KeyedChangeLog.create(str(tmp_path / "log"), ["k"], ["k", "v"])

    def rows(data):
        return spark.createDataFrame(data, "k string, v bigint")

    log.write_batch(rows([("a", 1), ("b", 1)]), 0)
    log.write_batch(rows([("a", 2)]), 1)
    log.write_batch(rows([("a", 2)]), 1)  # the same batch replayed after a restart
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [("a", 2), ("b", 1)]
    log.write_batch(rows([("b", 5)]), 10)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [("a", 2), ("b", 5)]


def test_folded_log_reads_only_what_came_after(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_EVERY", 3)
    log = changelog.KeyedChangeLog.create(str(tmp_path / "log"), ["k"], ["k", "v"])
    current = {}
    for batch in range(8):
        rows = [(k, batch * 10 + k) for k in range(batch % 4, 6, 2)]
        current.update(rows)
        for _ in range(2):  # a batch may be replayed
            log.write_batch(spark.createDataFrame(rows, "k int, v int"), batch)
        assert {r.k: r.v for r in log.read(spark).collect()} == current
    for batch in range(6):  # already folded, so their rows are not looked at again
        path = str(tmp_path / "log" / f"log_batch={batch:012d}")
        spark.createDataFrame([(99, -1)], "k int, v int").write.mode("overwrite").parquet(path)
    assert {r.k: r.v for r in log.read(spark).collect()} == current
