"""IBAN history, the upkeep of the marketing view and payments waiting for cards.

Ids, times and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from paytables.contracts import CARD_LOG, CARD_NOTICE, COMPANY, CREDIT_CARD, PAYMENT_FEED, PAYMENT_SCHEMA
from paytables.plans import history, views
from paytables.plans.marketing_upkeep import CURRENT_VIEW, MarketingUpkeep
from paytables.streaming import waiting
from paytables.streaming.feeds import StreamRun

T0 = dt.datetime(2024, 1, 1)


def payments(spark, rows):
    """Rows of (id, card, company, time, amount, declined)."""
    full = [(i, card, co, 1, None, None, at, amount and Decimal(amount), flag) for i, card, co, at, amount, flag in rows]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def test_iban_history_equals_a_search_of_the_log(spark):
    source = random.Random(4)
    moment = lambda: T0 + dt.timedelta(minutes=source.randrange(0, 4000, 20))
    # One busy card, ties of time, payments before the first change, nulls.
    cards = ["busy"] * 8 + ["calm", "silent", None]
    log = [(source.choice(["busy", "busy", "calm"]), source.choice(["A", "B", "C", None]), moment()) for _ in range(300)]
    log += [("calm", "Z", None)] + log[:20]
    paid = [(str(i), source.choice(cards), "co", source.choice([moment(), moment(), None]), "1", 0) for i in range(800)]
    found = history.payment_iban_history(payments(spark, paid), spark.createDataFrame(log, CARD_LOG.schema)).collect()

    def search(card, at):
        earlier = [(t, iban) for c, iban, t in log if c == card and iban and t and at and t <= at]
        return max(earlier)[::-1] if earlier else (None, None)

    assert {r.id: (r.iban, r.iban_since) for r in found} == {i: search(card, at) for i, card, _, at, _, _ in paid}
    assert len(found) == len(paid)


def test_marketing_upkeep_equals_a_recount(spark, tmp_path):
    source = random.Random(8)

    def some(ids):
        return [
            (i, None, source.choice(["a", "b", "c", None]), T0, source.choice(["1.05", "7.10", None]), source.choice([0, 0, 1]))
            for i in ids
        ]

    company = spark.createDataFrame([(c, c.upper(), "1", "Spain", None) for c in "abcd"], COMPANY.schema)
    rows = some([f"p{i % 150}" for i in range(200)])  # repeated ids count as often as they occur
    folder = str(tmp_path / "view")
    MarketingUpkeep(spark, folder, buckets=8).start(payments(spark, rows))
    for batch in range(3):
        new = some([f"p{i}" for i in source.sample(range(250), 40)]) if batch < 2 else []
        gone = [f"p{i}" for i in source.sample(range(250), 30)] + [None, "unknown"]
        upkeep = MarketingUpkeep(spark, folder, buckets=8)
        upkeep.apply(payments(spark, new), spark.createDataFrame([(g,) for g in gone], "id string"))
        replaced = {r[0] for r in new}
        rows = [r for r in rows if r[0] not in replaced] + new
        rows = [r for r in rows if r[0] not in gone]
        upkeep.view(company)
        kept = sorted(tuple(r)[1:] for r in spark.table(CURRENT_VIEW).collect())
        assert kept == sorted(tuple(r) for r in views.marketing(payments(spark, rows), company).collect())


def test_marketing_upkeep_reads_only_the_files_of_changed_ids(spark, tmp_path):
    folder = tmp_path / "view"
    upkeep = MarketingUpkeep(spark, str(folder), buckets=8)
    upkeep.start(payments(spark, [(f"p{i}", None, "a", T0, "1", 0) for i in range(100)]))
    hit = spark.sql("SELECT pmod(xxhash64('p7'), 8)").first()[0]
    for part in Path(folder, "effects").glob("step=0/bucket=*/*.parquet"):
        if part.parent.name != f"bucket={hit}":
            part.write_bytes(b"unreadable")
            part.with_name(f".{part.name}.crc").unlink()
    upkeep.apply(payments(spark, [("p7", None, "a", T0, "101", 0)]), spark.createDataFrame([], "id string"))
    company = spark.createDataFrame([("a", "A", "1", "Spain", None)], COMPANY.schema)
    assert [r.Average for r in upkeep.view(company).collect()] == [2.0]


def test_payments_wait_for_their_card_in_any_order(spark, tmp_path):
    source = random.Random(5)
    day = lambda d: T0 + dt.timedelta(days=d)
    paid = [(f"p{i}", source.choice(["new", "late", "never", "old", None]), day(source.uniform(0, 30))) for i in range(60)]
    paid += [(i, card, at + dt.timedelta(days=source.uniform(-3, 3))) for i, card, at in paid[:20]]
    noticed = [("new", day(12)), ("new", day(9)), ("late", day(28))]
    cards = spark.createDataFrame([("old", "", "", "", "", "")], CREDIT_CARD.schema)
    want = {}
    for i, card, at in sorted(paid, key=lambda r: r[2], reverse=True):
        known = min([t for c, t in noticed if c == card], default=None)
        free = at if card in ("old", None) else max(at, known) if known and known <= at + waiting.WAIT else None
        want[i, card] = (at, free, "released" if free else "expired")
    for order in range(2):
        folder = tmp_path / str(order)
        run = StreamRun(str(folder / "progress"), str(folder / "log"))
        source.shuffle(paid)
        source.shuffle(noticed)
        for part in range(3):  # the job is stopped after each arrival and started again
            rows = [(i, card, *[None] * 9, at, 1) for i, card, at in paid[part::3]]
            feed = spark.createDataFrame(rows, PAYMENT_FEED.schema)
            feed.coalesce(1).write.mode("append").parquet(str(folder / "feed"))
            spark.createDataFrame(noticed[part::3], CARD_NOTICE.schema).coalesce(1).write.mode("append").parquet(str(folder / "notices"))
            stream = lambda name, schema: spark.readStream.schema(schema).parquet(str(folder / name))
            waiting.hold_for_cards(
                stream("feed", PAYMENT_FEED.schema), stream("notices", CARD_NOTICE.schema), cards, run
            ).awaitTermination()
        found = waiting.read_releases(spark, run).collect()
        assert {(r.id, r.credit_card_id): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    still = waiting.read_releases(spark, run, now=day(31)).where("status = 'waiting'").collect()
    assert still and all(r.received_at > day(17) for r in still)


def test_a_late_card_releases_its_payments_once(spark, tmp_path):
    run = StreamRun(str(tmp_path / "progress"), str(tmp_path / "log"))
    cards = spark.createDataFrame([], CREDIT_CARD.schema)
    steps = [([("p1", "c", T0), ("p2", "c", T0)], []), ([], [("c", T0 + dt.timedelta(days=1))]), ([("p1", "c", T0 + dt.timedelta(days=2))], [])]
    for paid, noticed in steps:
        spark.createDataFrame([(i, card, *[None] * 9, at, 1) for i, card, at in paid], PAYMENT_FEED.schema).write.mode("append").parquet(str(tmp_path / "feed"))
        spark.createDataFrame(noticed, CARD_NOTICE.schema).write.mode("append").parquet(str(tmp_path / "notices"))
        waiting.hold_for_cards(
            spark.readStream.schema(PAYMENT_FEED.schema).parquet(str(tmp_path / "feed")),
            spark.readStream.schema(CARD_NOTICE.schema).parquet(str(tmp_path / "notices")), cards, run,
        ).awaitTermination()
    log = spark.read.schema(waiting.LOG).parquet(run.output)
    assert sorted(r.id for r in log.where(F.col("released_at").isNotNull()).collect()) == ["p1", "p2"]


def test_waiting_payments_share_few_keys_and_leave_them(spark, tmp_path):
    """The payments are made up for the test."""
    run = StreamRun(str(tmp_path / "progress"), str(tmp_path / "log"))
    cards = spark.createDataFrame([], CREDIT_CARD.schema)
    day = lambda d: T0 + dt.timedelta(days=d)
    steps = [
        [(f"p{i}", f"c{i}", T0) for i in range(2_000)],
        [("new", "other", day(200))],
        [("late", "known", day(1))],  # comes when its time is long over, but its card was registered
    ]
    kept = []
    spark.createDataFrame([("known", T0)], CARD_NOTICE.schema).write.parquet(str(tmp_path / "notices"))
    for paid in steps:
        rows = [(i, card, *[None] * 9, at, 1) for i, card, at in paid]
        spark.createDataFrame(rows, PAYMENT_FEED.schema).write.mode("append").parquet(str(tmp_path / "feed"))
        query = waiting.hold_for_cards(
            spark.readStream.schema(PAYMENT_FEED.schema).parquet(str(tmp_path / "feed")),
            spark.readStream.schema(CARD_NOTICE.schema).parquet(str(tmp_path / "notices")), cards, run,
        )
        query.awaitTermination()
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert kept[0] <= 3 * waiting.KEYS  # the payments of a key, and its timer by key and by time
    assert kept[2] <= waiting.PARTS + 3
    found = {r.id: r.released_at for r in waiting.read_releases(spark, run).collect()}
    assert found == {"new": None, "late": day(1)} | {f"p{i}": None for i in range(2_000)}
