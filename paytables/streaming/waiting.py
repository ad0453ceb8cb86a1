"""Payments held back until the card they use is registered.

Both feeds are read as streams.  Every payment is logged when it arrives, and a
payment whose card isn't known yet is logged again, with its release time, once
the registration has arrived on either side of it.  The log is a file sink,
whose commits make each row appear exactly once across stops and restarts.
Reading it takes the earliest arrival of each payment and the earliest release
of that, so the result does not depend on the order in which rows came.

Waiting payments live in keyed state.  Each key holds many cards, since calling
Python for a key and reaching its state take longer than the few payments of a
card.  A timer removes payments when no registration in time can still come:
``wait`` after their arrival, and ``lateness`` more for rows that are processed
out of order.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from paytables.streaming.feeds import StreamRun

LOG = "id string, credit_card_id string, received_at timestamp_ntz, released_at timestamp_ntz"
WAIT = dt.timedelta(days=14)
LATENESS = dt.timedelta(days=90)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HOUR = 3_600_000
# A card's waiting payments are dealt over this many keys, so a busy card is no single task.
PARTS = 8
KEYS = 256
# The registered cards and their times, then the card, id and time of each waiting payment.
STATE = "cards array<string>, registered array<bigint>, used array<string>, ids array<string>, received array<bigint>"


def _micros(times: pd.Series) -> np.ndarray:
    return times.to_numpy("datetime64[us]").astype("int64")


class CardWait(StatefulProcessor):
    """The waiting payments and the registrations of the cards dealt to one key.

    Times are microseconds.  A registration is kept for good, so a payment that
    arrives later is released at once.
    """

    def __init__(self, wait: dt.timedelta):
        self.wait = wait // dt.timedelta(microseconds=1)

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("cards", STATE)

    def _load(self) -> tuple[dict[str, int], dict[tuple[str, str], int]]:
        """When each card was registered, and when each payment (card and id) arrived."""
        cards, registered, used, ids, received = self.state.get() or ([],) * 5
        return dict(zip(cards, registered)), dict(zip(zip(used, ids), received))

    def _store(self, registered: dict[str, int], waiting: dict[tuple[str, str], int], now: int) -> None:
        """Keep what can still matter at this time, and look again when the next payment is over."""
        waiting = {payment: time for payment, time in waiting.items() if self._gone_at(time) > now}
        if not registered and not waiting:
            self.state.clear()
            return
        used, ids = [card for card, _ in waiting], [payment for _, payment in waiting]
        self.state.update((list(registered), list(registered.values()), used, ids, list(waiting.values())))
        if waiting:
            self.handle.registerTimer(self._gone_at(min(waiting.values())))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        registered, waiting = self._load()
        renewed: set[str] = set()
        changed: dict[tuple[str, str], int] = {}
        for batch in rows:
            columns = batch["card"].tolist(), batch["id"].tolist(), _micros(batch["at"]).tolist(), batch["notice"].tolist()
            for card, payment, time, notice in zip(*columns):
                if notice:
                    if time < registered.get(card, time + 1):
                        registered[card] = time
                        renewed.add(card)
                elif time < waiting.get((card, payment), time + 1):
                    waiting[card, payment] = changed[card, payment] = time
        if renewed:
            changed |= {payment: time for payment, time in waiting.items() if payment[0] in renewed}
        released = [
            (payment, card, time, max(time, registered[card])) for (card, payment), time in changed.items()
            if card in registered and registered[card] <= time + self.wait
        ]
        self._store(registered, waiting, timerValues.getCurrentWatermarkInMs())
        yield self._rows(released)

    def _gone_at(self, received: int) -> int:
        """The full hour, in milliseconds, after which the payment waits no more."""
        return -(-(received + self.wait) // (1000 * HOUR)) * HOUR

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._store(*self._load(), timerValues.getCurrentWatermarkInMs())
        yield self._rows([])

    def _rows(self, released: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(released, columns=["id", "credit_card_id", "received_at", "released_at"])
        for column in ("received_at", "released_at"):
            found[column] = found[column].to_numpy("int64").astype("datetime64[us]")
        return found

    def close(self) -> None:
        pass


@contextmanager
def _rocksdb_state(spark: SparkSession):
    """Keyed state with timers needs the RocksDB store; a query keeps the setting it started with."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def hold_for_cards(
    feed: DataFrame, notices: DataFrame, credit_card: DataFrame, run: StreamRun,
    wait: dt.timedelta = WAIT, lateness: dt.timedelta = LATENESS, available_now: bool = True,
) -> StreamingQuery:
    """Log arriving payments, and the release of those that waited for their card.

    feed and notices are streams, credit_card the cards known before.  Payments
    of these cards, or without a card, are released as they arrive.
    """
    spark = feed.sparkSession
    known = credit_card.select(F.col("id").alias("credit_card_id"), F.lit(True).alias("known")).distinct()
    payments = feed.select("id", "credit_card_id", "received_at").join(known, "credit_card_id", "left")
    direct = F.col("credit_card_id").isNull() | F.col("known")
    arrivals = payments.select(
        "id", "credit_card_id", "received_at", F.when(direct, F.col("received_at")).alias("released_at")
    )
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")
    pending = payments.where(~F.coalesce(direct, F.lit(False))).select(
        F.col("credit_card_id").alias("card"), part.alias("part"), "id", F.col("received_at").alias("at"),
        F.lit(False).alias("notice"),
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    registrations = notices.select(
        F.col("card_id").alias("card"), everywhere.alias("part"), F.lit(None).cast("string").alias("id"),
        F.col("registered_at").alias("at"), F.lit(True).alias("notice"),
    )
    seconds = int(lateness.total_seconds())
    events = (
        pending.unionByName(registrations)
        .withColumn("clock", F.col("at").cast("timestamp")).withWatermark("clock", f"{seconds} seconds")
        # Without the clock column no row counts as too late to be looked at.
        .drop("clock")
    )
    dealt = events.withColumn("key", F.pmod(F.xxhash64("card", "part"), F.lit(KEYS)))
    released = dealt.groupBy("key").transformWithStateInPandas(CardWait(wait), LOG, "Append", "EventTime")
    writer = (
        arrivals.unionByName(released).writeStream.queryName("card_wait").outputMode("append").format("parquet")
        .option("checkpointLocation", run.checkpoint).option("path", run.output)
    )
    with _rocksdb_state(spark):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_releases(spark: SparkSession, run: StreamRun, now: dt.datetime | None = None, wait: dt.timedelta = WAIT) -> DataFrame:
    """One row per payment: released, expired, or (given the time) still waiting.

    Without ``now`` the feeds count as ended, so what isn't released is expired.
    """
    log = spark.read.schema(LOG).parquet(run.output)
    never = F.col("released_at").isNull()
    first = F.min(F.struct("received_at", never.alias("never"), "released_at"))
    rows = log.groupBy("id", "credit_card_id").agg(first.alias("first")).select(
        "id", "credit_card_id", "first.received_at", "first.released_at"
    )
    status = F.when(F.col("released_at").isNotNull(), "released")
    if now is not None:
        status = status.when(F.col("received_at") > F.lit(now - wait).cast("timestamp_ntz"), "waiting")
    return rows.withColumn("status", status.otherwise("expired"))
