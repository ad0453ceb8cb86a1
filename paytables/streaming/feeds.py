"""Streaming jobs over the payment feed.

The feed is a folder of Parquet files read with the declared schema; files
landing in it arrive as micro-batches.  Running totals are stateful
aggregations kept in Spark's checkpointed state store and emitted in update
mode into a keyed change log (see ``changelog``).  No watermark is set: a
payment counts whatever its timestamp and however late it lands, so the
state holds one entry per key (day, company, or company and day).  The
recommended session settings (``paytables.session``) select the RocksDB state
store, so state lives on local disk and in the checkpoint rather than on the
executor heap.

Every job takes a checkpoint folder.  Restarting with the same folder
resumes after the last committed micro-batch: the state and the source
offsets are restored together, and a batch that was written but not
committed is replayed into the same output folder, so nothing is lost or
counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytables.contracts import PAYMENT_COLUMNS, TOTAL
from paytables.streaming.changelog import KeyedChangeLog

DEFAULT_DECLINE_THRESHOLD = 5


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its progress and writes its output."""

    checkpoint: str
    output: str


def _exact_sum(column: Column) -> Column:
    return F.sum(column).cast(TOTAL)


def _run_keyed(
    updates: DataFrame,
    log: KeyedChangeLog,
    run: StreamRun,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(log.write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_totals_updates(feed: DataFrame) -> DataFrame:
    """Running count and exact total per calendar day; NULL times left out."""
    return (
        feed.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("tx_count"), _exact_sum(F.col("amount")).alias("total_amount"))
    )


def company_sales_updates(feed: DataFrame) -> DataFrame:
    """Running count, approved total and latest time per company id."""
    approved = F.when(F.col("declined") == 0, F.col("amount"))
    return feed.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        _exact_sum(approved).alias("approved_amount"),
        F.max("timestamp").alias("last_ts"),
    )


def decline_alert_updates(feed: DataFrame, threshold: int = DEFAULT_DECLINE_THRESHOLD) -> DataFrame:
    """Companies whose declines within one calendar day reach the threshold.

    A day window is [midnight, next midnight) of the timestamp without zone.
    Counts only grow, so once a window passes the threshold every later
    update of it is emitted too and the latest value is the final count.
    """
    declines = feed.where((F.col("declined") == 1) & F.col("timestamp").isNotNull())
    counts = declines.groupBy("company_id", F.window("timestamp", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("declined_count")
    )
    return counts.where(F.col("declined_count") >= F.lit(threshold)).select(
        "company_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "declined_count",
    )


def daily_sales_log(run: StreamRun) -> KeyedChangeLog:
    return KeyedChangeLog.create(run.output, ["day"], ["day", "tx_count", "total_amount"])


def company_sales_log(run: StreamRun) -> KeyedChangeLog:
    return KeyedChangeLog.create(
        run.output, ["company_id"], ["company_id", "tx_count", "approved_amount", "last_ts"]
    )


def decline_alert_log(run: StreamRun) -> KeyedChangeLog:
    return KeyedChangeLog.create(
        run.output,
        ["company_id", "window_start"],
        ["company_id", "window_start", "window_end", "declined_count"],
    )


def daily_sales_stream(feed: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep the daily table current as payments arrive."""
    updates = daily_totals_updates(feed)
    return _run_keyed(updates, daily_sales_log(run), run, "daily_sales", available_now)


def company_sales_stream(feed: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep the per-company table current as payments arrive."""
    updates = company_sales_updates(feed)
    return _run_keyed(updates, company_sales_log(run), run, "company_sales", available_now)


def decline_alert_stream(
    feed: DataFrame,
    run: StreamRun,
    threshold: int = DEFAULT_DECLINE_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit or update an alert whenever a company-day reaches the threshold."""
    updates = decline_alert_updates(feed, threshold)
    return _run_keyed(updates, decline_alert_log(run), run, "decline_alerts", available_now)


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values, NULLs and -0.0 made canonical.

    Two rows get the same digest exactly when they are equal in every
    column, NULLs counting as equal (up to SHA-256 collisions).  Keeping 32
    bytes per distinct row in the deduplication state, instead of the row,
    keeps the state a fraction of the table's size.
    """
    canonical = []
    for c in columns:
        col = F.col(c)
        if c in ("lat", "longitude"):
            col = col + F.lit(0.0)
        elif c == "timestamp":
            # As text it keeps its microseconds; JSON would cut it to milliseconds.
            col = col.cast("string")
        canonical.append(col.alias(c))
    return F.unhex(F.sha2(F.to_json(F.struct(*canonical), {"ignoreNullFields": "false"}), 256))


def payment_ingest(feed: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append each distinct payment row once to a Parquet table.

    Exact repeats are dropped across the whole stream by their digest; rows
    sharing an id but differing elsewhere are both kept.  The file sink's
    commit log makes the append exactly-once across stops and restarts.
    """
    digest = row_digest(PAYMENT_COLUMNS)
    distinct = (
        feed.select(*PAYMENT_COLUMNS)
        .withColumn("row_digest", digest)
        .dropDuplicates(["row_digest"])
        .drop("row_digest")
    )
    writer = (
        distinct.writeStream.queryName("payment_ingest")
        .outputMode("append")
        .format("parquet")
        .option("checkpointLocation", run.checkpoint)
        .option("path", run.output)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, run: StreamRun, schema) -> DataFrame:
    """The ingested table: only files the sink committed."""
    return spark.read.schema(schema).parquet(run.output)
