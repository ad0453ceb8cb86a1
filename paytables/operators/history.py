"""As-of lookup: for each row, the value its key had at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_as_of(
    rows: DataFrame, key: str, time: str, log: DataFrame, log_key: str, log_time: str, value: str, unit: str = "hour"
) -> DataFrame:
    """rows with ``value`` and ``value_since`` from the latest log entry not after ``time``.

    An entry at the very time of the row counts; among entries of one time the
    greatest value wins.  Log entries without a time or value are ignored, and
    rows without a key or time, or before their key's first entry, get NULLs.

    Rows and entries are sorted together, never joined, so a key with many of
    both makes no pairs.  Time is cut into slices of one ``unit``, so the rows of
    a busy key spread over many tasks.  What a slice inherits is the latest
    entry of the slices before it, found from one row per key and slice.
    """
    entry = F.struct(F.col(log_time).alias("since"), F.col(value).alias("value"))
    entries = log.where(F.col(log_time).isNotNull() & F.col(value).isNotNull()).select(
        F.col(log_key).alias("__key"), F.col(log_time).alias("__time"), entry.alias("__entry")
    )
    entries = entries.where(F.col("__key").isNotNull())
    complete = F.col(key).isNotNull() & F.col(time).isNotNull()
    placed = rows.where(complete).select(
        F.col(key).alias("__key"), F.col(time).alias("__time"), F.struct(*rows.columns).alias("__row")
    )
    slice_start = F.date_trunc(unit, "__time").cast("timestamp_ntz")

    # One row per key and slice, so even the busiest key has few here.
    last_of_slice = (
        entries.select("__key", slice_start.alias("__slice"), "__entry")
        .unionByName(placed.select("__key", slice_start.alias("__slice")), allowMissingColumns=True)
        .groupBy("__key", "__slice").agg(F.max("__entry").alias("last"), F.count_if(F.col("__entry").isNull()).alias("rows"))
    )
    before = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        last_of_slice.withColumn("__entry", F.max("last").over(before))
        .where(F.col("__entry").isNotNull() & (F.col("rows") > 0))
        .select("__key", F.col("__slice").alias("__time"), "__entry")
    )

    together = entries.unionByName(inherited).unionByName(placed, allowMissingColumns=True)
    so_far = Window.partitionBy("__key", "__slice").orderBy("__time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = (
        together.withColumn("__slice", slice_start)
        .withColumn("__found", F.max("__entry").over(so_far))
        .where(F.col("__row").isNotNull())
        .select("__row.*", F.col("__found.value").alias(value), F.col("__found.since").alias(f"{value}_since"))
    )
    return found.unionByName(rows.where(~complete), allowMissingColumns=True)
