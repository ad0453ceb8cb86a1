"""Key, link, NULL and width checks, and the repair of missing parents.

Spark does not enforce primary keys, foreign keys or NOT NULL on Parquet, so
each constraint is a job that returns its violations as a DataFrame; a write
proceeds only when they are empty.  Checks touch the big child table once and
never shuffle it whole: keys are first reduced to their distinct values
(partially aggregated in every map task), matched against the parent, and
only then, if rows are wanted, joined back to the child as a semi join
against the usually tiny set of bad keys.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, NULL included, with their row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Duplicate keys and the NULL key, one row per key value.

    row_count counts the rows holding the value; a NULL key is a violation
    even when it occurs once.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull())


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_count, in one scan."""
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return agg.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, null_count)",
    ).select("table_name", "column_name", F.col("null_count").cast("bigint"))


def width_violations(df: DataFrame, key: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per row and column whose text is longer than its width.

    Length is in Unicode code points, spaces included.  NULL values never
    violate.  A single pass with no shuffle: each row expands to at most one
    row per checked column.
    """
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.char_length(F.col(c)).alias("value_length"),
                F.lit(n).alias("width"),
            )
            for c, n in widths.items()
        ]
    )
    exploded = df.select(F.col(key), F.explode(checks).alias("v"))
    return exploded.where(F.col("v.value_length") > F.col("v.width")).select(
        F.col(key),
        F.col("v.column_name").alias("column_name"),
        F.col("v.value_length").cast("int").alias("value_length"),
        F.col("v.width").cast("int").alias("width"),
    )


def orphan_keys(
    child: DataFrame, child_key: Column | str, parent: DataFrame, parent_key: Column | str
) -> DataFrame:
    """Distinct non-NULL child key values with no parent, as column ``key``.

    The child is reduced to its distinct keys before it meets the parent, so
    a key held by a third of all rows crosses the shuffle once per map task.
    """
    keys = child.select(_col(child_key).alias("key")).where(F.col("key").isNotNull()).distinct()
    parents = parent.select(_col(parent_key).alias("key")).where(F.col("key").isNotNull())
    return keys.join(parents, "key", "left_anti")


def foreign_key_violations(
    child: DataFrame, child_key: Column | str, parent: DataFrame, parent_key: Column | str
) -> DataFrame:
    """Child rows whose non-NULL key has no parent, repeats kept, as stored."""
    bad = orphan_keys(child, child_key, parent, parent_key)
    marked = child.withColumn("__key", _col(child_key))
    return marked.join(bad, marked["__key"] == bad["key"], "left_semi").drop("__key")


def foreign_key_orphan_rows(
    child: DataFrame, child_key: Column | str, parent: DataFrame, parent_key: Column | str
) -> DataFrame:
    """A one-row count of child rows whose non-NULL key has no parent."""
    per_key = (
        child.select(_col(child_key).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(_col(parent_key).alias("key")).where(F.col("key").isNotNull())
    orphans = per_key.join(parents, "key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def find_orphans(
    child: DataFrame, child_key: Column | str, parent: DataFrame, parent_key: Column | str
) -> DataFrame:
    """Distinct child key values without a parent; NULL is listed once.

    Unlike the link check, NULL counts as an orphan here, because no parent
    row can ever match it.
    """
    keys = child.select(_col(child_key).alias("key")).distinct()
    parents = parent.select(_col(parent_key).alias("key")).where(F.col("key").isNotNull())
    return keys.join(parents, "key", "left_anti")


def key_only_rows(keys: DataFrame, key: str, schema_columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Parent rows holding only a key, every other column NULL.

    schema_columns lists (name, Spark SQL type) of the parent table in order.
    """
    return keys.select(
        *[
            F.col(key).cast(t).alias(n) if n == key else F.lit(None).cast(t).alias(n)
            for n, t in schema_columns
        ]
    )
