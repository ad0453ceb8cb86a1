"""Groups of linked rows, and the splitting of large groups into bounded tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir


def stored(rows: DataFrame) -> DataFrame:
    """rows written to the shared folder and read back.

    This cuts lineage as a checkpoint does.  Spark also learns the true size,
    where a checkpoint passes on an estimate that grows with every join.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of a link.

    links has bigint columns a and b.  In each round every node points at the
    first of itself and its neighbours, in an order by hash, and the links are
    redrawn between the nodes pointed at, until none is left.  The order keeps
    chains of pointers short, so a good part of the nodes drops out each time.

    A node with very many links fills one key of the joins.  Both inputs are
    tables read back, so Spark can split such a key over several tasks.
    """
    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(
            F.min(F.struct(F.xxhash64("b"), "b")), F.first(F.struct(F.xxhash64("a"), F.col("a").alias("b")))
        )
        pointers = stored(
            both.groupBy("a").agg(first["b"].alias("goal")).select(F.col("a").alias("node"), "goal")
        )
        rounds.append(pointers)
        for end in ("a", "b"):
            pointed = pointers.select(F.col("node").alias(end), F.col("goal").alias(f"new_{end}"))
            links = links.join(pointed, end)
        links = stored(
            links.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found, *later = rounds
    for pointers in later:
        onward = pointers.select(F.col("node").alias("goal"), F.col("goal").alias("onward"))
        found = found.join(onward, "goal", "left").select(
            "node", F.coalesce("onward", "goal").alias("goal")
        )
    found = stored(found)
    smallest = stored(found.groupBy("goal").agg(F.min("node").alias("component")))
    return found.join(smallest, "goal").select("node", "component")


def split_large_groups(rows: DataFrame, keys: list[str], row_id: str, limit: int) -> DataFrame:
    """rows with part, low and high, so that (keys, low, high) are small groups.

    A group of more than limit rows falls into parts by a hash of row_id, and
    each pair of parts, a part with itself included, becomes one task's work:
    any two rows of the group meet in the one whose low and high are their
    parts.  Groups within the limit keep one part.
    """
    # There are at most (number of rows / limit) such groups.
    large = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
        .select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    return (
        rows.join(large, keys, "left")
        .withColumn("part", F.pmod(F.xxhash64(row_id), parts).cast("int"))
        .select(*rows.columns, "part", other)
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("other")
    )
