"""Mixing sources to target weights by weighted fair queueing.

Every source has a target share of the words.  Its documents stand in a shuffled
queue, repeated when the target asks for more than the source has.  A packet (a
document, or the part of it up to the target) has a virtual finish time: the
words of its source up to its end, divided by the source's target.  Sorted by
finish time, all sources advance in step, and cutting the sorted packets at the
total budget leaves each source with its target.

Queues and sorted packets are added up slice by slice, so no source, however
large, and not the whole mix either, is ever summed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytables.llm.components import stored

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], repeats: int) -> DataFrame:
    """source, source_size and target of each source, which share all words.

    sizes has source and size.  Sources by code point, null last, take the
    weights in turn.  No target exceeds ``repeats`` times the source's size;
    what is cut off goes to the others by weight.
    """
    # One row per source from here on.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("most", repeats * F.col("source_size"))
    )
    # Targets are min(most, level * weight).  Sources reach their most in the order of
    # most / weight, and the level is the greatest that any number of full sources gives.
    full_before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full_before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0))
    return (
        sources.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def _sums_before(rows: DataFrame, group: list[str], slice_name: str, amount: str, order: list, name: str) -> DataFrame:
    """rows with ``name``: the sum of amount over the earlier rows of their group.

    Rows are ordered by slice, then by order.
    """
    totals = rows.groupBy(*group, slice_name).agg(F.sum(amount).alias("held"))
    earlier = Window.partitionBy(*group).orderBy(slice_name).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(c).alias(f"of_{c}") for c in (*group, slice_name)],
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("earlier"),
    )
    same = [rows[c].eqNullSafe(totals[f"of_{c}"]) for c in (*group, slice_name)]
    within = Window.partitionBy(*group, slice_name).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(totals, same).drop(*[f"of_{c}" for c in (*group, slice_name)])
        .withColumn(name, F.col("earlier") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop("earlier")
    )


def mix_documents(
    documents: DataFrame, weights: Sequence[int], repeats: int = 3, seed: int = 0
) -> DataFrame:
    """The packets of the mix: which words of which document come where.

    documents has doc_id, text and source; other columns are ignored.  Words are
    runs without white space; a null text has none.  One row per packet: doc_id,
    source, size (words of the document), source_size, target, copy (0 for the
    first time round), finish, position (words of the mix before it) and taken
    (its words in the mix).  Documents that the mix leaves out have one packet
    with taken 0.  ``row`` tells documents apart, also those with equal or null
    ids; equal rows are documents of their own.  The same seed gives the same mix.
    """
    sizes = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    ).withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    # Read several times from here on, the texts only once.
    sizes = stored(sizes.withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")))
    targets = source_targets(sizes, weights, repeats).withColumnRenamed("source", "of")
    order = ["draw", "size"]
    queued = _sums_before(sizes, ["source"], "slice", "size", order, "before")
    place = F.row_number().over(Window.partitionBy("source", "slice").orderBy(*order))
    queued = queued.withColumn("row", F.struct("source", "slice", place.alias("place")))
    queued = queued.join(targets, queued["source"].eqNullSafe(targets["of"])).drop("of", "slice")

    # A copy starts where the source's words before it end.  It is split where the target ends.
    quota = F.floor("target")
    start = F.col("copy") * F.col("source_size") + F.col("before")
    within = F.least("size", F.greatest(F.lit(0), F.col("quota") - F.col("start")))
    parts = F.array(
        F.struct(within.alias("words"), (F.col("start") + within).alias("end")),
        F.struct((F.col("size") - within).alias("words"), (F.col("start") + F.col("size")).alias("end")),
    )
    packets = (
        queued.withColumn("quota", quota)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("start", start)
        .where((F.col("copy") == 0) | (F.col("start") < F.col("quota")))
        .withColumn("part", F.explode(parts)).where((F.col("part.words") > 0) | (F.col("size") == 0)).select(
            "row", "doc_id", "source", "size", "source_size", "target", "copy", "part.words",
            F.when(F.col("target") > 0, F.col("part.end") / F.col("target")).otherwise(F.lit(0.0)).alias("finish"),
        )
    )
    # The sources advance in step, so slices of the finish time are about equally full.
    # Beyond 1, where the targets are met, they get wider.
    beyond = F.when(F.col("finish") > 1, 2 - 1 / F.col("finish")).otherwise(F.col("finish"))
    packets = packets.withColumn("slice", F.floor(beyond * SLICES).cast("int"))
    packets = _sums_before(packets, [], "slice", "words", ["finish", "row", "copy", "words"], "position")
    budget = sizes.agg(F.sum("size").alias("budget"))
    taken = F.least("words", F.greatest(F.lit(0), F.col("budget") - F.col("position")))
    return packets.join(budget).withColumn("taken", taken.cast("bigint")).drop("slice", "words", "budget")


def words_taken(packets: DataFrame) -> DataFrame:
    """One row per document: the words that the mix takes from it, repeats counted."""
    return packets.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("row")
