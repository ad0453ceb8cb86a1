"""Random walk with restart on a graph of two kinds of nodes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir

# The values of up to so many left nodes are sent to every executor.
MOST_SENT = 2_000_000
ADAPTIVE = "spark.sql.adaptive.enabled"


@contextmanager
def _plan_as_written(spark: SparkSession) -> Iterator[None]:
    """What is checkpointed here is known to be spread as it is; an adaptive plan forgets it."""
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "false")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


def walk_shares(edges: DataFrame, left: str, right: str, start: str, back: float, tolerance: float = 1e-4) -> DataFrame:
    """How often an endless walk from ``start`` is at each left node it can reach.

    At each step the walk returns to start with probability ``back``, or else goes
    to a linked node, all equally likely.  edges has the columns left and right;
    repeated edges count once.  Columns of the result: left and ``share``.

    What is followed is each node's chance of being visited after 2, 4, 6 ... steps
    without a return, divided by its number of links.  A step replaces this value
    by the mean of the neighbours', so later values stay between the least and the
    greatest of now.  That bounds all the steps not taken, and the walk ends once no
    node's share can be off by more than ``tolerance`` of itself.

    The links are stored spread by their right node, so that its mean is taken where
    they lie, and a step shuffles only the values that go back to the left nodes.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    with _plan_as_written(spark):
        edges = edges.repartition(parts, right).distinct().checkpoint()
    nodes = edges.groupBy(left).agg(F.count(F.lit(1)).alias("links"))
    nodes = nodes.withColumn("value", F.when(F.col(left) == start, 1 / F.col("links")).otherwise(F.lit(0.0)))
    nodes = nodes.withColumn("share", F.lit(back) * F.col("value") * F.col("links")).checkpoint()
    few = nodes.count() <= MOST_SENT
    stay, reached = (1 - back) ** 2, 0
    weight = back
    while True:
        # All that can come after these steps, per unit of value and link.
        rest = weight * stay / (1 - stay)
        found = nodes.where("value > 0").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        ).first()
        if not found.n:
            return nodes.where("value > 0").select(left, "share")
        if found.n == reached:  # no new node can be reached any more
            middle = rest * (found.low + found.high) / 2
            shares = nodes.where("value > 0").withColumn("share", F.col("share") + F.lit(middle) * F.col("links"))
            error = F.max(F.lit(rest * (found.high - found.low) / 2) * F.col("links") / F.col("share"))
            if shares.agg(error).first()[0] <= tolerance:
                return shares.select(left, "share")
        reached, weight = found.n, weight * stay
        values = nodes.select(left, "value")
        over = edges.join(F.broadcast(values) if few else values, left).groupBy(right).agg(F.avg("value").alias("value"))
        back_again = edges.join(over.hint("shuffle_hash"), right).groupBy(left).agg(F.avg("value").alias("next"))
        nodes = nodes.join(back_again, left).select(
            left, "links", F.col("next").alias("value"),
            (F.col("share") + F.lit(weight) * F.col("next") * F.col("links")).alias("share"),
        ).checkpoint()
