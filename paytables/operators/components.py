"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round is one
aggregation and one join over the edge list, and the number of rounds grows
with the logarithm of the component size rather than its diameter.  A hub
joined to a third of all nodes is handled by partial aggregation (the
minimum neighbour of each node) and by AQE's split of skewed join
partitions, for which the minima are read back from a checkpoint; no node's
neighbour list is ever collected.

Each round's edges are checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor recomputes one round, not all.
Labels are strings; the component label is its smallest node in code-point
order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir


def _normalise(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a > b, no self loops, no repeats."""
    return (
        edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    larger = d.where(F.col("v") > F.col("u"))
    # Repeated edges are left for the small star, which removes them in its
    # own final pass, saving one shuffle per round.
    return larger.join(m, "u").select(
        F.col("v").alias("a"), F.least(F.col("u"), F.col("m")).alias("b")
    ).where(F.col("a") != F.col("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    out = smaller.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    out = out.unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _normalise(out)


def _checkpointed(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the edges, counting them while they are written."""
    seen = Observation(f"edges_{uuid.uuid4().hex[:8]}")
    saved = edges.observe(seen, F.count(F.lit(1)).alias("n")).checkpoint()
    return saved, int(seen.get["n"])


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node that appears in an edge.

    edges has string columns a and b.  The result holds each node once with
    the smallest node of its component, that node included.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    start = _normalise(edges.select(F.col("a").cast("string"), F.col("b").cast("string")))
    current, size = _checkpointed(start)
    for _ in range(max_rounds):
        nxt, nxt_size = _checkpointed(_small_star(_large_star(current)))
        # Both edge lists are sets, so equal sizes and one-sided inclusion
        # mean no change.
        same = nxt_size == size and nxt.join(current, ["a", "b"], "left_anti").isEmpty()
        current, size = nxt, nxt_size
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Converged: every edge points from a node to its component's minimum.
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).distinct()
