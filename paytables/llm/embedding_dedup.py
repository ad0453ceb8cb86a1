"""Near-duplicate embeddings by cosine, found in low-dimensional blocks.

Unit vectors with a cosine of c lie at a squared distance of 2 - 2c.  They are
rotated to their principal axes and split into blocks; each block gets a share
of that squared distance in proportion to its variance.  Two vectors within
the whole distance are within the share in one block at least, so a range join
in every block misses no pair.  A range join cuts the block's widest axis into
strips as wide as the block's distance; a vector meets those of its own strip
and of the next.  Candidates are verified by their exact cosine, and a link is
reported only in the block where it is closest for its share, hence once.

Equal vectors count as one with a weight, and a strip reports link counts and
links to the smallest member of each group, never all pairs.  Strips with very
many vectors are compared in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.llm.components import connected_components, split_large_groups
from paytables.llm.vectors import is_usable, to_matrix
from paytables.session import checkpoint_dir

BLOCK_AXES = 8
STRIP_LIMIT = 4_000  # vectors of a strip that one task compares
_SLACK = 1 + 1e-6  # rounding must not part vectors at the very limit


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances of the unit vectors and their axes, the widest first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes + 1, axes + 1))
        for batch in batches:
            if batch.num_rows:
                units = _units(to_matrix(batch.column("embedding")))
                units = np.hstack([units, np.ones((len(units), 1))])
                total += units.T @ units
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("embedding").mapInArrow(moments, "cell bigint, value double")
    total = np.zeros((axes + 1) ** 2)
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():  # axes squared
        total[row.cell] = row.value
    total = total.reshape(axes + 1, -1) / max(total[-1], 1)
    variances, directions = np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))
    return np.maximum(variances[::-1], 1e-12), directions[:, ::-1]


class Blocks:
    """Blocks of rotated axes, each with its share of the squared distance."""

    def __init__(self, variances: np.ndarray, directions: np.ndarray, cosine: float):
        self.starts = np.arange(0, len(variances), BLOCK_AXES)
        shares = np.add.reduceat(variances, self.starts) / variances.sum()
        self.budgets = np.maximum((2 - 2 * cosine) * shares, 1e-12)
        self.directions, self.cosine = directions, cosine

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return _units(vectors) @ self.directions

    def strips(self, rotated: np.ndarray) -> np.ndarray:
        """The strip of each vector in each block."""
        return np.floor(rotated[:, self.starts] / (np.sqrt(self.budgets) * _SLACK)).astype(np.int64)

    def links(self, block: int, vectors: np.ndarray, meets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of linked vectors that belong to this block.

        meets(i) says which vectors a slice of them is to be compared with.
        """
        units, rotated = _units(vectors), self.rotate(vectors)
        inside = rotated[:, self.starts[block] :][:, :BLOCK_AXES]
        lengths = (inside**2).sum(axis=1)
        for low in range(0, len(vectors), 512):
            part = slice(low, low + 512)
            apart = lengths[part, None] + lengths - 2 * inside[part] @ inside.T
            near = (apart <= self.budgets[block] * _SLACK + 1e-9) & meets(part)
            a, b = np.nonzero(near)
            a += low
            for at in range(0, len(a), 50_000):
                x, y = a[at : at + 50_000], b[at : at + 50_000]
                linked = np.einsum("ij,ij->i", units[x], units[y]) >= self.cosine
                x, y = x[linked], y[linked]
                if len(x):
                    squares = np.add.reduceat((rotated[x] - rotated[y]) ** 2, self.starts, axis=1)
                    own = (squares / self.budgets).argmin(axis=1) == block
                    yield x[own], y[own]


def _smallest_members(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number in each one's group of links a-b."""
    smallest = np.arange(count)
    while True:
        new = smallest.copy()
        np.minimum.at(new, a, smallest[b])
        np.minimum.at(new, b, smallest[a])
        new = new[new]
        if (new == smallest).all():
            return smallest
        smallest = new


def _strip_links(distinct: DataFrame, blocks: Blocks) -> DataFrame:
    """For linked vectors in each strip: links counted there, and a group member."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            strips = blocks.strips(blocks.rotate(to_matrix(batch.column("embedding"))))
            rows, count = strips.shape
            each = batch.take(pa.array(np.tile(np.arange(rows), 2 * count)))
            own = strips.T.ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    *[each.column(c) for c in ("node", "label", "weight", "embedding")],
                    pa.array(np.tile(np.repeat(np.arange(count), rows), 2)),
                    pa.array(np.concatenate([own, own + 1])),
                    pa.array(np.repeat([False, True], own.size)),
                ],
                names=["node", "label", "weight", "embedding", "block", "strip", "guest"],
            )

    dealt = distinct.mapInArrow(
        deal,
        "node bigint, label int, weight bigint, embedding array<float>, block bigint, "
        "strip bigint, guest boolean",
    )
    keys = ["label", "block", "strip"]

    def compare(strip: pa.Table) -> pa.Table:
        strip = strip.sort_by("node")
        node, weight, part = (strip.column(c).to_numpy() for c in ("node", "weight", "part"))
        guest = strip.column("guest").to_numpy()
        block, low, high = (strip.column(c)[0].as_py() for c in ("block", "low", "high"))
        order = np.arange(len(node))

        def meets(rows: slice) -> np.ndarray:
            pairs = (order[rows, None] < order) & ~(guest[rows, None] & guest)
            # Two parts meet here only across; each meets itself elsewhere.
            return pairs & (part[rows, None] != part) if low != high else pairs

        found = list(blocks.links(block, to_matrix(strip.column("embedding")), meets))
        a, b = (np.concatenate([np.empty(0, np.int64), *[pair[i] for pair in found]]) for i in (0, 1))
        links = np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
        linked = np.flatnonzero(links)
        group = _smallest_members(len(node), a, b)
        return pa.table(
            {"node": node[linked], "links": links[linked].astype(np.int64), "other": node[group[linked]]}
        )

    return (
        split_large_groups(dealt, keys, "node", STRIP_LIMIT)
        .groupBy(*keys, "low", "high")
        .applyInArrow(compare, "node bigint, links bigint, other bigint")
    )


def near_duplicates(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    embeddings has vec_id, embedding (array<float>) and label; other columns
    are ignored.  Rows are linked if their labels are equal and the cosine of
    their vectors is at least the given one.  Rows with a null vec_id or
    label, and vectors that are null, zero, hold null or infinite parts or have
    another length than most, are linked with nothing.  Repeated vectors are linked with each other;
    component_id is the smallest vec_id reachable, and kept marks that row.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "label", "embedding")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable())
    axes = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    distinct = (
        usable.where(F.size("embedding") == axes).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
        .select("node", "label", "weight", "embedding")
        .checkpoint()
    )
    nothing = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if axes is None:
        return nothing.withColumn("kept", F.col("vec_id").isNotNull())
    blocks = Blocks(*_principal_axes(distinct, axes), cosine)
    links = _strip_links(distinct, blocks).checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = (
        distinct.join(counts, "node", "left").join(groups, "node", "left")
        .select(
            "label", "embedding",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
        .checkpoint()
    )
    # Unusable vectors are not among those found; a null vec_id has no links.
    known = F.col("vec_id").isNotNull()
    return (
        rows.join(found, ["label", "embedding"], "left")
        .select(
            "vec_id",
            F.coalesce(F.when(known, F.col("n_links")), F.lit(0)).alias("n_links"),
            F.coalesce(F.when(known, F.col("component_id")), "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
