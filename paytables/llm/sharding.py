"""Sharding of documents with equal bytes, tokens and rows per shard.

Equal texts form a group and stay together wherever a shard has room for them.
Large groups are placed first, by their sums alone, and their rows are spread
over cells of bounded size.  All other groups are dealt by hash into the same
cells.  Inside a cell, the largest groups first, each group goes to the shard
where the dot product of its bytes, tokens and rows with what the shard still
has room for is highest, so all three fill up together.  Every cell fills all
shards equally, hence so does their sum; the shards' order turns from cell to
cell, so that small differences cancel out.

Only a text whose copies exceed a whole shard is split: a hash of doc_id spreads
them evenly over all shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytables.llm.token_counts import count_tokens
from paytables.session import checkpoint_dir

CELL_ROWS = 20_000
OVERHEAD = 8  # bytes that a stored row takes besides its text
MAX_LARGE = 200_000  # groups below this part of the whole are never large
MEASURES = ["size", "tokens", "rows"]
WEIGHTS = np.array([4.0, 1.0, 1.0])  # bytes matter most


def place_groups(sizes: np.ndarray, shards: int, total: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The shard of each group; sizes has a row of bytes, tokens and rows each.

    The shards are to hold equal parts of total; used is what each has already.
    """
    share = sizes / np.maximum(total, 1) * shards
    weighted = share * WEIGHTS
    room = 1 - used / np.maximum(total, 1) * shards
    chosen = np.empty(len(sizes), dtype=np.int64)
    for i in np.argsort(-weighted.max(axis=1), kind="stable"):
        shard = chosen[i] = int((room @ weighted[i]).argmax())
        room[shard] -= share[i]
    return chosen


def _place_large(rows: DataFrame, total: np.ndarray, cells: int, shards: int) -> DataFrame:
    """group and places, the shard of each of its parts, of the large groups.

    Large is what takes over half of a shard's room in a cell; at most
    3 * MAX_LARGE groups are.
    """
    sums = rows.groupBy("group").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")
    )
    share = F.greatest(*[F.col(m) / float(max(t, 1)) for m, t in zip(MEASURES, total)])
    least = max(1 / (2 * cells * shards), 1 / MAX_LARGE)
    large = sums.where((F.col("rows") > 1) & (share > least)).toPandas().sort_values("group")
    sizes = large[MEASURES].to_numpy(dtype=float)
    filled = (sizes / np.maximum(total, 1)).max(axis=1, initial=0) * shards
    parts = np.where(filled > 1, shards, 1)
    each = np.repeat(sizes / parts[:, None], parts, axis=0)
    chosen = place_groups(each, shards, total, np.zeros((shards, len(MEASURES))))
    places = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(parts)), pa.int32()), pa.array(chosen, pa.int32())
    )
    groups = pa.array(large["group"].to_numpy(dtype=np.int64))
    return rows.sparkSession.createDataFrame(pa.table({"group": groups, "places": places}))


def assign_shards(
    documents: DataFrame, shards: int, initial: list[str], continuation: list[str]
) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row.

    documents has doc_id and text; other columns are ignored.  Tokens are word
    pieces of the vocabulary given (see token_counts).  size is the
    text's UTF-8 bytes and a row's overhead; a null text has no bytes, no
    checksum and forms a group with other null texts.  Slots count a shard's
    rows from 0 without gaps.  Repeated rows are placed each; an empty table
    gives no rows.
    """
    checkpoint_dir(documents.sparkSession)
    measured = documents.select(
        "doc_id", "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("group"),
    )
    kept = ["doc_id", "size", "text_crc32", "group"]
    rows = count_tokens(measured, initial, continuation, kept).withColumnRenamed("n_tokens", "tokens").checkpoint()
    sums = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    total = np.array([n or 0 for n in sums], dtype=float)
    cells = -(-int(total[2]) // CELL_ROWS) or 1
    large = _place_large(rows, total, cells, shards)
    part = F.pmod(F.xxhash64("doc_id"), F.array_size("places")).cast("int")
    spread = F.when(F.col("places").isNotNull(), F.col("doc_id"))
    dealt = rows.join(F.broadcast(large), "group", "left").select(
        *rows.columns,
        F.coalesce(F.get("places", part), F.lit(-1)).alias("fixed"),
        F.pmod(F.xxhash64("group", spread), F.lit(cells)).alias("cell"),
    )

    def place(cell: pd.DataFrame) -> pd.DataFrame:
        # In an order of their own, so that a task that is run again agrees.
        cell = cell.sort_values(["group", "doc_id"], kind="stable", ignore_index=True)
        sizes = cell.assign(rows=1)[MEASURES].to_numpy(dtype=float)
        shard, turn = cell["fixed"].to_numpy(dtype=np.int64, copy=True), int(cell["cell"].iloc[0]) % shards
        free = shard < 0
        used = np.zeros((shards, len(MEASURES)))
        np.add.at(used, shard[~free], sizes[~free])
        groups, group = np.unique(cell["group"].to_numpy()[free], return_inverse=True)
        wanted = np.zeros((len(groups), len(MEASURES)))
        np.add.at(wanted, group, sizes[free])
        chosen = place_groups(wanted, shards, sizes.sum(axis=0), np.roll(used, -turn, axis=0))
        shard[free] = (chosen[group] + turn) % shards
        shard = pd.Series(shard)
        place_in_cell = shard.groupby(shard).cumcount()
        return cell[["doc_id", "size", "text_crc32", "cell"]].assign(shard=shard, place=place_in_cell)

    placed = dealt.groupBy("cell").applyInPandas(
        place, "doc_id bigint, size bigint, text_crc32 bigint, cell bigint, shard int, place bigint"
    ).checkpoint()
    # One row per cell and shard.
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("cell", "shard").count()
        .select("cell", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    return placed.join(before, ["cell", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")
    )
