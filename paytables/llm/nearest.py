"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by its projections on random directions, each cut into
four slots.  A query visits a table's buckets in the order of the estimated
chance that they hold a near neighbour, given how far its own projections lie
from the slots, until the chances add up to a target.  What the tables find is
ranked by the exact inner product.

The largest inner products are the smallest distances once all vectors are
given equal length by one more component.  Slot widths, the neighbours'
distance and the target are fitted on a bounded sample; every row is indexed.

Buckets are put together, or split by a hash of vec_id, into shelves of about
equal size.  A query travels once to each shelf it visits, the most promising
shelves first.  It goes in rounds, each of four times as many shelves, and from
the second on a shelf returns only what beats the query's weakest neighbour so
far.  So each round adds about as many rows as the one before, and what is found
grows with the number of queries, not with that of the shelves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytables.llm.components import stored
from paytables.llm.vectors import is_usable, to_matrix
from paytables.session import checkpoint_dir

TABLES, DIRECTIONS, SLOTS = 4, 6, 4
BUCKETS = SLOTS**DIRECTIONS
SHELF_ROWS = 6_000
FIRST_SHELVES = 2  # in a query's first round; later rounds go to four times as many
SAMPLE_ROWS = 8_000
SAMPLE_QUERIES = 200
WANTED_RECALL = 0.97
_normal = np.vectorize(lambda x: (1 + erf(x / 2**0.5)) / 2, otypes=[float])


class Hashing:
    """The hash tables, fitted on a sample of the vectors."""

    def __init__(self, sample: np.ndarray, longest: float, wanted: int, seed: int = 0):
        axes = sample.shape[1] + 1
        random = np.random.default_rng(seed)
        self._longest = longest
        self._directions = random.standard_normal((axes, TABLES * DIRECTIONS))
        self._directions /= np.linalg.norm(self._directions, axis=0)
        projected = self._lengthened(sample) @ self._directions
        width = projected.std(axis=0) + 1e-12
        shift = projected.mean(axis=0) + random.uniform(-0.25, 0.25, len(width)) * width
        self._edges = shift + np.outer(np.arange(1 - SLOTS // 2, SLOTS // 2), width)
        queries = sample[:SAMPLE_QUERIES]
        scores = queries @ sample.T
        scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        near = np.argsort(-scores, axis=1)[:, : min(wanted, len(sample) - 1)]
        squares = self._distances(queries, np.take_along_axis(scores, near, axis=1))
        self._spread = np.sqrt(squares.mean() / axes) if squares.size else 1.0
        self.target = self._fit_target(queries, sample, near)

    def _lengthened(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.maximum(self._longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0)
        return np.hstack([vectors, np.sqrt(missing)])

    def _scaled(self, queries: np.ndarray) -> np.ndarray:
        """Queries as long as the vectors; their own length changes no ranking."""
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return np.hstack([units * self._longest, np.zeros((len(queries), 1))])

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.maximum(2 * self._longest**2 - 2 * self._longest * scores / lengths, 0)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        projected = self._lengthened(vectors) @ self._directions
        slots = (projected[:, None, :] >= self._edges).sum(axis=1)
        return slots.reshape(len(vectors), TABLES, DIRECTIONS) @ SLOTS ** np.arange(DIRECTIONS)

    def chances(self, queries: np.ndarray) -> np.ndarray:
        """Estimated chance that a bucket holds a given near neighbour, per table."""
        projected = self._scaled(queries) @ self._directions
        below = _normal((self._edges - projected[:, None, :]) / self._spread)
        outer = np.zeros((len(queries), 1, below.shape[2]))
        slots = np.diff(np.concatenate([outer, below, outer + 1], axis=1), axis=1)
        slots = slots.reshape(len(queries), SLOTS, TABLES, DIRECTIONS)
        chance = np.ones((len(queries), TABLES, 1))
        for i in range(DIRECTIONS):  # the last direction counts most in a bucket's number
            one = slots[:, :, :, i].transpose(0, 2, 1)
            chance = (one[:, :, :, None] * chance[:, :, None, :]).reshape(len(queries), TABLES, -1)
        return chance

    def visits(self, queries: np.ndarray, rows: np.ndarray, least: int, target: float) -> np.ndarray:
        """The chances of the buckets that each query visits, 0 for the others.

        rows has the number in each bucket.  A query goes on until the chances reach
        the target and least rows are seen.
        """
        chance = self.chances(queries)
        order = np.argsort(-chance, axis=2, kind="stable")
        sorted_chance = np.take_along_axis(chance, order, axis=2)
        before = np.cumsum(sorted_chance, axis=2) - sorted_chance
        held = np.take_along_axis(np.broadcast_to(rows, chance.shape), order, axis=2)
        seen = np.cumsum(held, axis=2) - held
        visited = np.zeros(chance.shape, dtype=bool)
        np.put_along_axis(visited, order, (before < target) | (seen < least), axis=2)
        return np.where(visited & (rows > 0), np.maximum(chance, 1e-300), 0)

    def _fit_target(self, queries: np.ndarray, sample: np.ndarray, near: np.ndarray) -> float:
        """The smallest target that finds enough of the sample's neighbours."""
        buckets = self.buckets(sample)
        rows = np.array([np.bincount(b, minlength=BUCKETS) for b in buckets.T])
        for target in np.arange(0.05, 1, 0.05):
            found = np.zeros(near.shape, dtype=bool)
            visited = self.visits(queries, rows, 0, target) > 0
            for table in range(TABLES):
                found |= np.take_along_axis(visited[:, table], buckets[near, table], axis=1)
            if found.mean() >= WANTED_RECALL:
                return float(target)
        return 1.0


def _shelves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shelf and number of shelves of every bucket, by its number of rows."""
    first, parts = np.zeros(rows.size, dtype=np.int64), np.ones(rows.size, dtype=np.int64)
    shelf, held = 0, 0
    for i, n in enumerate(rows.ravel().tolist()):
        if held and held + n > SHELF_ROWS:
            shelf, held = shelf + 1, 0
        first[i], parts[i] = shelf, max(1, -(-n // SHELF_ROWS))
        if parts[i] > 1:
            shelf += int(parts[i])
        else:
            held += n
    return first, parts


def _best(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, wanted: int):
    """Numbers and exact scores of each query's best vectors, earlier ones on ties."""
    if scores.shape[1] > wanted:
        least = np.partition(scores, -wanted, axis=1)[:, -wanted, None]
        scores = np.where(scores >= least - 1e-9 * np.abs(least), scores, -np.inf)
    query, vector = np.nonzero(scores > -np.inf)
    # Matrix products may round equal vectors apart; this does not.
    exact = np.concatenate(
        [np.empty(0)]
        + [
            np.einsum("ij,ij->i", queries[query[i : i + 50_000]], vectors[vector[i : i + 50_000]])
            for i in range(0, len(query), 50_000)
        ]
    )
    order = np.lexsort((vector, -exact, query))
    query, vector, exact = query[order], vector[order], exact[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < wanted], vector[rank < wanted], exact[rank < wanted]


def nearest(embeddings: DataFrame, queries: DataFrame, wanted: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest vectors.

    Both inputs have vec_id and embedding (array<float>); other columns are
    ignored.  Nearest are the largest inner products, in double precision; ties
    go to the smaller vec_id.  A query never finds rows of its own vec_id; repeated
    rows are found once.  Rows with a null vec_id, and vectors that are null, zero
    or hold null or infinite parts, take no part, and neither do vectors of another
    length than most.  If there are fewer rows than wanted, all are returned.
    """
    checkpoint_dir(embeddings.sparkSession)
    usable = F.col("vec_id").isNotNull() & is_usable()
    rows, asked = (x.select("vec_id", "embedding").where(usable) for x in (embeddings, queries))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    size = rows.agg(
        F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"), F.mode(F.size("embedding"), True).alias("axes")
    ).first()
    if not size.n:
        return embeddings.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    rows, asked = (x.where(F.size("embedding") == size.axes) for x in (rows, asked))
    share = min(1.0, 1.2 * SAMPLE_ROWS / size.n)
    sample = rows.select("embedding").sample(share, seed=1).limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        sample = rows.select("embedding").limit(SAMPLE_ROWS).toArrow()
    hashing = Hashing(to_matrix(sample.column("embedding")), size.longest, wanted)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = hashing.buckets(to_matrix(batch.column("embedding")))
                codes = (buckets + np.arange(TABLES) * BUCKETS).ravel()
                each = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), TABLES)))
                yield pa.RecordBatch.from_arrays(
                    [*each.columns, pa.array(codes)], names=["vec_id", "embedding", "code"]
                )

    index = rows.mapInArrow(hashed, "vec_id bigint, embedding array<float>, code bigint")
    held = np.zeros((TABLES, BUCKETS), dtype=np.int64)
    for row in index.groupBy("code").count().collect():  # at most TABLES * BUCKETS
        held.flat[row.code] = row["count"]
    first, parts = _shelves(held)

    def shelved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashed(batches):
            code, vec_id = batch.column("code").to_numpy(), batch.column("vec_id").to_numpy()
            yield batch.append_column("shelf", pa.array(first[code] + vec_id % parts[code]))

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 128):
                some = batch.slice(low, 128)
                visited = hashing.visits(
                    to_matrix(some.column("embedding")), held, wanted + 1, hashing.target
                )
                visited = visited.reshape(len(visited), -1)
                query, code = np.nonzero(visited)
                times = parts[code]
                query, code, chance = (np.repeat(x, times) for x in (query, code, visited[query, code]))
                part = np.arange(len(code)) - np.repeat(np.cumsum(times) - times, times)
                shelf = first[code] + part
                order = np.lexsort((code, shelf, query))
                query, code, shelf, chance = query[order], code[order], shelf[order], chance[order]
                new = np.flatnonzero(np.diff(query, prepend=-1) | np.diff(shelf, prepend=-1))
                each = some.take(pa.array(query[new]))
                best_first = np.lexsort((-np.maximum.reduceat(chance, new), query[new])) if len(new) else new
                place = np.empty(len(new), dtype=np.int64)
                place[best_first] = np.arange(len(new)) - np.searchsorted(query[new], query[new])
                turn = np.ceil(np.log2((place + 1) / FIRST_SHELVES) / 2).clip(0).astype(np.int32)
                codes = pa.ListArray.from_arrays(
                    pa.array(np.append(new, len(code)), pa.int32()), pa.array(code)
                )
                yield pa.RecordBatch.from_arrays(
                    [*each.columns, codes, pa.array(shelf[new]), pa.array(turn)],
                    names=["vec_id", "embedding", "codes", "shelf", "turn"],
                )

    def search(shelf: pa.Table, visitors: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.float64())})
        if not shelf.num_rows or not visitors.num_rows:
            return empty
        shelf = shelf.sort_by("vec_id")
        vec_id, vectors = shelf.column("vec_id").to_numpy(), to_matrix(shelf.column("embedding"))
        codes, code = np.unique(shelf.column("code").to_numpy(), return_inverse=True)
        # A vector may stand here for several tables; it is one candidate.
        same = (np.diff(vec_id) == 0) & (vectors[1:] == vectors[:-1]).all(axis=1)
        once = np.concatenate([[0], np.flatnonzero(~same) + 1])
        vec_id, vectors = vec_id[once], vectors[once]
        found = [empty]
        for low in range(0, visitors.num_rows, 256):
            some = visitors.slice(low, 256).combine_chunks()
            query_id, queries = some.column("vec_id").to_numpy(), to_matrix(some.column("embedding"))
            lists = some.column("codes").combine_chunks()
            visited = np.zeros((len(query_id), len(codes)), dtype=bool)
            asked_codes = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(codes, asked_codes), len(codes) - 1)
            here = codes[at] == asked_codes
            owner = np.repeat(np.arange(len(query_id)), lists.value_lengths().to_numpy())
            visited[owner[here], at[here]] = True
            allowed = np.logical_or.reduceat(visited[:, code], once, axis=1)
            allowed &= query_id[:, None] != vec_id
            scores = queries @ vectors.T
            least = some.column("least").to_numpy()[:, None]  # what matrix products round off is not decisive
            scores = np.where(allowed & (scores >= least - 1e-9 * np.abs(least) - 1e-300), scores, -np.inf)
            query, vector, score = _best(scores, queries, vectors, wanted)
            found.append(
                pa.table({"query_id": query_id[query], "vec_id": vec_id[vector], "score": score})
            )
        return pa.concat_tables(found)

    shelves = stored(rows.mapInArrow(
        shelved, "vec_id bigint, embedding array<float>, code bigint, shelf bigint"
    ))
    visitors = stored(asked.mapInArrow(
        visiting, "vec_id bigint, embedding array<float>, codes array<bigint>, shelf bigint, turn int"
    ))
    # A vector found by several tables has one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = None
    for turn in range((visitors.agg(F.max("turn")).first()[0] or 0) + 1):
        now = visitors.where(F.col("turn") == turn).drop("turn")
        if best is None:
            now = now.withColumn("least", F.lit(float("-inf")))
        else:
            weakest = best.where(F.col("rank") == wanted).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
            now = now.join(weakest, "vec_id", "left").fillna(float("-inf"), "least")
        found = shelves.groupBy("shelf").cogroup(now.groupBy("shelf")).applyInArrow(
            search, "query_id bigint, vec_id bigint, score double"
        )
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", rank).where(F.col("rank") <= wanted).distinct())
    return best.select("query_id", "rank", "vec_id", "score")
