"""Ranked lexical search of many items at once by a dual-tree search.

Every task builds a hierarchy over its documents, whose nodes hold the greatest
contribution that each term makes to any document below them.  The items have a
hierarchy as well, whose nodes hold the terms of all items below them.  The
product of two nodes bounds every score between them.  If it is below the weakest
k-th best score of the node's items, the whole batch is left out; no document is
ever left out that belongs to a result.

Scores are whole numbers: a term's weight by rarity times a saturating count,
damped for long documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytables.llm.components import stored

ITEMS_AT_ONCE = 1_000
ITEM_LEAF, DOCUMENT_LEAF = 8, 64
TREE_CELLS = 8_000_000  # a tree covers as many documents as leave its leaves' maxima within this

# Text by byte: ASCII letters (in lower case) and digits and all of UTF-8's other bytes belong to terms.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; a null text has none."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


class Node:
    """A run of rows with the coordinate maxima over them; leaves have no parts."""

    def __init__(self, low: int, high: int, most: np.ndarray, parts: tuple[Node, ...] = ()):
        self.low, self.high, self.most, self.parts = low, high, most, parts


def hierarchy(leaves: list[Node]) -> Node:
    """Joins neighbours until one node is left."""
    while len(leaves) > 1:
        leaves = [
            Node(pair[0].low, pair[-1].high, reduce(np.maximum, [n.most for n in pair]), tuple(pair))
            for pair in (leaves[i : i + 2] for i in range(0, len(leaves), 2))
        ]
    return leaves[0]


class ItemSearch:
    """The items' hierarchy and their best documents so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, wanted: int):
        # Items that share their rarest term stand together.
        rarest = [min(terms, key=lambda t: (-weights[t], t)) for terms in items]
        self.order = sorted(range(len(items)), key=lambda i: rarest[i])
        self.weights = np.zeros((len(items), len(weights)))
        for row, item in enumerate(self.order):
            self.weights[row, items[item]] = weights[items[item]]
        self.root = hierarchy([
            Node(low, min(low + ITEM_LEAF, len(items)), self.weights[low : low + ITEM_LEAF].max(axis=0))
            for low in range(0, len(items), ITEM_LEAF)
        ])
        self.wanted = wanted
        self.best: list[list[tuple]] = [[] for _ in items]
        self.weakest = np.full(len(items), 1.0)  # only scores above 0 count

    def add_documents(self, ids: list, owner: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Search documents given by (document, term, contribution), ordered by document."""
        if not len(owner):
            return
        # Documents whose heaviest terms are alike stand together, which keeps the maxima tight.
        heaviest = np.lexsort((-self.weights.max(axis=0)[term] * value, owner))
        documents, first = np.unique(owner, return_index=True)
        rows = documents[np.argsort(term[heaviest[first]], kind="stable")]
        place = np.zeros(len(ids), dtype=np.int64)
        place[rows] = np.arange(len(rows))
        order = np.argsort(place[owner], kind="stable")
        at, term, value = place[owner][order], term[order], value[order]
        bounds = np.searchsorted(at, np.arange(0, len(rows) + DOCUMENT_LEAF, DOCUMENT_LEAF))

        def matrix(leaf: int) -> np.ndarray:
            here = slice(bounds[leaf], bounds[leaf + 1])
            table = np.zeros((min(DOCUMENT_LEAF, len(rows) - leaf * DOCUMENT_LEAF), self.weights.shape[1]))
            table[at[here] - leaf * DOCUMENT_LEAF, term[here]] = value[here]
            return table

        self._ids, self._matrix = [ids[r] for r in rows], matrix
        leaves = [
            Node(low, min(low + DOCUMENT_LEAF, len(rows)), matrix(low // DOCUMENT_LEAF).max(axis=0))
            for low in range(0, len(rows), DOCUMENT_LEAF)
        ]
        self._visit(self.root, hierarchy(leaves), None)

    def _visit(self, items: Node, documents: Node, table: np.ndarray | None) -> None:
        if items.most @ documents.most < self.weakest[items.low : items.high].min():
            return
        if documents.parts:
            # The more promising part first: it raises the bar for the other.
            for part in sorted(documents.parts, key=lambda d: -(items.most @ d.most)):
                self._visit(items, part, None)
            return
        table = self._matrix(documents.low // DOCUMENT_LEAF) if table is None else table
        if items.parts:
            for part in items.parts:
                self._visit(part, documents, table)
            return
        scores = self.weights[items.low : items.high] @ table.T
        for item, document in zip(*np.nonzero(scores >= self.weakest[items.low : items.high, None])):
            self._offer(items.low + item, scores[item, document], self._ids[documents.low + document])

    def _offer(self, item: int, score: float, doc_id: int | None) -> None:
        # The heap's first is the weakest: the lowest score, then the last id.
        entry, best = (score, -math.inf if doc_id is None else -doc_id), self.best[item]
        if len(best) < self.wanted:
            heapq.heappush(best, entry)
        else:
            heapq.heappushpop(best, entry)
        if len(best) == self.wanted:
            self.weakest[item] = best[0][0]

    def found(self) -> Iterator[tuple[int, int | None, int]]:
        """(item, doc_id, score) of each item's best documents."""
        for row, best in enumerate(self.best):
            for score, key in best:
                yield self.order[row], None if key == -math.inf else -key, int(score)


def _count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, length in terms, and the numbered terms with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                tally = Counter(found)
                known = sorted((numbers[t], tally[t]) for t in tally.keys() & numbers.keys())
                lengths.append(len(found))
                terms.append([t for t, _ in known])
                counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "length", "terms", "counts"],
            )

    schema = "doc_id bigint, length bigint, terms array<int>, counts array<bigint>"
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, schema)


def _search_block(documents: DataFrame, items: list[tuple[int | None, set[bytes]]], wanted: int) -> DataFrame:
    """item_id, doc_id, score: each task's best documents for every item."""
    numbers = {term: n for n, term in enumerate(sorted(set().union(*[terms for _, terms in items])))}
    counted = stored(_count_terms(documents, numbers).where("length > 0"))
    size = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("terms")).first()
    weights = np.zeros(len(numbers))
    # One row for each term of the items.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["count"] + 1)))
    asked = [np.array(sorted(numbers[t] for t in terms)) for _, terms in items]
    names = [item for item, _ in items]
    at_once = max(DOCUMENT_LEAF, TREE_CELLS // len(numbers) * DOCUMENT_LEAF // 2)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ItemSearch(asked, weights, wanted)
        for batch in _joined(batches, at_once):
            lists = batch.column("terms")
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            count = batch.column("counts").flatten().to_numpy()
            damping = 50 + 50 * batch.column("length").to_numpy() * size.documents // size.terms
            value = 1_000_000_000 * count // (1000 * count + 20 * damping[owner])
            found.add_documents(batch.column("doc_id").to_pylist(), owner, lists.flatten().to_numpy(), value)
        rows = list(found.found())
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i, _, _ in rows], pa.int64()), pa.array([d for _, d, _ in rows], pa.int64()),
             pa.array([s for _, _, s in rows], pa.int64())],
            names=["item_id", "doc_id", "score"],
        )

    return counted.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def search_items(documents: DataFrame, items: DataFrame, wanted: int = 50) -> DataFrame:
    """Each item's best documents: item_id, rank (from 1), doc_id and score.

    documents has doc_id and text, items has item_id and text; other columns are
    ignored.  Equal scores rank by doc_id, null ids last; repeated document rows
    rank one after the other.  The texts of one item_id count as one item.  Items
    without a term, and those that no document shares a term with, have no rows.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("bigint"), "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        # Around ITEMS_AT_ONCE items at a time.
        for item in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(item.item_id, set()).update(terms_of(item.text))
        asked = [(item, held) for item, held in terms.items() if held]
        if asked:
            found.append(_search_block(documents, asked, wanted))
    if not found:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = reduce(DataFrame.union, found).withColumn("part", F.spark_partition_id() % 64)
    # Tasks are brought together in two steps, so that their number doesn't matter.
    for keys in (["item_id", "part"], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= wanted)
    return rows.select("item_id", "rank", "doc_id", "score")
