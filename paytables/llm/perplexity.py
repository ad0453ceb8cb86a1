"""Quality filter: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman,
1999) over five-byte sequences, counted over all trusted documents but for a
held-out part.  A document is rejected when its perplexity per byte exceeds
what nearly all held-out trusted documents of its language stay under.  Where
these are few, their greatest perplexity says little about the next clean text,
so the threshold gets a margin that shrinks with their number; a language with
next to none is not judged.

The counts are held in shards, by the two bytes that a sequence's histories
and endings have in common, so each shard estimates its sequences alone.
Scoring a corpus would join every sequence of every text with the shards.
Most are among the most frequent ones, though; those are scored first, and
their table, which has a fixed greatest size, goes to every task.  Only what
is not in it is joined.  The result is the same as if everything were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir
from paytables.llm.texts import text_version

ORDER = 5
SHARED = 2  # lower orders up to this one are one dense table
START = b"\n" * (ORDER - 1)
MAX_FREQUENT = 2**20
SLOT_BITS = 21
SLICE_BYTES = 2**20
MAX_SENT_IDS = 2**23  # about 250 MB as a broadcast table
HELD_OUT = 5  # every fifth trusted document sets the thresholds
LEAST_KNOWN = 5  # held-out texts that a language needs to be judged
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mask(order: int) -> int:
    return (1 << 8 * order) - 1


def sequences(content: bytes) -> np.ndarray:
    """The number of each sequence of ORDER bytes, by its first byte."""
    data = np.frombuffer(content, dtype=np.uint8).astype(np.int64)
    count = max(0, len(data) - ORDER + 1)
    found = np.zeros(count, dtype=np.int64)
    for i in range(ORDER):
        found <<= 8
        found |= data[i : i + count]
    return found


def discounts(numbers: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more.

    numbers says how many sequences have a count of 1, 2, 3 and 4.  Where
    they are too few for an estimate, the discount stays within its count.
    """
    one, two, three, four = (max(n, 1) for n in numbers)
    share = one / (one + 2 * two)
    wanted = [0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.clip(wanted, [0, 0.1, 0.2, 0.3], [0, 0.9, 1.8, 2.7])


class _Level:
    """One order of the model: discounted counts and the weight left per history."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, off: np.ndarray):
        self._keys = keys
        taken = off[np.minimum(counts, 3)]
        self._histories, first = np.unique(keys >> 8, return_index=True)
        total = np.add.reduceat(counts, first) if len(keys) else np.empty(0)
        self._left = (np.add.reduceat(taken, first) if len(keys) else total) / total
        self._seen = (counts - taken) / np.repeat(total, np.diff(np.append(first, len(keys))))

    def apply(self, asked: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Interpolate with the lower order; an unseen history leaves it as it is."""
        if not len(self._keys):
            return lower
        history = asked >> 8
        at = np.minimum(np.searchsorted(self._histories, history), len(self._histories) - 1)
        key = np.minimum(np.searchsorted(self._keys, asked), len(self._keys) - 1)
        seen = np.where(self._keys[key] == asked, self._seen[key], 0.0)
        return np.where(self._histories[at] == history, seen + self._left[at] * lower, lower)


@dataclass(frozen=True)
class Model:
    """Counts of sequences, and what all shards need: discounts and the lower orders."""

    counts: DataFrame  # sequence, n
    off: dict[int, np.ndarray]
    pairs: np.ndarray  # probability of a byte after another

    def score(self, asked: DataFrame) -> DataFrame:
        """sequence and score, the logarithm of its last byte's probability."""
        spark, off, pairs = asked.sparkSession, self.off, self.pairs
        shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        shared = F.shiftright("sequence", 8).bitwiseAND(F.lit(_mask(SHARED)))
        shard = F.pmod(F.xxhash64(shared), F.lit(shards)).alias("shard")

        def estimate(known: pa.Table, wanted: pa.Table) -> pa.Table:
            keys, counts = (known.column(c).to_numpy() for c in ("sequence", "n"))
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            levels = {}
            for n in range(ORDER, SHARED, -1):
                levels[n] = _Level(keys, counts, off[n])
                keys, counts = np.unique(keys & _mask(n - 1), return_counts=True)
            sequence = wanted.column("sequence").to_numpy()
            found = pairs[sequence & _mask(SHARED)]
            for n in range(SHARED + 1, ORDER + 1):
                found = levels[n].apply(sequence & _mask(n), found)
            return pa.table({"sequence": sequence, "score": np.log(found)})

        return (
            self.counts.select("sequence", "n", shard).groupBy("shard")
            .cogroup(asked.select("sequence", shard).groupBy("shard"))
            .applyInArrow(estimate, "sequence bigint, score double")
        )


def _count(documents: DataFrame) -> DataFrame:
    """How often each sequence occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole, 8 * SLICE_BYTES)):
            texts = [START + text.as_py().encode() for text in batch.column("text")]
            found, n = np.unique(
                np.concatenate([sequences(text) for text in texts]), return_counts=True
            )
            yield pa.RecordBatch.from_pydict({"sequence": found, "n": n})

    counted = documents.where("text != ''").select("text").mapInArrow(
        count, "sequence bigint, n bigint"
    )
    return counted.groupBy("sequence").agg(F.sum("n").alias("n"))


def train(documents: DataFrame, trusted: DataFrame) -> Model:
    """Count the documents whose doc_id is in trusted, and estimate the discounts.

    Up to MAX_SENT_IDS ids go to every task, so no text is shuffled to find its
    label; more ids are joined by a shuffle.
    """
    ids = trusted.select("doc_id").checkpoint()
    if ids.count() <= MAX_SENT_IDS:
        ids = F.broadcast(ids)
    counts = _count(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")).checkpoint()
    level, off = counts, {}
    for order in range(ORDER, SHARED, -1):
        numbers = level.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
        off[order] = discounts(list(numbers))
        shorter = F.col("sequence").bitwiseAND(F.lit(_mask(order - 1))).alias("sequence")
        level = level.groupBy(shorter).agg(F.count(F.lit(1)).alias("n"))
    followed = np.zeros(2 ** (8 * SHARED), dtype=np.int64)
    for row in level.collect():  # at most 65,536 pairs of bytes
        followed[row.sequence] = row.n
    pairs = np.full(len(followed), 1 / 256)
    for order in range(1, SHARED + 1):
        keys, n = np.flatnonzero(followed), followed[followed > 0]
        if order == 1:
            keys, n = np.unique(keys & _mask(1), return_counts=True)
        seen = [int((n == i).sum()) for i in range(1, 5)]
        pairs = _Level(keys, n, discounts(seen)).apply(np.arange(len(followed)) & _mask(order), pairs)
    return Model(counts, off, pairs)


class _Frequent:
    """Scores of the most frequent sequences, found by one look at a slot."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        self._keys = np.full(2**SLOT_BITS, -1, dtype=np.int64)
        self._scores = np.zeros(2**SLOT_BITS, dtype=np.float32)
        slots = self._slots(keys)
        self._keys[slots], self._scores[slots] = keys, scores
        moved = np.flatnonzero(self._keys[slots] != keys)
        moved = moved[np.argsort(keys[moved])]
        self._moved, self._moved_scores = np.append(keys[moved], 2**62), np.append(scores[moved], 0)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _MIX) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def look(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores, 0 where there is none, and the numbers of those without."""
        slots = self._slots(keys)
        scores = self._scores[slots].astype(float)
        other = np.flatnonzero(self._keys[slots] != keys)
        at = np.searchsorted(self._moved, keys[other])
        found = self._moved[at] == keys[other]
        scores[other] = np.where(found, self._moved_scores[at], 0)
        return scores, other[~found]


def _frequent(model: Model) -> _Frequent:
    """The table of the most frequent sequences, at most MAX_FREQUENT."""
    size = F.floor(F.log2("n") * 16)
    sizes = (
        model.counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    )  # at most 1,024
    room, least = MAX_FREQUENT, 1_024
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    found = model.score(model.counts.where(size >= least).select("sequence")).toArrow()
    return _Frequent(found.column("sequence").to_numpy(), found.column("score").to_numpy())


def _slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about size bytes of text, to bound a task's memory."""
    if batch.num_rows:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        turns = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
        for low, high in zip([0, *turns], [*turns, batch.num_rows]):
            yield batch.slice(low, high - low)


def _scored_by_table(documents: DataFrame, frequent: _Frequent) -> DataFrame:
    """One row per document: the table's part of its score, and what is left to join."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in (part for whole in batches for part in _slices(whole)):
            texts = [(text.as_py() or "").encode() for text in batch.column("text")]
            sizes = np.array([len(text) for text in texts], dtype=np.int64)
            nothing = np.empty(0, dtype=np.int64)
            left, times = [nothing] * len(texts), [nothing] * len(texts)
            sums = np.zeros(len(texts))
            keys = sequences(b"".join([START + text for text in texts]))
            scores, other = shared.value.look(keys)
            starts = np.cumsum(sizes + len(START)) - sizes - len(START)
            ends = starts + sizes
            for i in np.flatnonzero(sizes):
                sums[i] = scores[starts[i] : ends[i]].sum()
            for i in np.unique(np.searchsorted(starts, other, side="right") - 1):
                mine = other[np.searchsorted(other, starts[i]) : np.searchsorted(other, ends[i])]
                left[i], times[i] = np.unique(keys[mine], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(texts))),
                    *[batch.column(c) for c in ("doc_id", "lang", "version")],
                    pa.array(sizes), pa.array(sums),
                    *[pa.array(lists, pa.list_(pa.int64())) for lists in (left, times)],
                ],
                names=["row", "doc_id", "lang", "version", "size", "score", "left", "times"],
            )
            row += len(texts)

    return documents.select("doc_id", "lang", "text", text_version().alias("version")).mapInArrow(
        scored,
        "row bigint, doc_id bigint, lang string, version bigint, size bigint, score double, "
        "left array<bigint>, times array<bigint>",
    )


def perplexities(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang, version and perplexity of every row; null without text."""
    # Numbers its rows, so it must not be computed twice.
    rows = _scored_by_table(documents, _frequent(model)).checkpoint()
    left = rows.select("row", F.explode(F.arrays_zip("left", "times")).alias("pair")).select(
        "row", F.col("pair.left").alias("sequence"), F.col("pair.times").alias("times")
    )
    scores = model.score(left.select("sequence").distinct()).checkpoint()
    joined = (
        left.join(scores, "sequence").groupBy("row")
        .agg(F.sum(F.col("times") * F.col("score")).alias("joined"))
    )
    total = F.col("score") + F.coalesce("joined", F.lit(0.0))
    return rows.join(joined, "row", "left").select(
        "doc_id", "lang", "version",
        F.when(F.col("size") > 0, F.exp(-total / F.col("size"))).alias("perplexity"),
    )


def _student(quantile: float, freedom: F.Column) -> F.Column:
    """Quantile of Student's t distribution, by its expansion around the normal one."""
    z = NormalDist().inv_cdf(quantile)
    return (
        F.lit(z)
        + (z**3 + z) / 4 / freedom
        + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / freedom**2
        + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384 / freedom**3
    )


def thresholds(known: DataFrame, quantile: float) -> DataFrame:
    """lang and threshold of each language with enough known clean texts.

    known has lang, version and perplexity; copies of a text count once.  From
    1 / (1 - quantile) texts on, the threshold is their quantile.  Fewer cannot
    show it: the threshold is then at least the bound that the next text of a
    log-normal distribution stays under with that probability.
    """
    size, log = F.count(F.lit(1)), F.log("perplexity")
    freedom = F.greatest(size - 1, F.lit(1))
    spread = _student(quantile, freedom) * F.stddev(log) * F.sqrt(1 + 1 / size)
    seen = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    bound = F.when(size * (1 - quantile) < 1, F.exp(F.avg(log) + spread))
    return (
        known.dropDuplicates(["lang", "version"]).groupBy("lang")
        .agg(F.greatest(seen, bound).alias("threshold"), size.alias("size"))
        .where(F.col("size") >= LEAST_KNOWN).drop("size")
    )


def classify(documents: DataFrame, labels: DataFrame, quantile: float = 0.995) -> DataFrame:
    """doc_id, lang, version, perplexity, threshold and kept of every row.

    documents has doc_id, text and lang; labels has doc_id, quality and toxic;
    other columns are ignored.  Trusted are documents labelled as good and not
    toxic, under any of their labels.  A language with fewer than LEAST_KNOWN
    held-out trusted texts has no threshold and is kept whole; null counts as a
    language.  Texts that are null or empty have no perplexity and are kept.
    Repeated rows are judged each.
    """
    checkpoint_dir(documents.sparkSession)
    trusted = labels.where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    model = train(documents, trusted.where(~held_out))
    scored = perplexities(documents, model).checkpoint()
    known = scored.join(trusted.where(held_out), "doc_id", "left_semi").where("perplexity IS NOT NULL")
    limits = thresholds(known, quantile).withColumnRenamed("lang", "known_lang")
    return (
        scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("known_lang")), "left")
        .select(
            "doc_id", "lang", "version", "perplexity", "threshold",
            F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"),
        )
    )
