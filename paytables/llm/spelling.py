"""Grouping of spelling variants by blocked Gram matrices of letter counts.

One edit changes a word's letter counts by a squared distance of at most two.
The squared distances of a block of words to another come from one matrix
product, and only the few pairs within two are compared letter by letter.

Blocks hold words of one length, further divided by how many of their letters
fall into each of four classes.  An edit changes one of these numbers by one,
or two of them by one in opposite directions, so a block has to be compared only
with itself and a few neighbours.  Large blocks are cut into parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.llm.components import stored

CLASSES = 4
PART_WORDS = 2_000
MOST_COUNTED = 300_000  # distinct words that a task holds before it passes them on

# Latin-1 text by byte: letters in lower case (only A-Z have one), the rest blank.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256)
)
_ALPHABET = [chr(c) for c in range(256) if WORD_BYTES[c] == c != 32]


def count_words(documents: DataFrame, min_length: int) -> DataFrame:
    """word and n, its occurrences, for all words of at least min_length letters.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in ``text``, with
    A-Z in lower case.  A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= min_length]
            counts.clear()
            words, numbers = zip(*kept) if kept else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(numbers, pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(text.as_py().encode("latin-1", "replace").translate(WORD_BYTES).split())
                if len(counts) > MOST_COUNTED:
                    yield passed_on()
        yield passed_on()

    found = documents.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _steps() -> list[list[int]]:
    """How the class numbers of two near words can differ, each pair of blocks once."""
    one = np.eye(CLASSES, dtype=int)
    return [
        [0] * CLASSES, *one.tolist(),
        *[(one[i] - one[j]).tolist() for i in range(CLASSES) for j in range(i)],
    ]


def _one_edit(left: np.ndarray, right: np.ndarray, short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one edit turns left's words into right's, given as rows of letters.

    short and long are the words' lengths; rows are filled up with zeros.
    """
    width = left.shape[1]
    differ = left != right
    replaced = (short == long) & (differ.sum(axis=1) == 1)
    # One letter more: the common start and the common end together hold the shorter word.
    start = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shifted = left != np.pad(right[:, 1:], ((0, 0), (0, 1)))
    last = np.where(shifted.any(axis=1), width - shifted[:, ::-1].argmax(axis=1), 0)
    return replaced | ((long == short + 1) & (last <= start))


def _near(left: pa.Table, right: pa.Table) -> pa.Table:
    """The pairs of a left and a right word that are one edit apart."""
    words = [np.array([w.encode("latin-1") for w in x.column("word").to_pylist()]) for x in (left, right)]
    width = max(w.dtype.itemsize for w in words) + 1
    letters = [w.astype(f"S{width}").view(np.uint8).reshape(len(w), width) for w in words]
    lengths = [(x > 0).sum(axis=1) for x in letters]
    counts = []
    for x in letters:
        # A letter's number modulo 32; what falls together only brings words closer.
        cells = np.where(x > 0, x & 31, 32) + 33 * np.arange(len(x))[:, None]
        table = np.bincount(cells.ravel(), minlength=33 * len(x)).reshape(len(x), 33)
        counts.append(table[:, :32].astype(float))
    squares = [(x**2).sum(axis=1) for x in counts]
    near = squares[0][:, None] + squares[1] - 2 * counts[0] @ counts[1].T <= 2
    a, b = np.nonzero(near)
    found = []
    for low in range(0, len(a), step := max(1, 20_000_000 // width)):
        i, j = a[low : low + step], b[low : low + step]
        swap = lengths[0][i] > lengths[1][j]
        first, second = letters[0][i], letters[1][j]
        first[swap], second[swap] = letters[1][j[swap]], letters[0][i[swap]]
        sizes = np.sort([lengths[0][i], lengths[1][j]], axis=0)
        one = _one_edit(first, second, *sizes)
        found.append(np.stack([i[one], j[one]]))
    i, j = np.concatenate([np.empty((2, 0), int), *found], axis=1)
    return pa.table({
        "word": left.column("word").take(pa.array(i)), "n": left.column("n").take(pa.array(i)),
        "near": right.column("word").take(pa.array(j)), "near_n": right.column("n").take(pa.array(j)),
    })


PAIRS = "word string, n bigint, near string, near_n bigint"


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions, with their n.

    words has word (distinct, of Latin-1 letters) and n.
    """
    members = ["".join(c for c in _ALPHABET if (ord(c) & 31) % CLASSES == k) for k in range(CLASSES)]
    numbers = F.array(*[
        F.length("word") - F.length(F.translate("word", letters, "")) for letters in members
    ])
    words = words.select("word", "n", numbers.alias("block"))
    parts = words.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part")
    filed = stored(words.join(parts, "block").select("word", "n", "block", part))
    files = filed.select("block", "part").distinct()
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in _steps()])).alias("step")
    first = files.select(F.col("block").alias("a_block"), F.col("part").alias("a_part"), step)
    first = first.withColumn("b_block", F.zip_with("a_block", "step", lambda x, y: x + y)).drop("step")
    second = files.select(F.col("block").alias("b_block"), F.col("part").alias("b_part"))
    meetings = first.join(second, "b_block").where("a_block != b_block OR a_part <= b_part")

    def side(name: str) -> DataFrame:
        # Named anew on each side: Spark doesn't group a table with itself.
        here = filed.toDF("word", "n", f"{name}_block", f"{name}_part")
        return here.join(meetings, [f"{name}_block", f"{name}_part"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _near(left, right)

    keys = ["a_block", "a_part", "b_block", "b_part"]
    found = side("a").groupBy(*keys).cogroup(side("b").groupBy(*keys)).applyInArrow(compare, PAIRS)
    swapped = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # A part compared with itself has given both directions already.
    return found.union(swapped).distinct()


def group_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with the form it is likely a misspelling of.

    A word's form is the most frequent word one edit away (ties: the first in
    code-point order), if it is at least ``ratio`` times as frequent; its root is
    reached by going from form to form.  Columns: word, form, root, n, n_near (words
    one edit away) and form_n.  Without documents there are no rows.
    """
    words = stored(count_words(documents, min_length).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(enough, -F.col("best.less")).alias("form_n"),
    ))
    # Each form is ratio times as frequent as the word, so chains are short; every round halves them.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
