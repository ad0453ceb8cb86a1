"""Joining texts that a few typing slips turn into one another."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir

ENDINGS = (0, 6, 12, 18, 24)  # lengths tried for an ending that many texts share
SLICE = 500  # texts taken at once; each gives some hundred signs


def _cut(length: int, ending: int) -> int:
    """Where a text is cut in two: in the middle of what comes before a usual ending."""
    return max((length - ending) // 2, length // 4)


def _shortened(part: str, gone: int) -> set[str]:
    """The part with ``gone`` letters left out, in every way."""
    found = {part}
    for _ in range(gone):
        found = {text[:i] + text[i + 1 :] for text in found for i in range(len(text))} or found
    return found


def _usual_ending(texts: DataFrame) -> int:
    """The ending for which the fewest pairs of texts have one of their two parts in common."""
    length = F.length("text")
    parts = []
    for ending in ENDINGS:
        cut = F.greatest(F.floor((length - ending) / 2), F.floor(length / 4)).cast("int")
        for side, part in enumerate((F.substring("text", F.lit(1), cut), F.substring("text", cut + 1, length))):
            parts.append(F.struct(F.lit(ending).alias("ending"), F.xxhash64(F.lit(side), length, part).alias("part")))
    shared = texts.select(F.explode(F.array(*parts)).alias("p")).groupBy("p").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = shared.groupBy("p.ending").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
    best = pairs.orderBy("pairs", "ending").first()  # a row per ending tried
    return best.ending if best else 0


def similar_texts(texts: DataFrame, slips: int) -> DataFrame:
    """a, b and edits for all pairs of different texts at most ``slips`` edits apart.

    texts has a column text, whose distinct values are compared; a is the smaller.
    An edit inserts, deletes or replaces one character.

    The shorter text of a pair is cut in two, so one of its parts has at most half
    of the edits.  That part and as many letters at the same end of the other text
    become equal by leaving out that number of letters from each.  Texts that meet
    so have about half their letters in common, and an ending that many texts
    share, such as an e-mail address's, doesn't count as half a text.
    """
    checkpoint_dir(texts.sparkSession)
    distinct = texts.select("text").where("text IS NOT NULL").distinct()
    distinct = distinct.select(F.monotonically_increasing_id().alias("id"), "text").checkpoint()
    ending, gone = _usual_ending(distinct), slips // 2

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = []
                for id, text in zip(*(column.to_pylist() for column in batch.slice(start, SLICE).columns)):
                    for longer in range(min(slips, len(text)) + 1):  # than the text it is compared with
                        length = len(text) - longer
                        cut = _cut(length, ending)
                        rows += [(id, longer, length, True, sign) for sign in _shortened(text[:cut], gone)]
                        rows += [(id, longer, length, False, sign) for sign in _shortened(text[len(text) - length + cut :], gone)]
                types = (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.string())
                columns = zip(*rows) if rows else [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["id", "longer", "length", "start", "sign"]
    found = distinct.mapInArrow(signs, "id long, longer int, length int, start boolean, sign string").select(
        "id", "longer", F.xxhash64("length", "start", "sign").alias("sign")
    )
    # Spark takes the signs for as small as the texts they come from, so the kind of join is named.
    one = found.where("longer = 0").select(F.col("id").alias("one"), "sign").hint("merge")
    other = found.select(F.col("id").alias("other"), "longer", "sign")
    met = one.join(other, "sign").where((F.col("longer") > 0) | (F.col("one") < F.col("other"))).select("one", "other").distinct()
    # Different signs with one hash only add pairs, which the comparison drops.
    first, second = distinct.toDF("one", "x"), distinct.toDF("other", "y")
    pairs = met.join(first.hint("merge"), "one").join(second.hint("merge"), "other")
    edits = F.levenshtein("x", "y", slips)
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), edits.alias("edits")).where("edits >= 0")
