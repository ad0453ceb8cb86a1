"""Removal of passages that repeat across documents, by content-defined chunks.

A text is cut where a gear rolling hash over the last sixteen bytes is smaller
than at the sixteen places on either side.  Equal passages are thus cut alike
wherever they stand and whatever was inserted before them, into chunks of 17
bytes at least and 33 on average.  The first occurrence of a chunk's digest, by doc_id, is kept.
Later ones are repeats, and are removed where they follow each other for at
least min_bytes; shorter stretches are common phrases and stay.

Only digests and places are shuffled to find repeats.  The first occurrence is
an aggregate with partial sums in every task, and is read back from a
checkpoint, so that a chunk found in a third of all documents can be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir

REACH = 16  # places on either side of a cut; a power of two
MIN_REPEAT_BYTES = 130  # about twenty words

_GEAR = np.random.default_rng(20).integers(0, 2**16, 256, dtype=np.uint16)


def cuts(content: bytes) -> np.ndarray:
    """Chunk limits of a text's UTF-8 bytes, its start and end included."""
    size = len(content)
    if not size:
        return np.zeros(1, dtype=np.int64)
    data = np.frombuffer(content, dtype=np.uint8)
    rolling = _GEAR[data]
    for shift in (1, 2, 4, 8):
        longer = rolling.copy()
        longer[shift:] += rolling[:-shift] << shift
        rolling = longer
    # The smallest hash among REACH places, by the last of them.
    smallest = np.full(size + 2 * REACH, 2**16 - 1, dtype=np.uint16)
    smallest[REACH : REACH + size] = rolling
    shift = 1
    while shift < REACH:
        smallest[shift:] = np.minimum(smallest[shift:], smallest[:-shift])
        shift *= 2
    before, after = smallest[REACH - 1 :][:size], smallest[2 * REACH :]
    ends = np.flatnonzero((rolling < before) & (rolling <= after)) + 1
    ends = ends[ends < size]
    ends = ends[data[ends] & 0xC0 != 0x80]  # never inside a character
    return np.concatenate([[0], ends, [size]])


def _chunks(documents: DataFrame) -> DataFrame:
    """doc_id, place and digest of every chunk.

    A place holds the chunk's number and, above it, the document's version,
    which tells apart different texts under one doc_id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            versions = batch.column("version").to_pylist()
            digests, places, counts = [], [], []
            for text, version in zip(batch.column("text"), versions):
                content = (text.as_py() or "").encode()
                limits = cuts(content).tolist()
                digests.extend(
                    [digest(content[low:high]) for low, high in zip(limits, limits[1:])]
                )
                counts.append(len(limits) - 1)
                places.append(np.arange(counts[-1]) + ((version or 0) << 32))
            doc_ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array(np.concatenate(places) if places else [], pa.int64()),
                    pa.array(np.array(digests, dtype=np.uint64).view(np.int64)),
                ],
                names=["doc_id", "place", "digest"],
            )

    return documents.select("doc_id", "text", "version").mapInArrow(
        cut, "doc_id bigint, place bigint, digest bigint"
    )


def without_repeats(text: str, repeated: np.ndarray, min_bytes: int) -> str:
    """The text without long stretches of the chunks whose numbers are given.

    Only whole words are removed: a stretch shrinks to the white space in it.
    """
    content = text.encode()
    limits = cuts(content)
    flags = np.zeros(len(limits) + 1, dtype=np.int8)
    flags[np.asarray(repeated, dtype=np.int64) + 1] = 1
    turns = np.flatnonzero(np.diff(flags))
    kept, at = [], 0
    for first, after in zip(turns[::2], turns[1::2]):
        low, high = int(limits[first]), int(limits[after])
        if high - low < min_bytes:
            continue
        stretch = content[low:high]
        if low and not content[low - 1 : low].isspace():
            stretch = stretch[len(stretch.split(None, 1)[0]) :] if not stretch[:1].isspace() else stretch
            low = high - len(stretch)
        if high < len(content) and not content[high : high + 1].isspace():
            last = stretch.rsplit(None, 1)
            if len(last) == 2 and not stretch[-1:].isspace():
                high -= len(last[1])
        if low and high < len(content) and not content[high : high + 1].isspace():
            low += not content[low - 1 : low].isspace()  # keep the words apart
        if high > low:
            kept.append(content[at:low])
            at = high
    return b"".join([*kept, content[at:]]).decode()


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """documents with repeated passages removed from text; all rows and columns stay.

    documents has doc_id, text and any other columns.  Null texts stay null
    and empty ones empty.  Rows that repeat both doc_id and text count as one
    document and come back alike.  Passages repeated inside one document are
    removed as well, but for the first.  A null doc_id counts as the smallest.
    """
    checkpoint_dir(documents.sparkSession)
    versioned = documents.select(
        "doc_id", "text", F.crc32("text").bitwiseAND(F.lit(0x7FFFFFFF)).alias("version")
    )
    chunks = _chunks(versioned)
    firsts = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last"))
        .where("first != last")
        .select("digest", "first")
        .checkpoint()
    )
    repeats = (
        chunks.join(firsts, "digest")
        .where(F.struct("doc_id", "place") != F.col("first"))
        .groupBy(
            F.col("doc_id").alias("repeat_doc_id"),
            F.shiftright("place", 32).alias("repeat_version"),
        )
        # At most the chunks of one document.
        .agg(F.collect_list(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("repeat_chunks"))
    )

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, chunks: pd.Series) -> pd.Series:
        return pd.Series(
            [
                text if text is None or chunks is None else without_repeats(text, chunks, min_bytes)
                for text, chunks in zip(texts, chunks)
            ],
            dtype=object,
        )

    version = F.crc32(documents["text"]).bitwiseAND(F.lit(0x7FFFFFFF))
    joined = documents.join(
        repeats,
        documents["doc_id"].eqNullSafe(repeats["repeat_doc_id"])
        & (F.coalesce(version, F.lit(0)) == repeats["repeat_version"]),
        "left",
    )
    return joined.select(
        *[
            cleaned(documents["text"], repeats["repeat_chunks"]).alias("text") if name == "text"
            else documents[name]
            for name in documents.columns
        ]
    )
