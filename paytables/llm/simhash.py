"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint has eight bytes.  Two that differ in at most four bits differ in
at most four bytes, so they share at least four bytes in place.  Fingerprints
are indexed by the bytes at three positions; twenty such triples are enough
for one to lie in any four positions.  Within a list of the index the shared
bytes of a pair are tallied, pairs under the guaranteed number are passed
over, and the rest are verified by their exact bit distance.

Equal fingerprints are one entry of the index, however many documents have
them.  A list reports its groups as links to their smallest member, never as
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytables.llm.components import connected_components, split_large_groups
from paytables.llm.texts import text_version
from paytables.session import checkpoint_dir

HASH_SEED = 42
POSITIONS = 8
MAX_BITS = 4
LIST_LIMIT = 20_000  # entries of an index list that one task compares


def position_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions of which any four positions hold one.

    Turan's design: with the positions in three rings, those within a ring and
    those with two positions in a ring and one in the next.
    """
    ring = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = []
    for triple in combinations(range(POSITIONS), 3):
        rings = sorted(ring[p] for p in triple)
        inside = rings[0] == rings[2]
        two = rings[1]  # the middle one belongs to the pair
        one = rings[0] if rings[1] == rings[2] else rings[2]
        if inside or (len(set(rings)) == 2 and one == (two + 1) % 3):
            wanted.append(triple)
    return wanted


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[: count - 1]]).tolist()
    stops = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[start:stop], HASH_SEED) for start, stop in zip(starts, stops)], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, count, 65_536):
        bits = np.unpackbits(hashes[low : low + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, the text's version and the fingerprint, as a signed long with the same bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            signed = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(signed)],
                names=["doc_id", "version", "fingerprint"],
            )

    return documents.select("doc_id", text_version().alias("version"), "text").mapInArrow(
        compute, "doc_id bigint, version bigint, fingerprint bigint"
    )


def group_near(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the number of the first one of its group."""
    first = np.arange(len(values))
    left = np.arange(len(values))
    while len(left):
        start, left = left[0], left[1:]
        frontier = [start]
        while frontier and len(left):
            differing = values[left] ^ values[frontier.pop()]
            shared = (differing.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(axis=1)
            near = shared >= POSITIONS - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            first[left[near]] = start
            frontier.extend(left[near].tolist())
            left = left[~near]
    return first


def _links(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links between the entries (node, fingerprint) that lie near each other."""
    bytes_at = [
        F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(POSITIONS)
    ]
    lists = [
        F.lit(number << 24)
        + F.shiftleft(bytes_at[a], 16) + F.shiftleft(bytes_at[b], 8) + bytes_at[c]
        for number, (a, b, c) in enumerate(position_triples())
    ]
    indexed = entries.select("node", "fingerprint", F.explode(F.array(*lists)).alias("list"))
    tasks = split_large_groups(indexed, ["list"], "node", LIST_LIMIT)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("list", "low", "high", "node", "fingerprint")
        rest = np.empty((5, 0), dtype=np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            """Rows are whole lists, in order; only lists of two or more matter."""
            changes = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
            bounds = np.concatenate([[0], np.flatnonzero(changes) + 1, [rows.shape[1]]])
            ends_a, ends_b = [], []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                nodes, values = rows[3:, bounds[i] : bounds[i + 1]]
                first = group_near(np.ascontiguousarray(values).view(np.uint64), max_bits)
                linked = first != np.arange(len(first))
                ends_a.append(nodes[linked])
                ends_b.append(nodes[first[linked]])
            empty = np.empty(0, dtype=np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([empty, *ends])) for ends in (ends_a, ends_b)],
                names=["a", "b"],
            )

        for batch in batches:
            new = np.array([batch.column(name).to_numpy().astype(np.int64) for name in names])
            rows = np.concatenate([rest, new], axis=1)
            if not rows.shape[1]:
                continue
            # The last list may go on in the next batch.
            last = (rows[:3] == rows[:3, -1:]).all(axis=0)
            rest, rows = rows[:, last], rows[:, ~last]
            if rows.shape[1]:
                yield links(rows)
        if rest.shape[1]:
            yield links(rest)

    return (
        tasks.select("list", "low", "high", "node", "fingerprint")
        .repartition("list", "low", "high")
        .sortWithinPartitions("list", "low", "high")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, version, fingerprint (long), component_id and kept of every row.

    documents has doc_id and text; other columns are ignored.  A-Z are
    lower-cased; words are parted by ASCII white space; a text of fewer words
    than a shingle is one shingle; null, empty and blank texts have
    fingerprint 0 and are linked like any others.  component_id is the smallest
    doc_id reachable over links of at most max_bits (4 or less) differing
    bits.  A row with a null doc_id gets its group's component_id, or null if
    no member has an id.  Repeated rows are kept; an empty table gives no rows.

    Texts are linked, not ids: different texts under one doc_id may be in
    different groups, and ``version`` tells them apart.  ``kept`` marks the one
    document that stands for the group, that with the smallest doc_id (of its
    texts, that with the smallest version); equal rows are marked alike.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    checkpoint_dir(documents.sparkSession)
    # Read twice below; computing it is the costly part.
    marked = fingerprints(documents, shingle).checkpoint()
    identity = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "version")
    entries = marked.groupBy("fingerprint").agg(F.min(identity).alias("first")).withColumn("node", F.col("fingerprint")).checkpoint()
    components = connected_components(_links(entries, max_bits))
    groups = entries.join(components, "node", "left").select(
        "fingerprint", "first", F.coalesce("component", "node").alias("group")
    ).checkpoint()
    firsts = groups.groupBy("group").agg(F.min("first").alias("first"))
    named = groups.select("fingerprint", "group").join(firsts, "group").select("fingerprint", "first").checkpoint()
    return marked.join(named, "fingerprint").select(
        "doc_id", "version", "fingerprint", F.col("first.doc_id").alias("component_id"),
        identity.eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """documents with one document of each group; their columns stay as they are.

    Every text, also null or empty ones, belongs to a group.  Of rows equal in
    doc_id and text one stays.
    """
    found = near_duplicates(documents, shingle, max_bits).groupBy("doc_id", "version").agg(
        F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows")
    ).where("NOT kept OR rows > 1").checkpoint()

    def same(others: DataFrame):
        return documents["doc_id"].eqNullSafe(others["other_id"]) & (text_version() == others["other_version"])

    others = found.toDF("other_id", "other_version", "kept", "rows")
    once = documents.join(others, same(others), "left_anti")
    if found.where("kept").isEmpty():  # no row that stays is repeated
        return once
    repeated = documents.join(others.where("kept"), same(others), "left_semi").withColumn("__version", text_version())
    return once.unionByName(repeated.dropDuplicates(["doc_id", "__version"]).drop("__version"))
