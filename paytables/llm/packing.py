"""Packing documents into fixed-length training sequences with little padding.

Every document becomes its token ids and an end id.  Whole windows are cut
from long documents first; what is left is cut into short pieces, and batches
of pieces are spread over windows by Karmarkar-Karp multiway differencing:
two partial partitions are merged at a time, those with the largest spread
first, the fullest window of one joined to the emptiest of the other.  The
windows come out nearly equal.  If the fullest still exceeds the window
length, the batch is partitioned again over one more window.

Each task packs the documents it reads, so nothing is shuffled, a frequent
source or text needs no special care, and a lost task is simply run again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paytables.llm.tokens import encode_documents

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)


def difference_partition(sizes: list[int], windows: int) -> list[list[int]]:
    """Item numbers per window, by multiway differencing."""
    empty = [(0, None)] * (windows - 1)
    # A partial partition: its spread, a tie-breaker, and (sum, members) per
    # window, fullest first; members are nested pairs of item numbers.
    heap = [(-size, item, [(size, item), *empty]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, fullest_first = heapq.heappop(heap)
        _, _, other = heap[0]
        merged = [
            (a + b, x if y is None else y if x is None else (x, y))
            for (a, x), (b, y) in zip(fullest_first, reversed(other))
        ]
        merged.sort(key=lambda window: -window[0])
        heapq.heapreplace(heap, (merged[-1][0] - merged[0][0], order, merged))
    found = []
    for _, members in heap[0][2] if heap else []:
        items, stack = [], [] if members is None else [members]
        while stack:
            top = stack.pop()
            if isinstance(top, tuple):
                stack.extend(top)
            else:
                items.append(top)
        found.append(items)
    return found


def fit_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest nearly equal windows found in which no sum exceeds capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = difference_partition(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in found):
            return [items for items in found if items]
        windows += 1


def _cut(length: int, window: int, longest: int) -> tuple[int, list[int]]:
    """Number of whole windows, and the near-equal lengths of what is left."""
    whole, left = divmod(length, window)
    parts = -(-left // longest)
    return whole, [left * (i + 1) // parts - left * i // parts for i in range(parts)]


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    window: int = 2048,
    longest_piece: int = 512,
    batch_windows: int = 32,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    documents has doc_id and text; other columns are ignored.  A null or
    empty text is the end id alone.  Repeated rows are packed as often as
    they occur.  start and length are the piece's place in its document, in
    ids; ids holds them as little-endian unsigned 32-bit integers.  A piece
    shorter than the window is at most longest_piece ids long.  An empty
    table gives no rows.
    """
    # A little room is left free, so that the first partition usually fits.
    capacity = window * batch_windows * 127 // 128

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, doc_tokens, ids)
        held = 0

        def packed(pieces: list[tuple], windows: list[list[int]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for items in windows:
                offset = 0
                for doc_id, start, total, ids in (pieces[i] for i in items):
                    rows.append((doc_id, start, len(ids) // 4, total, sequence, offset, ids))
                    offset += len(ids) // 4
                sequence += 1
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW
            )

        for batch in batches:
            encoded = encode_documents(
                tokenizer_json, (t.as_py() for t in batch.column("text")), end_id
            )
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                total = len(ids) // 4
                whole, lengths = _cut(total, window, longest_piece)
                if whole:
                    full = [
                        (doc_id, i * window, total, ids[i * window * 4 : (i + 1) * window * 4])
                        for i in range(whole)
                    ]
                    yield packed(full, [[i] for i in range(whole)])
                start = whole * window
                for length in lengths:
                    if held + length > capacity:
                        sizes = [len(piece[3]) // 4 for piece in waiting]
                        yield packed(waiting, fit_windows(sizes, window))
                        waiting, held = [], 0
                    piece = ids[start * 4 : (start + length) * 4]
                    waiting.append((doc_id, start, total, piece))
                    start, held = start + length, held + length
        if waiting:
            yield packed(waiting, fit_windows([len(p[3]) // 4 for p in waiting], window))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
