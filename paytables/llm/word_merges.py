"""Merges the pieces of many short chunks of text at once.

Each chunk is a row of numbers, one for each piece.  All rows take their next
merge together, so the steps of many thousand chunks are a few array operations
instead of a loop over each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CELLS = 1 << 18  # pieces merged together, which bounds the memory
NEVER = np.float32(np.inf)


class Merged(NamedTuple):
    """What became of some items."""

    items: np.ndarray  # their places in the list
    ids: np.ndarray  # of all of them, one behind the other
    sizes: np.ndarray  # how many ids each has
    least: np.ndarray  # the least draw that gives these ids


class Written(NamedTuple):
    """The ids that each number is written as."""

    ids: np.ndarray  # of all numbers, one behind the other
    starts: np.ndarray
    sizes: np.ndarray


class WordMerges:
    """The merges of one vocabulary, by the numbers of the two pieces that join."""

    def __init__(self, costs: dict[str, float], ids: dict[str, bytes], spelled: list[bytes], dropout: float, finest: float):
        """costs gives each piece's turn, the least first, ids its id and spelled those of the bytes."""
        self._dropout, self._finest, self._spelled = dropout, finest, spelled
        self._numbers = numbers = {piece: number for number, piece in enumerate(costs, 1)}  # 0 is a chunk's edge
        self._unwritten = sorted(set("".join(costs)) - numbers.keys())  # letters of pieces, but none themselves
        for character in self._unwritten:
            numbers[character] = len(numbers) + 1
        joined = sorted(
            (numbers[piece[:cut]] << 32 | numbers[piece[cut:]], numbers[piece], cost)
            for piece, cost in costs.items()
            if "\n" not in piece
            for cut in range(1, len(piece))
            if piece[:cut] in numbers and piece[cut:] in numbers
        )
        # The last entry is met by no pair.
        self._pairs = np.array([pair for pair, _, _ in joined] + [2**62])
        self._joined = np.array([number for _, number, _ in joined] + [0], np.int32)
        self._costs = np.array([cost for _, _, cost in joined] + [NEVER], np.float32)
        self._ids = np.frombuffer(b"".join([bytes(4), *(ids[piece] for piece in costs)]), "<u4")

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merge of each pair is listed; the last place if nowhere."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, at, len(self._pairs) - 1)

    def _letters(self, text: str) -> tuple[np.ndarray, Written]:
        """The number of each character, and how all numbers are written."""
        codes, places = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
        characters = [chr(code) for code in codes.tolist()]
        other = [x for x in characters if x not in self._numbers]
        numbers = dict(zip(other, range(len(self._numbers) + 1, len(self._numbers) + 1 + len(other))))
        # Characters that are no pieces are written as bytes.
        spelled = [b"".join([self._spelled[byte] for byte in x.encode()]) for x in self._unwritten + other]
        sizes = np.array([1] * len(self._ids) + [len(ids) // 4 for ids in spelled])
        written = Written(np.frombuffer(self._ids.tobytes() + b"".join(spelled), "<u4"), np.cumsum(sizes) - sizes, sizes)
        return np.array([self._numbers.get(x) or numbers[x] for x in characters], np.int32)[places], written

    def segment(self, chunks: list[str], which: np.ndarray, draws: np.ndarray) -> Iterator[Merged]:
        """Segment the chunk that each item of which names, by the draw in the same place.

        Items that use up their draw are left out.
        """
        if not len(which):
            return
        sizes = np.array([len(chunk) for chunk in chunks])
        starts = np.cumsum(sizes) - sizes
        letters, written = self._letters("".join(chunks))
        items = np.argsort(sizes[which], kind="stable")
        order = which[items]
        first = 0
        while first < len(items):
            # Chunks of similar length lie together, so few places stay empty.
            longest = sizes[order[first]] * 5 // 4 + 1
            last = min(first + CELLS // longest, np.searchsorted(sizes[order], longest, "right"))
            part = order[first:last]
            width = sizes[part[-1]]
            place = np.arange(width)
            pieces = np.zeros((len(part), width + 2), np.int32)  # with an edge on both sides
            pieces[:, 1:-1] = letters[np.minimum(starts[part, None] + place, len(letters) - 1)]
            pieces[:, 1:-1][place >= sizes[part, None]] = 0
            yield self._merge(items[first:last], pieces, draws[items[first:last]], written)
            first = last

    def _merge(self, items: np.ndarray, pieces: np.ndarray, draw: np.ndarray, written: Written) -> Merged:
        count, width = pieces.shape
        merges = np.full(pieces.shape, len(self._pairs) - 1)  # what joins each piece to the next one
        merges[:, 1:-1] = self._find(pieces[:, 1:-1], pieces[:, 2:])
        costs = self._costs[merges]
        flat, merges, turns = pieces.ravel(), merges.ravel(), costs.ravel()
        after = np.tile(np.arange(1, width + 1, dtype=np.int8), count)
        before = np.tile(np.arange(-1, width - 1, dtype=np.int8), count)
        low, high, sure = np.zeros(count), np.ones(count), np.ones(count, bool)
        rows = np.arange(count)
        while len(rows):
            start = rows * width
            at = start + costs[rows].argmin(1)
            going = turns[at] < NEVER
            worn = going & (high[rows] - low[rows] < self._finest)
            sure[rows[worn]] = False
            going &= ~worn
            rows, start, at = rows[going], start[going], at[going]
            lower, upper = low[rows], high[rows]
            middle = lower + (upper - lower) * self._dropout
            skipped = draw[rows] < middle
            high[rows] = np.where(skipped, middle, upper)
            low[rows] = np.where(skipped, lower, middle)
            turns[at[skipped]] = NEVER
            start, at = start[~skipped], at[~skipped]
            gone = start + after[at]
            following, previous = start + after[gone], start + before[at]
            flat[at] = self._joined[merges[at]]
            flat[gone], turns[gone] = 0, NEVER
            after[at], before[following] = following - start, at - start
            for left, right in ((at, following), (previous, at)):
                merges[left] = found = self._find(flat[left], flat[right])
                turns[left] = self._costs[found]
        pieces = pieces[sure]
        used = pieces > 0
        numbers, count = pieces[used], used.sum(1)
        sizes = written.sizes[numbers]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = written.ids[np.repeat(written.starts[numbers] - total[:-1], sizes) + np.arange(total[-1])]
        return Merged(items[sure], ids, np.diff(total[np.concatenate([[0], np.cumsum(count)])]), low[sure])
