"""Greedy word-piece lengths of documents, counted in linear time.

The vocabulary is a trie whose nodes carry a failure link and the number of
pieces that following it completes (Song et al., "Fast WordPiece
Tokenization", 2021).  A word is read once, character by character: where the
trie has no way on, the node's pieces are complete and matching goes on at its
failure link.  Only their number is kept, so no piece is ever built.

A word whose beginning is no word-initial piece, such as a number, is cut into
continuation pieces from its first character on.  A character that begins no
piece counts as one.

Counting needs one document at a time: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CACHE_SIZE = 1_000_000  # distinct words whose lengths a worker keeps

# Words, and every other visible character on its own.
_UNITS = re.compile(r"\w+|[^\w\s]")


class PieceCounter:
    """Counts the pieces into which greedy longest match cuts a word.

    initial holds the pieces that may begin a word, continuation those that
    may go on with it.  The mark that word-initial pieces carry may begin a
    word alone; it has no text and is not counted.
    """

    _INITIAL, _CONTINUATION = 0, 1

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]):
        self._next: list[dict[str, int]] = [{}, {}]
        self._pops = [0, 0]
        self._fail: list[int | None] = [self._CONTINUATION, None]
        self._lengths: dict[str, int] = {}
        whole = set()
        for root, pieces in ((self._INITIAL, initial), (self._CONTINUATION, continuation)):
            for piece in pieces:
                if piece:
                    whole.add(self._add(root, piece))
        self._link(whole)

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            child = self._next[node].get(character)
            if child is None:
                child = self._next[node][character] = len(self._next)
                self._next.append({})
                self._pops.append(0)
                self._fail.append(None)
            node = child
        return node

    def _link(self, whole: set[int]) -> None:
        """Failure links and popped-piece counts, shortest strings first."""
        queue = deque([self._INITIAL, self._CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self._next[parent].items():
                queue.append(node)
                if node in whole:
                    self._fail[node], self._pops[node] = self._CONTINUATION, 1
                    continue
                pops, back = self._pops[parent], self._fail[parent]
                while back is not None and character not in self._next[back]:
                    pops, back = pops + self._pops[back], self._fail[back]
                if back is None:  # no piece is left for the character, which counts alone
                    self._fail[node], self._pops[node] = self._CONTINUATION, pops + 1
                else:
                    self._fail[node], self._pops[node] = self._next[back][character], pops

    def word(self, word: str) -> int:
        """Number of pieces of one word."""
        following, fail, pops = self._next, self._fail, self._pops
        node, count = self._INITIAL, 0
        for character in word:
            while (child := following[node].get(character)) is None:
                if node == self._CONTINUATION:
                    count += 1
                    break
                count += pops[node]
                node = fail[node]
            else:
                node = child
        while node != self._CONTINUATION:
            count += pops[node]
            node = fail[node]
        return count

    def text(self, text: str | None) -> int:
        """Number of pieces of a whole text; none for a null text."""
        if not text:
            return 0
        known, words = self._lengths, text.split()
        try:
            return sum([known[word] for word in words])
        except KeyError:
            pass
        if len(known) > CACHE_SIZE:
            known.clear()
        for word in set(words).difference(known):
            known[word] = sum([self.word(unit) for unit in _UNITS.findall(word)])
        return sum([known[word] for word in words])


def piece_vocabulary(model: bytes) -> tuple[list[str], list[str]]:
    """Word-initial and continuation pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    initial, continuation = [], []
    for i in range(processor.get_piece_size()):
        if processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i):
            continue
        piece = processor.id_to_piece(i)
        if piece.startswith("▁"):
            initial.append(piece[1:])
        else:
            continuation.append(piece)
    return initial, continuation


def count_tokens(
    documents: DataFrame, initial: list[str], continuation: list[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The kept columns and n_tokens of every row.

    documents has text and the columns to keep; others are ignored.  Null, empty
    and blank texts have no tokens; repeated rows are counted each; an empty
    table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(initial, continuation)
        for batch in batches:
            lengths = [counter.text(t.as_py()) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(lengths, pa.int64())], names=[*keep, "n_tokens"]
            )

    rows = documents.select(*keep, "text")
    schema = T.StructType([*rows.schema.fields[: len(keep)], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema)
