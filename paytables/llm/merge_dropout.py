"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A text is cut into characters, and neighbouring pieces are merged in the order
of the model's scores.  With dropout, a merge whose turn comes is skipped at
the dropout rate.  What is skipped follows from a number between 0 and 1 that is
drawn for each word by a hash of the seed, the document and the word's place, so
a word is segmented anew wherever it stands, and the same way again when the
document is encoded again.  Without dropout the ids are those of the
SentencePiece library.

Pieces never span a space after other characters, nor a line end, so a text is
segmented chunk by chunk, those of many documents together (see ``word_merges``).
A word that skips no merge has the same ids for every draw from some least one on,
so these are found once for a word that is repeated.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from paytables.llm.tokens import ID_TYPE
from paytables.llm.word_merges import WordMerges

SPACE = "▁"
FEW = 200  # words that are merged sooner one by one than together
TOGETHER = 1_000_000  # characters of text that are encoded together
WORD_LENGTH = 64
FINEST = 2.0**-30  # a narrower range of draws is not divided further
_MIX, _WORD = 0x9E3779B97F4A7C15, 2**64 - 1  # multiplicative hashing, 64 bits
_CHUNKS = re.compile(rf" *[^ {SPACE}\n]+| +|{SPACE}|\n")


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids up to each end, as bytes."""
    content, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
    return [content[start:end] for start, end in zip([0, *ends], ends)]


class MergeDropout:
    """Encodes and decodes texts with one SentencePiece merge model."""

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self._dropout, self._limit, self._seed = dropout, int(dropout * 2**64), seed
        self._costs: dict[str, float] = {}  # a merge's turn, the least first
        self._ids: dict[str, bytes] = {}  # as they are written
        self._bytes: list[bytes] = [bytes(4)] * 256
        texts: list[bytes] = []
        for i in range(processor.get_piece_size()):
            piece, content = processor.id_to_piece(i), b""
            if processor.is_byte(i):
                content = bytes([int(piece[3:5], 16)])
                self._bytes[content[0]] = i.to_bytes(4, "little")
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                content = piece.replace(SPACE, " ").encode()
                self._costs[piece], self._ids[piece] = -processor.get_score(i), i.to_bytes(4, "little")
            texts.append(content)
        self._texts = pa.array(texts, pa.large_binary())

    @cached_property
    def _merges(self) -> WordMerges:
        return WordMerges(self._costs, self._ids, self._bytes, self._dropout, FINEST)

    def _draws(self, document: int | None, count: int) -> np.ndarray:
        """A number from 0 to below 1 for each place in a document (SplitMix64)."""
        key = np.uint64(xxhash.xxh64_intdigest(f"{self._seed},{document}"))
        mixed = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_MIX) + key
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)) * 2.0**-53

    def _skips(self, key: int, left: int, right: int, stop: int) -> bool:
        """Whether dropout skips the merge of chunk[left:right] and chunk[right:stop]."""
        place = (key ^ (left << 40 | right << 20 | stop)) * _MIX & _WORD
        return (place ^ place >> 32) * _MIX & _WORD < self._limit

    def _merge_word(self, chunk: str, draw: float) -> list[str]:
        """Segment a short chunk by an agenda of merges, best score first.

        The agenda is a plain list, which is faster for few characters.  Each merge
        divides the range of draws: the lower part skips it.
        """
        cost, never, dropout = self._costs.get, float("inf"), self._dropout
        low, high = 0.0, 1.0
        starts = list(range(len(chunk) + 1))
        agenda = [cost(pair, never) for pair in map(add, chunk, chunk[1:])]
        while agenda and (best := min(agenda)) < never:
            i = agenda.index(best)
            if dropout:
                if high - low < FINEST:  # used up, so a new one is drawn from it
                    draw = xxhash.xxh64_intdigest(draw.hex()) * 2.0**-64
                    low, high = 0.0, 1.0
                middle = low + (high - low) * dropout
                if draw < middle:
                    high, agenda[i] = middle, never
                    continue
                low = middle
            left, stop = starts[i], starts[i + 2]
            del starts[i + 1], agenda[i]
            if i:
                agenda[i - 1] = cost(chunk[starts[i - 1] : stop], never)
            if i < len(agenda):
                agenda[i] = cost(chunk[left : starts[i + 2]], never)
        return [chunk[start:end] for start, end in zip(starts, starts[1:])]

    def _merge_long(self, chunk: str, key: int) -> list[str]:
        """The agenda as a heap, for text without spaces."""
        cost, pieces = self._costs.get, list(chunk)
        end = len(pieces)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = []
        for i in range(end - 1):
            found = cost(chunk[i : i + 2])
            if found is not None:
                agenda.append((found, i, i + 1, i + 2))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, stop = heapq.heappop(agenda)
            # A candidate is stale once either of its pieces has changed.
            if not pieces[left] or after[left] != right or not pieces[right] or after[right] != stop:
                continue
            if self._limit and self._skips(key, left, right, stop):
                continue
            pieces[left], pieces[right] = chunk[left:stop], ""
            after[left] = stop
            if stop < end:
                before[stop] = left
                found = cost(chunk[left : after[stop]])
                if found is not None:
                    heapq.heappush(agenda, (found, left, stop, after[stop]))
            previous = before[left]
            if previous >= 0:
                found = cost(chunk[previous:stop])
                if found is not None:
                    heapq.heappush(agenda, (found, previous, left, stop))
        return [piece for piece in pieces if piece]

    def _encode_chunk(self, chunk: str, draw: float) -> bytes:
        if chunk[0] == "\n" and len(chunk) > 1:
            return self._encode_chunk("\n", draw) + self._encode_chunk(chunk[1:], draw)
        # A space mark that the text itself holds is written as bytes, else it
        # would decode to a space.
        known = {} if chunk == SPACE else self._ids
        chunk = chunk.replace(" ", SPACE)
        short = len(chunk) <= WORD_LENGTH
        merged = self._merge_word(chunk, draw) if short else self._merge_long(chunk, int(draw * 2**53))
        try:
            return b"".join([known[piece] for piece in merged])
        except KeyError:  # characters without a piece are written as bytes
            spelled = self._bytes
            return b"".join([known.get(p) or b"".join([spelled[b] for b in p.encode()]) for p in merged])

    def _encode_drawn(self, words: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words with their draws, and how many each has.

        A word follows a space, or a line end that it begins with.  One that begins
        with a space is a chunk of text that follows neither.
        """
        distinct: dict[str, int] = {}
        which = np.array([distinct.setdefault(word, len(distinct)) for word in words], np.int64)
        chunks = [
            word[1:] if word[:1] == " " else word if word[:1] == "\n" else " " + word for word in distinct
        ]
        starts, sizes = np.zeros(len(words), np.int64), np.full(len(words), -1)
        found, end = [], 0
        if len(words) >= FEW:
            together = np.array([len(chunk) - (chunk[0] == "\n") <= WORD_LENGTH and chunk != SPACE for chunk in chunks])
            marked = [chunk.replace(" ", SPACE) if fits else "" for chunk, fits in zip(chunks, together)]
            repeated = np.flatnonzero(together & (np.bincount(which) > 1))
            least = np.full(len(chunks), 2.0)
            start, size = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
            for merged in self._merges.segment(marked, repeated, np.ones(len(repeated))):
                word = repeated[merged.items]
                least[word], size[word] = merged.least, merged.sizes
                start[word] = end + np.cumsum(merged.sizes) - merged.sizes
                found.append(merged.ids)
                end += len(merged.ids)
            whole = draws >= least[which]
            starts[whole], sizes[whole] = start[which[whole]], size[which[whole]]
            others = np.flatnonzero(~whole & together[which])
            for merged in self._merges.segment(marked, which[others], draws[others]):
                place = others[merged.items]
                starts[place], sizes[place] = end + np.cumsum(merged.sizes) - merged.sizes, merged.sizes
                found.append(merged.ids)
                end += len(merged.ids)
        for place in np.flatnonzero(sizes < 0).tolist():
            ids = np.frombuffer(self._encode_chunk(chunks[which[place]], draws[place].item()), ID_TYPE)
            starts[place], sizes[place] = end, len(ids)
            found.append(ids)
            end += len(ids)
        if not found:
            return np.zeros(0, ID_TYPE), sizes
        before = np.cumsum(sizes) - sizes
        return np.concatenate(found)[np.repeat(starts - before, sizes) + np.arange(sizes.sum())], sizes

    def encode_words(self, words: list[str], document: int | None = 0) -> list[bytes]:
        """The ids of each word of a document."""
        ids, sizes = self._encode_drawn(words, self._draws(document, len(words)))
        return _cut(ids, np.cumsum(sizes))

    def encode_all(self, texts: list[str | None], documents: list[int | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; a null or empty text has none."""
        words: list[str] = []
        draws, ends = [np.zeros(0)], [0]
        for text, document in zip(texts, documents):
            if not text:
                pass
            elif text[0] in " \n" or text[-1] == " " or any(x in text for x in (SPACE, "  ", " \n")):
                for chunk in _CHUNKS.findall(" " + text):
                    plain = chunk[0] == " " and chunk[1:2] not in ("", " ")
                    words.append(chunk[1:] if plain else " " + chunk)
            else:
                words += text.replace("\n", " \n").split(" ")
            draws.append(self._draws(document, len(words) - ends[-1]))
            ends.append(len(words))
        ids, sizes = self._encode_drawn(words, np.concatenate(draws))
        return _cut(ids, np.concatenate([[0], np.cumsum(sizes)])[ends[1:]])

    def encode(self, text: str | None, document: int | None = 0) -> bytes:
        """The ids of one text."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids: bytes) -> str:
        """The text that was encoded."""
        pieces = self._texts.take(pa.array(np.frombuffer(ids, ID_TYPE)))  # lie one behind the other
        return pieces.buffers()[2].to_pybytes()[1:].decode() if len(pieces) else ""


@lru_cache(maxsize=2)
def _codec(model: bytes, dropout: float, seed: int) -> MergeDropout:
    """One codec per worker process, so that tasks share the words met."""
    return MergeDropout(model, dropout, seed)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with about as much text in each part as is encoded together."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // TOGETHER
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def encode_documents(
    documents: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every row.

    documents has doc_id and text; other columns are ignored.  Null and empty
    texts give no ids; repeated rows with one doc_id get the same ids; an
    empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, dropout, seed)
        for rows in _parts(batches):
            doc_ids = rows.column("doc_id")
            ids = codec.encode_all(rows.column("text").to_pylist(), doc_ids.to_pylist())
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and the text they decode to; null and empty texts come back empty."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, 0.0, 0)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                names=["doc_id", "ids", "text"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, ids binary, text string"
    )
