"""Token ids of whole documents, encoded once per distinct word.

A tokenizer that drops white space and never lets a token span it gives every
word the same ids wherever it stands, so a document's ids are those of its
words in a row.  Most running words repeat; each worker process therefore
keeps the ids of the words it has met and asks the tokenizer only for new
ones.  The ids are exactly those of encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

ID_TYPE = np.dtype("<u4")
CACHE_SIZE = 600_000  # words, and pieces of words, kept by a worker

# The pieces into which the tokenizer's own pattern cuts lower-case Latin-1
# text: English contractions, letters, single digits, other symbols.
_LETTERS, _DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^\s{_LETTERS}{_DIGITS}]+"
)
# Python counts these as white space, the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_symbols() -> dict[int, int]:
    """Byte-level vocabularies write unprintable bytes as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: 256 + n for n, b in enumerate(hidden)}


class DocumentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(tokenizer_json)
        self._model = self._whole.model
        self._symbols = _byte_symbols()
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _encode_whole(self, text: str) -> bytes:
        ids = self._whole.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype=ID_TYPE).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(self._symbols)
        tokens = self._model.tokenize(symbols)
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def _encode_word(self, word: str) -> bytes:
        if max(word) > "\xff":
            return self._encode_whole(word)
        known, out = self._pieces, []
        for piece in _PIECES.findall(word.lower()):
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._encode_piece(piece)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if not text:
            return b""
        if "<|" in text or any(c in text for c in _SEPARATORS):
            return self._encode_whole(text)
        known, words = self._words, text.split()
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            pass
        for cache in (known, self._pieces):
            if len(cache) > CACHE_SIZE:
                cache.clear()
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        return b"".join([known[word] for word in words])


@lru_cache(maxsize=2)
def document_encoder(tokenizer_json: str) -> DocumentEncoder:
    """One encoder per worker process, so that tasks share the words met."""
    return DocumentEncoder(tokenizer_json)


def encode_documents(
    tokenizer_json: str, texts: Iterable[str | None], end_id: int
) -> Iterable[bytes]:
    """Each text's ids followed by the end-of-document id."""
    encoder = document_encoder(tokenizer_json)
    end = end_id.to_bytes(4, "little")
    return (encoder.encode(text) + end for text in texts)
