"""Token ids, counts, packing, files and merge-dropout against the libraries."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from paytables.llm import merge_dropout, packing, token_counts, token_files
from paytables.llm.tokens import DocumentEncoder

LETTERS = [chr(i) for i in range(1, 0x180)] + list("'sStdm  ") * 12 + list("́Σİ中　ﬁ▁")


def random_texts(count: int, length: int = 20) -> list[str]:
    source = random.Random(5)
    return ["".join(source.choices(LETTERS, k=source.randint(1, length))) for _ in range(count)]


def as_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def expected_ids(tokenizer, documents, end_id):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    return Counter(
        (r.doc_id, tuple(whole.encode(r.text or "", add_special_tokens=False).ids + [end_id]))
        for r in documents.collect()
    )


def test_encoder_agrees_with_whole_text(tokenizer):
    from tokenizers import Tokenizer

    encoder, whole = DocumentEncoder(tokenizer), Tokenizer.from_str(tokenizer)
    for text in random_texts(3_000):
        assert as_ids(encoder.encode(text)) == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_id_once(tokenizer, documents):
    rows = packing.pack_documents(documents, tokenizer, end_id=1, window=64, longest_piece=16).collect()
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, as_ids(r.ids)))
    for (doc_id, ids), times in expected_ids(tokenizer, documents, 1).items():
        joined = [i for _, piece in sorted(pieces[doc_id])[::times] for i in piece]
        assert joined == list(ids)


def test_packing_fills_windows():
    source = random.Random(1)
    sizes = [source.randint(1, 512) for _ in range(250)]
    found = packing.fit_windows(sizes, 2048)
    assert sorted(i for items in found for i in items) == list(range(250))
    assert len(found) <= sum(sizes) / 2048 + 2


def test_token_files_round_trip(spark, tokenizer, documents, tmp_path):
    files = token_files.write_token_files(documents, tokenizer, 2, str(tmp_path / "files"))
    rows = token_files.read_token_files(files).orderBy("start").collect()
    assert Counter((r.doc_id, tuple(as_ids(r.ids))) for r in rows) == expected_ids(tokenizer, documents, 2)
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
    one = token_files.TokenFile(files.orderBy("part").first().path)
    last = len(one) - 1
    assert one.read(last) == next(r.ids for r in rows if r.doc_id == one.doc_ids[last])


def test_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "one"
    with open(path, "wb") as stream:
        writer = token_files.TokenFileWriter(stream)
        writer.add(1, b"abcd" * 50)
        writer.finish()
    content = bytearray(path.read_bytes())
    content[-token_files._FOOTER.size - 1] ^= 1  # in the checksum
    path.write_bytes(bytes(content))
    with pytest.raises(ValueError):
        token_files.TokenFile(str(path)).read(0)


def test_piece_counts_agree_with_greedy_match(piece_model):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=piece_model)
    ids = range(processor.get_piece_size())
    vocabulary = {
        processor.id_to_piece(i) for i in ids
        if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))
    }

    def greedy(word: str) -> int:
        marked, at, count = "▁" + word, 0, 0
        while at < len(marked):
            ends = range(len(marked), at, -1)
            end = next((end for end in ends if marked[at:end] in vocabulary), at + 1)
            count += marked[at:end] != "▁" or at > 0
            at = end
        return count

    counter = token_counts.PieceCounter(*token_counts.piece_vocabulary(piece_model))
    assert [counter.text(text) for text in ("2023", "123456", "in 2023")] == [4, 6, 5]
    unspaced = ["東京都は日本の首都です", "中文没有空格" * 20, "𓀀𓀁𓀂", "x𓀀1y"]
    for text in random_texts(3_000) + unspaced:
        assert counter.text(text) == sum(greedy(word) for word in token_counts._UNITS.findall(text))


def test_pieces_whose_beginnings_are_none():
    counter = token_counts.PieceCounter(["abc"], ["bcd", "e"])
    assert [counter.word(word) for word in ("abc", "abd", "bcd", "abcde", "bce", "zz")] == [1, 3, 1, 3, 3, 2]


def test_merge_dropout(piece_model, documents):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=piece_model)
    plain, dropped = merge_dropout.MergeDropout(piece_model, 0.0), merge_dropout.MergeDropout(piece_model, 0.3)
    texts = [t for t in random_texts(3_000) if "\x00" not in t]
    texts += ["".join(random.Random(i).choices("abcdeth", k=300)) for i in range(20)]
    for text in texts:
        if "▁" not in text:
            assert as_ids(plain.encode(text)) == library.encode(text)
        assert dropped.decode(dropped.encode(text)) == text
    long_text = "the training of language models " * 20
    words = {dropped.encode(" ".join(["x"] * i + ["training"]))[4 * i :] for i in range(200)}
    assert len(words) > 5  # within the reach of one document key
    assert dropped.encode(long_text, 0) == dropped.encode(long_text, 0)
    assert len({dropped.encode(long_text, v) for v in range(5)} | {plain.encode(long_text)}) > 3
    encoded = merge_dropout.encode_documents(documents, piece_model)
    decoded = merge_dropout.decode_documents(encoded, piece_model)
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter(
        (r.doc_id, r.text or "") for r in documents.collect()
    )


def test_kept_segmentations_follow_the_dropout_rate(piece_model):
    dropped = merge_dropout.MergeDropout(piece_model, 0.1)
    found = Counter(ids for i in range(20) for ids in dropped.encode_words(["model"] * 1_000, i))
    source = random.Random(2)
    wanted = Counter(
        b"".join(dropped._ids[piece] for piece in dropped._merge_long("▁model", source.getrandbits(64)))
        for _ in range(20_000)
    )
    assert len(found) > 5
    assert all(abs(found[ids] - wanted[ids]) < 400 for ids in found | wanted)
    fresh = merge_dropout.MergeDropout(piece_model, 0.1)
    assert fresh.encode("the model " * 50 + "end", 19) == dropped.encode("the model " * 50 + "end", 19)


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6])
def test_words_merged_together_are_as_one_by_one(piece_model, dropout, monkeypatch):
    codec = merge_dropout.MergeDropout(piece_model, dropout)
    texts = [*random_texts(300, 200), None, "", "a\n\nb\n", "the model\nof the model " * 300, "x" * 64 + "\n" + "y" * 64]
    together = codec.encode_all(texts, list(range(len(texts))))
    monkeypatch.setattr(merge_dropout, "FEW", 10**9)
    assert together == [codec.encode(text, i) for i, text in enumerate(texts)]
    assert [codec.decode(ids) for ids in together] == [text or "" for text in texts]


def test_encoding_keeps_no_memory_for_the_words_met(piece_model):
    codec, source = merge_dropout.MergeDropout(piece_model, 0.1), random.Random(4)
    codec.encode("the model " * 200)
    tracemalloc.start()
    for i in range(4):
        codec.encode(" ".join("".join(source.choices("etaoinshrdlu", k=7)) for _ in range(10_000)), i)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1_000_000


def test_empty_tables(tokenizer, piece_model, no_documents, tmp_path):
    assert packing.pack_documents(no_documents, tokenizer, 1).count() == 0
    assert token_counts.count_tokens(no_documents, ["a"], ["a"]).count() == 0
    assert merge_dropout.encode_documents(no_documents, piece_model).count() == 0
    files = token_files.write_token_files(no_documents, tokenizer, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(files).count() == 0
