"""All stages of the corpus pipeline over clashing ids, repeated rows, nulls and no rows.

The texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int = 60) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("aeioustrnl", k=source.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    near = sentence(1) + " almost"
    texts = [
        (1, sentence(1)), (5, near), (5, sentence(2)),  # two texts under id 5, one of them a near copy of 1
        (7, sentence(3)), (7, sentence(3)), (None, sentence(4)), (None, sentence(4)), (None, sentence(5)),
        (8, None), (9, ""), (10, "  "), (None, None), (11, sentence(6, 20_000)), (12, f"{sentence(7)} {sentence(2)}"),
    ]
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    labels = [(i, 1, 0) for i in (1, 5, 7, 8, 9)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_no_unique_text_is_lost(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged, single, cleaned, packed = corpus_pipeline.STAGES
    kept = judged[1](spark, docs, folder)
    assert kept.count() == docs.count()  # too few trusted texts to reject anything
    one_each = single[1](spark, kept, folder)
    assert one_each.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in one_each.collect())
    want = {(1, sentence(1)), (5, sentence(2)), (7, sentence(3)), (None, sentence(4)), (None, sentence(5)), (8, None),
            (11, sentence(6, 20_000)), (12, f"{sentence(7)} {sentence(2)}")}
    assert found == Counter(want)
    rest = cleaned[1](spark, one_each, folder)
    assert rest.columns == docs.columns and rest.count() == len(want)
    texts = {r.doc_id: r.text for r in rest.where("doc_id IS NOT NULL").collect()}
    assert texts[5] == sentence(2) and texts[8] is None and sentence(7)[:200] in texts[12]
    assert len(texts[12]) < len(sentence(7)) + 200
    pieces = packed[1](spark, rest, folder)
    assert {r.doc_id for r in pieces.collect()} == {i for i, _ in want}


def test_a_run_over_the_folder(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() >= 8
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
