"""Fixtures of the text operators: tokenizer files and small tables."""

from __future__ import annotations

import os

import pytest

from paytables.llm import jobs


@pytest.fixture(scope="session")
def tokenizer():
    return jobs.word_tokenizer()


@pytest.fixture(scope="session")
def piece_model():
    return jobs.piece_model()


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with nulls, empty and blank texts, a long one and repeated rows.

    The texts are made up for the tests.
    """
    long_text = " ".join(f"word{i % 997} and" for i in range(9_000))
    rows = [
        (1, "Plain words, it's a test.", "x"), (2, None, "x"), (3, "", None), (4, "  \n\t ", "x"),
        (5, "Über 42 naïve cafés\n\nzwei  spaces ", "y"), (6, "中文 and кириллица", "y"),
        (7, long_text, "z"), (8, "Plain words, it's a test.", "x"), (None, "No id here", "x"),
        (9, "Twice", "x"), (9, "Twice", "x"), (10, "a\x1cb <|endoftext|> c▁d", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def table_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
