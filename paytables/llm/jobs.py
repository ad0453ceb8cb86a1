"""The operators applied to the tables of a folder, with production settings.

Each job takes (spark, folder) and reads the folder's documents or embeddings.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.llm import embedding_dedup, lexical, merge_dropout, mixing, nearest, packing, perplexity, simhash
from paytables.llm import sharding, substring_dedup, token_counts, token_files
from paytables.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level tokenizer's definition, as JSON text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_table(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 ids; each piece with a digest."""
    pieces = packing.pack_documents(documents, word_tokenizer(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, packed into training sequences."""
    return pack_table(_table(spark, folder, "documents"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to files, then read a digest of each back."""
    target = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    files = token_files.write_token_files(
        _table(spark, folder, "documents"), word_tokenizer(), end_id=2, folder=target
    )
    return token_files.read_token_files(files).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def simhash_table(documents: DataFrame) -> DataFrame:
    """Fingerprints in hexadecimal, and the smallest doc_id of each group."""
    found = simhash.near_duplicates(documents, shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def run_simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return simhash_table(_table(spark, folder, "documents"))


def piece_model() -> bytes:
    """The SentencePiece merge model."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece length of every document."""
    initial, continuation = token_counts.piece_vocabulary(piece_model())
    return token_counts.count_tokens(_table(spark, folder, "documents"), initial, continuation)


def run_merge_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with dropped merges, decode it, and digest both."""
    model = piece_model()
    encoded = merge_dropout.encode_documents(
        _table(spark, folder, "documents"), model, dropout=0.1, seed=1
    )
    return merge_dropout.decode_documents(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"),
    )


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages repeated from earlier ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.length("text").alias("n_chars"))
    cleaned = substring_dedup.remove_repeats(documents)
    return cleaned.select(
        "doc_id", "text", (F.col("n_chars") - F.length("text")).alias("removed_chars")
    )


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is kept."""
    judged = perplexity.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.drop("version")


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal bytes."""
    pieces = token_counts.piece_vocabulary(piece_model())
    placed = sharding.assign_shards(_table(spark, folder, "documents"), 24, *pieces)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.93)


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest.nearest(embeddings, embeddings.where("vec_id % 20 = 0"), wanted=20)


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return lexical.search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), wanted=50)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.words_taken(mixing.mix_documents(_table(spark, folder, "documents"), weights=(5, 2, 1)))
