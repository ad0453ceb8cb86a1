"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last return the columns they were given.  run() applies them to the
folder's documents and cuts lineage between stages with a written table in the
session's shared folder.

A document is a text under a doc_id, which may be null or shared: what happens to
one text never affects another one under its id.  An empty table passes through
all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.llm import jobs, perplexity, simhash, substring_dedup
from paytables.session import checkpoint_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language.

    Null and empty texts cannot be judged and stay, and so do repeated rows of a
    text that is kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = (
        perplexity.classify(docs, labels).where(~F.col("kept"))
        .select(F.col("doc_id").alias("rejected_id"), F.col("version").alias("rejected_version"))
        .distinct()
    )
    same = docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (
        perplexity.text_version() == rejected["rejected_version"]
    )
    return docs.join(rejected, same, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each SimHash group.

    Of repeated rows one stays, and one of all null, empty and blank texts.
    """
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document already has.

    All rows stay; null and empty texts are left as they are.
    """
    cleaned = substring_dedup.remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining text into training sequences.

    A null or empty text is a piece that holds its end id only.
    """
    return jobs.pack_table(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
