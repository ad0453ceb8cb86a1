"""Tables laid out on disk for how they are read.

Payments and cards are bucketed by card, so joining them again and again needs
no shuffle.  Payments carry a Bloom filter on their id, so looking one up reads
only the row groups that may hold it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.session import store_root
from paytables.sources import read_tables

# A busy card's payments lie in as many buckets, each with a copy of the card.
PARTS = 8


def store_by_card(payment: DataFrame, credit_card: DataFrame, database: str, buckets: int) -> None:
    """Store both tables as payment_by_card and card_by_card of a database, bucketed alike."""
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    tables = {
        "payment_by_card": payment.withColumn("part", part),
        "card_by_card": credit_card.withColumnRenamed("id", "credit_card_id").withColumn("part", every_part),
    }
    keys = ["credit_card_id", "part"]
    for name, rows in tables.items():
        writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        writer.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")


def payments_with_cards(spark: SparkSession, database: str) -> DataFrame:
    """Each payment with its card's IBAN and expiry, from the bucketed tables."""
    payment, card = (spark.table(f"{database}.{name}") for name in ("payment_by_card", "card_by_card"))
    return payment.join(card, ["credit_card_id", "part"]).select(
        "id", "credit_card_id", "timestamp", "amount", "iban", "expiring_date"
    )


def store_for_lookup(payment: DataFrame, path: str, payments_per_file: int = 10_000_000) -> None:
    """Store the payments so that single ids are found quickly."""
    writer = payment.write.option("parquet.bloom.filter.enabled#id", "true")
    writer = writer.option("parquet.bloom.filter.expected.ndv#id", str(payments_per_file))
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").parquet(path)


def payment_lookup(spark: SparkSession, path: str, payment_id: str) -> DataFrame:
    """The stored payment rows of one id."""
    return spark.read.parquet(path).where(F.col("id") == payment_id)


def run_payments_with_cards(spark: SparkSession, root: str) -> DataFrame:
    database = f"layout_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{store_root(spark)}/{database}'")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_by_card(*read_tables(spark, root, "payment", "credit_card"), database, buckets)
    return payments_with_cards(spark, database)


def run_payment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The payment that the earliest deletion request names."""
    payment, cancel = read_tables(spark, root, "payment", "payment_cancel")
    path = f"{store_root(spark)}/payment-lookup-{uuid.uuid4().hex[:12]}"
    store_for_lookup(payment, path)
    first = cancel.where("transaction_id IS NOT NULL").agg(F.min_by("transaction_id", F.struct("requested_at", "transaction_id")))
    return payment_lookup(spark, path, first.first()[0])


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

PAYMENTS_WITH_CARDS_SQL = """
SELECT p.id, p.credit_card_id, p.timestamp, p.amount, k.iban, k.expiring_date
FROM payment p JOIN credit_card k ON k.id = p.credit_card_id
"""

PAYMENT_LOOKUP_SQL = """
SELECT * FROM payment WHERE id = (
  SELECT transaction_id FROM payment_cancel WHERE transaction_id IS NOT NULL ORDER BY requested_at, transaction_id LIMIT 1)
"""
