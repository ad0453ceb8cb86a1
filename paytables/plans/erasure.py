"""Erasing dropped card numbers and deleted payments for good.

Changing a table leaves its earlier folders in place.  This job applies both
removals, deletes the superseded folders and searches what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.plans.maintenance import card_pan_drop, payment_delete_requests
from paytables.sources import TableStore, adopt_tables, read_tables


def removed_data_purge(store: TableStore) -> DataFrame:
    """Drop the card number, delete the requested payments, purge old versions.

    One row per table: rows left, rows erased (cards that had a number,
    payments deleted) and traces of removed data left in the store's files.
    """
    spark = store.spark
    numbered = store.read("credit_card").where(F.col("pan").isNotNull()).count()
    card_pan_drop(store)
    deleted = payment_delete_requests(store).counts["removed"]
    for table in ("credit_card", "payment"):
        store.purge(table)

    card_traces = 0
    for folder in store.made["credit_card"]:
        cards = spark.read.parquet(folder)
        card_traces += cards.count() if "pan" in cards.columns else 0
    payment_traces = 0
    if store.made.get("payment"):
        requested = store.read("payment_cancel").select(F.col("transaction_id").alias("id"))
        stored = spark.read.schema(store.schemas["payment"]).parquet(*store.made["payment"])
        payment_traces = stored.join(requested, "id", "left_semi").count()
    return spark.createDataFrame(
        [
            ("credit_card", store.read("credit_card").count(), numbered, card_traces),
            ("payment", store.read("payment").count(), deleted, payment_traces),
        ],
        "table_name string, rows_left bigint, rows_erased bigint, traces_left bigint",
    )


def run_removed_data_purge(spark: SparkSession, root: str) -> DataFrame:
    """Store both tables first, so that the given files stay as they are."""
    store = TableStore.for_session(spark)
    adopt_tables(store, root, "payment_cancel")
    for name, rows in zip(("credit_card", "payment"), read_tables(spark, root, "credit_card", "payment")):
        store.overwrite(name, rows)
    return removed_data_purge(store)
