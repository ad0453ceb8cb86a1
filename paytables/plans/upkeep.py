"""Upkeep of stored tables: rows updated or deleted by condition, companies cleaned up."""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.functions import WHITE_SPACE
from paytables.operators import changes
from paytables.plans.maintenance import ChangeResult
from paytables.session import checkpoint_dir
from paytables.sources import TableStore, adopt_tables

KEEP_FROM = dt.date(2018, 1, 1)


def update_rows(store: TableStore, table: str, assignments: Mapping[str, Column], where: Column) -> int:
    """Set columns of the stored rows that meet the condition; returns how many.

    Only segments with such a row are rewritten.  A NULL condition leaves the
    row as it is.
    """
    matching = store.read(table).where(where).count()
    touched = store.segments_matching(table, lambda rows: rows.where(where))
    store.rewrite_segments(table, touched, lambda rows: changes.update_where(rows, assignments, where))
    return matching


def delete_rows(store: TableStore, table: str, where: Column) -> int:
    """Delete the stored rows that meet the condition; returns how many.

    Only segments with such a row are rewritten.  A NULL condition keeps the row.
    """
    touched = store.segments_matching(table, lambda rows: rows.where(where))
    read, written = store.rewrite_segments(table, touched, lambda rows: changes.delete_where(rows, where))
    return read - written


def coordinate_repair(store: TableStore) -> ChangeResult:
    """Clear the place of payments whose latitude or longitude is out of range."""
    outside = (F.abs("lat") > 90) | (F.abs("longitude") > 180)
    nowhere = F.lit(None).cast("double")
    changed = update_rows(store, "payment", {"lat": nowhere, "longitude": nowhere}, outside)
    return ChangeResult(store.read("payment"), counts={"changed": changed})


def payment_retention(store: TableStore, keep_from: dt.date = KEEP_FROM) -> ChangeResult:
    """Delete payments made before keep_from; those without a time are kept."""
    removed = delete_rows(store, "payment", F.col("timestamp") < F.lit(keep_from).cast("timestamp_ntz"))
    return ChangeResult(store.read("payment"), counts={"removed": removed})


def company_table_cleanup(store: TableStore) -> ChangeResult:
    """Remove companies without payments and give each country one spelling.

    Spellings that differ in case or outer white space become the one that
    most companies have, or the smallest on a tie.  Lists the removed
    companies and the countries changed.
    """
    checkpoint_dir(store.spark)
    company = store.read("company")
    sellers = store.read("payment").select(F.col("company_id").alias("id")).distinct().checkpoint()
    kept = company.join(sellers, "id", "left_semi")
    trimmed = F.trim(F.col("country"), F.lit(WHITE_SPACE))
    stored = kept.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    spellings = stored.groupBy(trimmed.alias("spelling")).agg(F.sum("n").alias("n"))
    best = spellings.groupBy(F.lower("spelling").alias("same")).agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("new_country")
    )
    renamed = (
        stored.withColumn("same", F.lower(trimmed)).join(best, "same").select("country", "new_country")
        .checkpoint()
    )
    cleaned = kept.join(renamed, "country", "left").select(
        "id", "company_name", "phone", F.col("new_country").alias("country"), "website"
    )
    lists = store.keep_lists("company_cleanup", {
        "removed": company.join(sellers, "id", "left_anti"),
        "countries": renamed.where(F.col("country") != F.col("new_country")),
    })
    store.overwrite("company", cleaned)
    return ChangeResult(store.read("company"), lists)


def _store(spark: SparkSession, root: str, *names: str) -> TableStore:
    store = TableStore.for_session(spark)
    adopt_tables(store, root, *names)
    return store


def run_coordinate_repair(spark: SparkSession, root: str) -> DataFrame:
    return coordinate_repair(_store(spark, root, "payment")).table


def run_payment_retention(spark: SparkSession, root: str) -> DataFrame:
    return payment_retention(_store(spark, root, "payment")).table


def run_company_table_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return company_table_cleanup(_store(spark, root, "company", "payment")).table


COORDINATE_REPAIR_SQL = """
SELECT * EXCLUDE (bad) REPLACE (CASE WHEN bad THEN NULL ELSE lat END AS lat,
                                CASE WHEN bad THEN NULL ELSE longitude END AS longitude)
FROM (SELECT *, coalesce(abs(lat) > 90, false) OR coalesce(abs(longitude) > 180, false) AS bad FROM payment)
"""

PAYMENT_RETENTION_SQL = """
SELECT * FROM payment WHERE timestamp IS NULL OR timestamp >= DATE '2018-01-01'
"""
