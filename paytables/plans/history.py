"""Payments seen with what was true when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytables.operators.history import value_as_of
from paytables.sources import read_tables


def payment_iban_history(payment: DataFrame, card_log: DataFrame) -> DataFrame:
    """Each payment with the IBAN its card had at that time, and since when."""
    rows = payment.select("id", "credit_card_id", "timestamp")
    return value_as_of(rows, "credit_card_id", "timestamp", card_log, "card_id", "changed_at", "iban")


def run_payment_iban_history(spark: SparkSession, root: str) -> DataFrame:
    return payment_iban_history(*read_tables(spark, root, "payment", "card_log"))


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

PAYMENT_IBAN_HISTORY_SQL = """
WITH log AS (
  SELECT card_id, changed_at, max(iban) AS iban FROM card_log
  WHERE iban IS NOT NULL AND changed_at IS NOT NULL GROUP BY card_id, changed_at
)
SELECT p.id, p.credit_card_id, p.timestamp, log.iban, log.changed_at AS iban_since
FROM payment p ASOF LEFT JOIN log ON p.credit_card_id = log.card_id AND p.timestamp >= log.changed_at
"""
