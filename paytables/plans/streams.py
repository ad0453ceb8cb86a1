"""Runners for the streaming jobs over a folder of tables.

Each runner reads the payment table as a stream, runs the job until the
data available at start has been processed, then restarts it from its
checkpoint as a resumed job would be; the restart must find nothing new and
change nothing.  The result is read from the job's output table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paytables.contracts import PAYMENT_SCHEMA
from paytables.session import checkpoint_dir, store_root
from paytables.sources import read_table, stream_table
from paytables.streaming import feeds, waiting
from paytables.streaming.feeds import StreamRun


def new_run(spark: SparkSession, name: str) -> StreamRun:
    """Fresh checkpoint and output folders under the session's shared folders."""
    tag = f"{name}-{uuid.uuid4().hex[:12]}"
    return StreamRun(f"{checkpoint_dir(spark)}/streams/{tag}", f"{store_root(spark)}/streams/{tag}")


def drive_with_restart(spark: SparkSession, root: str, start, run: StreamRun, **kwargs) -> None:
    for _ in range(2):
        query = start(stream_table(spark, root, "payment"), run, **kwargs)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def run_daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run(spark, "daily_sales")
    drive_with_restart(spark, root, feeds.daily_sales_stream, run)
    return feeds.daily_sales_log(run).read(spark)


def run_company_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run(spark, "company_sales")
    drive_with_restart(spark, root, feeds.company_sales_stream, run)
    return feeds.company_sales_log(run).read(spark)


def run_decline_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run(spark, "decline_alerts")
    drive_with_restart(spark, root, feeds.decline_alert_stream, run)
    return feeds.decline_alert_log(run).read(spark)


def run_payment_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    run = new_run(spark, "payment_ingest")
    drive_with_restart(spark, root, feeds.payment_ingest, run)
    return feeds.read_ingested(spark, run, PAYMENT_SCHEMA)


def run_payment_card_wait(spark: SparkSession, root: str) -> DataFrame:
    """Holds payments for their cards, stopped and restarted once."""
    run = new_run(spark, "card_wait")
    for _ in range(2):
        waiting.hold_for_cards(
            stream_table(spark, root, "payment_feed"), stream_table(spark, root, "card_notice"),
            read_table(spark, root, "credit_card"), run,
        ).awaitTermination()
    return waiting.read_releases(spark, run)


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

DAILY_SALES_STREAM_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS tx_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM payment WHERE timestamp IS NOT NULL GROUP BY 1
"""

COMPANY_SALES_STREAM_SQL = """
SELECT company_id, count(*) AS tx_count,
       CAST(sum(CASE WHEN declined = 0 THEN amount END) AS DECIMAL(20,2)) AS approved_amount,
       max(timestamp) AS last_ts
FROM payment GROUP BY company_id
"""

DECLINE_ALERT_STREAM_SQL = """
SELECT company_id, CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(timestamp AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(*) AS declined_count
FROM payment WHERE declined = 1 AND timestamp IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

PAYMENT_INGEST_RESTART_SQL = "SELECT DISTINCT * FROM payment"

PAYMENT_CARD_WAIT_SQL = """
WITH p AS (SELECT id, credit_card_id, min(received_at) AS received_at FROM payment_feed GROUP BY id, credit_card_id),
n AS (SELECT card_id, min(registered_at) AS at FROM card_notice GROUP BY card_id),
r AS (
  SELECT p.*, CASE
    WHEN credit_card_id IS NULL OR credit_card_id IN (SELECT id FROM credit_card) THEN received_at
    WHEN greatest(received_at, n.at) <= received_at + INTERVAL 14 DAY AND n.at IS NOT NULL
      THEN greatest(received_at, n.at) END AS released_at
  FROM p LEFT JOIN n ON n.card_id = p.credit_card_id
)
SELECT id, credit_card_id, received_at, released_at,
  CASE WHEN released_at IS NULL THEN 'expired' ELSE 'released' END AS status FROM r
"""
