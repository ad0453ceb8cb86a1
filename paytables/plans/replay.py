"""Waiting corrections and deletions applied day by day, each day in a run of its own."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.operators import changes
from paytables.plans.maintenance import card_correction_diff, latest_corrections
from paytables.session import checkpoint_dir
from paytables.sources import TableStore, adopt_tables, read_tables

RUNS = "daily_runs"
RUN_SCHEMA = "day date, cards_changed bigint, payments_deleted bigint, payments_left bigint"


def _new_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    session.conf.set(partitions, spark.conf.get(partitions))
    return session


def run_day(store: TableStore, day: dt.date) -> None:
    """Apply the requests of one day to the stored tables and add a row to daily_runs.

    Only the segments that hold a requested card or payment are rewritten.
    Requests that match nothing are added to the table unmatched_requests.
    """
    def asked(table: str, key: str) -> DataFrame:
        return store.read(table).where((F.to_date("requested_at") == F.lit(day)) & F.col(key).isNotNull())

    checkpoint_dir(store.spark)
    fixes = asked("card_fix", "card_id")
    latest = latest_corrections(fixes).checkpoint()
    changed = card_correction_diff(store.read("credit_card"), fixes).count()
    cards = latest.select(F.col("card_id").alias("id"))
    ids = asked("payment_cancel", "transaction_id").select(F.col("transaction_id").alias("id")).distinct().checkpoint()
    unmatched = []
    for table, keys in (("credit_card", cards), ("payment", ids)):
        held = store.read(table).select("id").join(keys, "id", "left_semi")  # the table itself is not shuffled
        unmatched.append(
            keys.join(held, "id", "left_anti").select(F.lit(day).alias("day"), F.lit(table).alias("table_name"), "id")
        )
    store.append("unmatched_requests", unmatched[0].union(unmatched[1]))
    if changed:
        store.rewrite_segments(
            "credit_card", store.segments_holding("credit_card", "id", cards),
            lambda rows: changes.update_by_key(rows, latest, "id", "card_id", {"iban": "iban"}),
        )
    read, written = store.rewrite_segments(
        "payment", store.segments_holding("payment", "id", ids), lambda rows: rows.join(ids, "id", "left_anti")
    )
    row = (day, changed, read - written, store.read("payment").count())
    store.append(RUNS, store.spark.createDataFrame([row], RUN_SCHEMA))


def daily_runs_replay(spark: SparkSession, database: str, last_day: dt.date | None = None) -> DataFrame:
    """One run per day with requests, up to last_day; days that have had theirs are left out.

    Each run starts in a session of its own and finds the tables payment,
    credit_card, card_fix and payment_cancel by name as the day before left them.
    Where several days wait, the rows they ask for are stored apart first, so the
    rest of the tables is rewritten once and not every day.
    """
    store = TableStore.named(spark, database)
    dates = [store.read(name).select(F.to_date("requested_at").alias("day")) for name in ("card_fix", "payment_cancel")]
    days = {row.day for row in dates[0].union(dates[1]).distinct().collect()}  # calendar days
    done = {row.day for row in store.read(RUNS).collect()} if store.has(RUNS) else set()
    waiting = [day for day in sorted(days - done - {None}) if last_day is None or day <= last_day]
    if len(waiting) > 1:
        for table, requests, key in (("credit_card", "card_fix", "card_id"), ("payment", "payment_cancel", "transaction_id")):
            asked = store.read(requests).where(F.to_date("requested_at").isin(waiting))
            store.set_apart(table, "id", asked.select(F.col(key).alias("id")))
    for day in waiting:
        run_day(TableStore.named(_new_session(spark), database), day)
    return spark.table(f"`{database}`.`{RUNS}`")


def run_daily_runs_replay(spark: SparkSession, root: str) -> DataFrame:
    database = f"replay_{uuid.uuid4().hex[:12]}"
    store = TableStore.named(spark, database)
    for name, table in zip(("payment", "credit_card"), read_tables(spark, root, "payment", "credit_card")):
        store.overwrite(name, table)
    adopt_tables(store, root, "card_fix", "payment_cancel")
    return daily_runs_replay(spark, database)


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

DAILY_RUNS_REPLAY_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(requested_at AS DATE) AS day FROM card_fix
  UNION SELECT CAST(requested_at AS DATE) FROM payment_cancel
), fixes AS (
  SELECT card_id, CAST(requested_at AS DATE) AS day, arg_max(iban, (requested_at, iban)) AS iban
  FROM card_fix WHERE iban IS NOT NULL GROUP BY 1, 2
), steps AS (
  SELECT c.id, f.day, f.iban, lag(f.iban, 1, c.iban) OVER (PARTITION BY c.id ORDER BY f.day) AS before
  FROM fixes f JOIN credit_card c ON c.id = f.card_id
), gone AS (
  SELECT p.id, min(CAST(k.requested_at AS DATE)) AS day, (SELECT count(*) FROM payment q WHERE q.id = p.id) AS n
  FROM (SELECT DISTINCT id FROM payment) p JOIN payment_cancel k ON k.transaction_id = p.id GROUP BY p.id
), per_day AS (
  SELECT day, (SELECT count(*) FROM steps s WHERE s.day = d.day AND s.iban <> s.before) AS cards_changed,
         coalesce((SELECT sum(n) FROM gone g WHERE g.day = d.day), 0) AS payments_deleted
  FROM days d
)
SELECT day, cards_changed, CAST(payments_deleted AS BIGINT) AS payments_deleted,
  CAST((SELECT count(*) FROM payment) - sum(payments_deleted) OVER (ORDER BY day) AS BIGINT) AS payments_left
FROM per_day
"""
