"""Table maintenance: corrections, deletions, new batches, merges, migration.

Every job reads the current tables from a ``TableStore``, computes the next
state as a DataFrame, checks it, writes it once to a fresh folder (or, for
additions, as a new segment) and returns it read back.  Side outputs such as
rejected rows or unmatched requests are returned as DataFrames.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytables.contracts import CARD_WIDTHS, DATA_USER_SCHEMA, PAYMENT_COLUMNS, TOTAL
from paytables.functions import calendar_days_filter, user_id_to_int
from paytables.operators import changes, integrity, migrate
from paytables.plans import checks
from paytables.plans.analytics import PARSED_CARD_SQL
from paytables.session import checkpoint_dir
from paytables.sources import TableStore, WriteRefused, adopt_tables

DEFAULT_CARD_ID = "CcU-1042"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass
class ChangeResult:
    table: DataFrame
    side: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def card_lookup(credit_card: DataFrame, card_id: str = DEFAULT_CARD_ID) -> DataFrame:
    """The card rows whose id equals card_id exactly (a pushed-down filter)."""
    return credit_card.where(F.col("id") == F.lit(card_id))


# ---- card table ---------------------------------------------------------------


def card_migration(store: TableStore, table: str = "credit_card") -> ChangeResult:
    """Upgrade the card table in one pass, refusing while violations exist.

    When refused, the table is left as it was; the result holds the rows
    that would have been written and the violations as a side output.
    """
    cards = store.read(table)
    steps = checks.card_upgrade_steps()
    migrated = migrate.migrate(cards, steps, table)
    violations = migrate.migration_violations(cards, "id", steps, table)
    lists = store.keep_lists("card_migration", {"violations": violations})
    blocked = lists["violations"].count()
    if blocked:
        return ChangeResult(migrated, lists, {"written": 0, "blocked": blocked})
    written = store.overwrite(table, migrated)
    return ChangeResult(store.read(table), lists, {"written": written})


def card_pan_drop(store: TableStore, table: str = "credit_card") -> ChangeResult:
    """Remove the card number column; fails, writing nothing, if it is missing."""
    cards = store.read(table)
    written = store.overwrite(table, migrate.drop_column(cards, "pan", table))
    return ChangeResult(store.read(table), counts={"written": written})


def latest_corrections(card_fix: DataFrame) -> DataFrame:
    """One new iban per card id: latest request, ties to the greatest iban."""
    return changes.latest_by_key(
        card_fix.where(F.col("iban").isNotNull()), "card_id", "iban", ["requested_at"]
    )


def card_correction_diff(credit_card: DataFrame, card_fix: DataFrame) -> DataFrame:
    """Cards whose iban a correction batch changes, with old and new values."""
    latest = latest_corrections(card_fix)
    joined = credit_card.select("id", F.col("iban").alias("old_iban")).join(
        latest.select(F.col("card_id").alias("id"), F.col("iban").alias("new_iban")), "id"
    )
    return joined.where(~F.col("old_iban").eqNullSafe(F.col("new_iban")))


def card_iban_correction(
    store: TableStore, fixes: str = "card_fix", table: str = "credit_card"
) -> ChangeResult:
    """Apply IBAN corrections by card id; list those naming unknown cards."""
    cards = store.read(table)
    fix = store.read(fixes)
    latest = latest_corrections(fix)
    unknown = fix.join(cards.select(F.col("id").alias("card_id")), "card_id", "left_anti")
    # Only the segments holding a corrected card are rewritten.
    touched = store.segments_holding(table, "id", latest.select(F.col("card_id").alias("id")))
    read, written = store.rewrite_segments(
        table,
        touched,
        lambda rows: changes.update_by_key(rows, latest, "id", "card_id", {"iban": "iban"}),
    )
    counts = {"segments_rewritten": len(touched), "read": read, "written": written}
    lists = store.keep_lists("card_iban_correction", {"unknown_cards": unknown})
    return ChangeResult(store.read(table), lists, counts)


# ---- payments -----------------------------------------------------------------


def payment_delete_requests(
    store: TableStore, requests: str = "payment_cancel", table: str = "payment"
) -> ChangeResult:
    """Delete the payments named by non-NULL request ids (exact text).

    The requests are reduced to distinct ids.  Only the segments of the
    table holding a requested id are rewritten (without those rows); the
    others are kept as they are, so a small batch of requests against a
    table built from many appended segments rewrites a few of them.
    """
    payment = store.read(table)
    req = store.read(requests)
    ids = req.select(F.col("transaction_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    matched = payment.select("id").join(ids, "id", "left_semi").distinct()
    unmatched = req.where(F.col("transaction_id").isNotNull()).join(
        matched.select(F.col("id").alias("transaction_id")), "transaction_id", "left_anti"
    )
    touched = store.segments_holding(table, "id", ids)
    read, written = store.rewrite_segments(
        table, touched, lambda rows: changes.delete_by_keys(rows, "id", ids, "id")
    )
    return ChangeResult(
        store.read(table),
        store.keep_lists("payment_delete_requests", {"unmatched_requests": unmatched}),
        {
            "segments_rewritten": len(touched),
            "read": read,
            "written": written,
            "removed": read - written,
        },
    )


def _batch_split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per id whose batch rows agree, ids with differing rows)."""
    return changes.split_conflicts(batch.select(*PAYMENT_COLUMNS), "id")


def record_transactions(
    store: TableStore,
    batch: str = "payment_batch",
    new_cards: str = "card_batch",
    table: str = "payment",
) -> ChangeResult:
    """Record a batch of payments with the cards and companies they need.

    Parents go first: new cards of the card batch are appended to the card
    table, then a key-only company for each unknown company of an accepted
    payment, then the accepted payments.  A batch row is rejected when its
    id already exists, when its id has differing batch rows, or when its
    card is in neither card table.  Users are not checked.
    """
    payment = store.read(table)
    cards = store.read("credit_card")
    card_batch = store.read(new_cards)
    company = store.read("company")

    clean, conflicting = _batch_split(store.read(batch))
    existing = clean.join(payment.select("id"), "id", "left_semi").select("id")
    fresh = card_batch.distinct().join(cards.select("id"), "id", "left_anti")
    known_cards = cards.select("id").unionByName(fresh.select("id"))
    unknown_card = integrity.foreign_key_violations(clean, "credit_card_id", known_cards, "id")

    rejected = (
        existing.withColumn("reason", F.lit("id exists"))
        .unionByName(conflicting.withColumn("reason", F.lit("id has differing rows")))
        .unionByName(unknown_card.select("id").withColumn("reason", F.lit("unknown card")))
    )
    rejected_rows = store.read(batch).join(rejected, "id")
    accepted = clean.join(existing, "id", "left_anti").join(
        unknown_card.select("id"), "id", "left_anti"
    )
    checkpoint_dir(store.spark)
    accepted = accepted.checkpoint()

    cards_added = store.append("credit_card", fresh.select(*cards.columns))
    missing = integrity.orphan_keys(accepted, "company_id", company, "id")
    company_rows = integrity.key_only_rows(
        missing.select(F.col("key").alias("id")),
        "id",
        [(f.name, f.dataType.simpleString()) for f in company.schema.fields],
    )
    companies_added = store.append("company", company_rows)
    tx_added = store.append(table, accepted)

    side = {
        "rejected": rejected_rows,
        "card_link": checks.card_fk_violations(accepted, store.read("credit_card")),
        "company_link": checks.company_fk_violations(accepted, store.read("company")),
    }
    counts = {"cards": cards_added, "companies": companies_added, "transactions": tx_added}
    return ChangeResult(accepted, store.keep_lists("record_transactions", side), counts)


def payment_upsert(
    store: TableStore, batch: str = "payment_batch", table: str = "payment", keyed: bool = False
) -> ChangeResult:
    """Merge a batch into the payments by id, the batch winning whole rows.

    Within each table exact repeats count once and ids with differing rows
    are set aside from that table only.  Merging the same batch again gives
    the same table.

    With keyed=True the table is known to hold one row per id (as the
    payment load writes it), so it needs no conflict pass: only the segments
    holding a batch id are rewritten without those ids, and the batch is
    appended as a new segment.  The cost is then that of the batch and the
    segments it touches, not of the whole table.
    """
    if keyed:
        return _keyed_upsert(store, batch, table)
    before = store.read(table).select(*PAYMENT_COLUMNS)
    base, base_conflicts = changes.split_conflicts(before, "id")
    new, new_conflicts = _batch_split(store.read(batch))
    quarantine = store.keep_lists(
        "payment_upsert",
        {
            "base_conflicts": changes.rows_of_keys(before, base_conflicts, "id"),
            "batch_conflicts": changes.rows_of_keys(store.read(batch), new_conflicts, "id"),
        },
    )
    # Counted during the one write: rows of the base, and base rows the
    # batch does not replace.  Updated = base - kept; inserted = batch - updated.
    base_seen = Observation(f"upsert_base_{uuid.uuid4().hex[:8]}")
    kept_seen = Observation(f"upsert_kept_{uuid.uuid4().hex[:8]}")
    counted = base.observe(base_seen, F.count(F.lit(1)).alias("n"))
    kept = counted.join(new.select("id"), "id", "left_anti").observe(
        kept_seen, F.count(F.lit(1)).alias("n")
    )
    merged = new.select(*PAYMENT_COLUMNS).unionByName(kept)
    written = store.overwrite(table, merged)
    n_base, n_kept = int(base_seen.get["n"]), int(kept_seen.get["n"])
    n_updated = n_base - n_kept
    return ChangeResult(
        store.read(table),
        quarantine,
        {"written": written, "updated": n_updated, "inserted": written - n_kept - n_updated},
    )


def _keyed_upsert(store: TableStore, batch: str, table: str) -> ChangeResult:
    new, new_conflicts = _batch_split(store.read(batch))
    checkpoint_dir(store.spark)
    new = new.checkpoint()
    touched = store.segments_holding(table, "id", new.select("id"))
    read, kept = store.rewrite_segments(
        table, touched, lambda rows: rows.join(new.select("id"), "id", "left_anti")
    )
    appended = store.append(table, new.select(*PAYMENT_COLUMNS))
    updated = read - kept
    return ChangeResult(
        store.read(table),
        store.keep_lists(
            "payment_upsert",
            {"batch_conflicts": changes.rows_of_keys(store.read(batch), new_conflicts, "id")},
        ),
        {"segments_rewritten": len(touched), "updated": updated, "inserted": appended - updated},
    )


def daily_totals(payment: DataFrame) -> DataFrame:
    """Payments and exact total per calendar day; NULL times left out."""
    return (
        payment.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").cast(TOTAL).alias("total_amount"))
    )


def merge_daily(daily: DataFrame, delta: DataFrame) -> DataFrame:
    """Add per-day deltas to a daily table: touched days updated, new days
    inserted, untouched days kept as they were.  NULL totals stay NULL
    only where both sides are NULL."""
    d = delta.select(
        "day", F.col("tx_count").alias("d_count"), F.col("total_amount").alias("d_total")
    )
    joined = daily.join(d, "day", "full_outer")
    total = F.when(
        F.col("total_amount").isNull() & F.col("d_total").isNull(), F.lit(None)
    ).otherwise(F.coalesce("total_amount", F.lit(0)) + F.coalesce("d_total", F.lit(0)))
    return joined.select(
        "day",
        (F.coalesce("tx_count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).alias("tx_count"),
        total.cast(TOTAL).alias("total_amount"),
    )


def late_batch_daily_merge(store: TableStore, batch: str = "payment_batch") -> ChangeResult:
    """Build the daily table from the payments, then fold the batch into it."""
    store.overwrite("daily_sales", daily_totals(store.read("payment")))
    merged = merge_daily(store.read("daily_sales"), daily_totals(store.read(batch)))
    written = store.overwrite("daily_sales", merged)
    return ChangeResult(store.read("daily_sales"), counts={"written": written})


def payment_by_day_export(
    store: TableStore, table: str = "payment", days: list | None = None, path: str | None = None
) -> tuple[DataFrame, str]:
    """Write the payments as one folder per calendar day.

    Rerunning for some days (``days``) reads and replaces only those days; a
    day whose payments are all gone becomes empty.  NULL times share the
    default-partition folder, which None among the days stands for.  Returns
    the table read back and its folder.

    The rows are rebalanced by day: Spark joins small days into one task and
    splits a large one over several, by the sizes it has measured.
    """
    spark = store.spark
    payment = store.read(table)
    if days is not None:
        wanted = calendar_days_filter(F.col("timestamp"), [day for day in days if day is not None])
        payment = payment.where(wanted | F.col("timestamp").isNull() if None in days else wanted)
    payment = payment.withColumn("day", F.to_date("timestamp"))
    target = path or f"{store.root}/payment_by_day"
    # A full export replaces the whole folder; only a rerun for some days
    # needs dynamic overwrite, which stages every day folder and renames it.
    writer = payment.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
    if days is not None:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(target)
    if days is not None:
        # Dynamic overwrite leaves out a day without rows, so it is emptied here.
        left = {row.day for row in payment.select("day").distinct().collect()}  # at most the days asked for
        for day in set(days) - left:
            folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
            payment.drop("day").limit(0).write.mode("overwrite").parquet(f"{target}/day={folder}")
    schema = T.StructType([*store.schemas[table].fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(target), target


# ---- schema upgrade -----------------------------------------------------------


def upgraded_users(card_user: DataFrame) -> DataFrame:
    """The user table renamed to data_user: integer id, personal_email."""
    steps = [
        migrate.retype("id", lambda c: user_id_to_int(c)),
        migrate.rename("email", "personal_email"),
    ]
    converted = migrate.migrate(card_user, steps, "user")
    return converted.where(F.col("id").isNotNull()).select(
        *[F.col(f.name).cast(f.dataType) for f in DATA_USER_SCHEMA.fields]
    )


def user_backfill_rows(payment: DataFrame, data_user: DataFrame) -> DataFrame:
    """Key-only users for the distinct non-NULL payment user ids in int range
    that no user holds."""
    ids = payment.select(F.col("user_id").alias("id")).where(
        F.col("id").isNotNull() & F.col("id").between(INT_MIN, INT_MAX)
    )
    missing = integrity.orphan_keys(ids, "id", data_user.select(F.col("id").cast("bigint")), "id")
    return integrity.key_only_rows(
        missing.select(F.col("key").alias("id")),
        "id",
        [(f.name, f.dataType.simpleString()) for f in DATA_USER_SCHEMA.fields],
    )


def user_backfill(store: TableStore, users: str = "data_user", table: str = "payment") -> ChangeResult:
    """Append key-only users for orphan payment user ids; check the link.

    Ids beyond the int range cannot be added; they remain as link violations.
    Running it again on its own result adds nothing.
    """
    payment = store.read(table)
    checkpoint_dir(store.spark)
    added = user_backfill_rows(payment, store.read(users)).checkpoint()
    n = store.append(users, added)
    link = integrity.foreign_key_violations(
        payment, "user_id", store.read(users).select(F.col("id").cast("bigint")), "id"
    )
    return ChangeResult(added, store.keep_lists("user_backfill", {"user_link": link}), {"added": n})


def upgrade_users(store: TableStore) -> ChangeResult:
    """Write data_user (integer id, personal_email), then backfill missing users.

    Users whose id does not convert are left out; two users converting to the
    same id refuse the write.
    """
    card_user = store.read("card_user")
    collisions = checks.user_id_collisions(card_user)
    if not collisions.isEmpty():
        raise WriteRefused("data_user", "two users convert to the same id", collisions)
    store.overwrite("data_user", upgraded_users(card_user))
    return user_backfill(store)


def schema_upgrade(store: TableStore) -> ChangeResult:
    """Upgrade the four tables, backfill missing users, check the user link.

    The user table becomes data_user (see upgrade_users); users whose id does
    not convert are listed.  Company loses website; the card table is migrated
    unless its own violations refuse that step.
    """
    backfill = upgrade_users(store)
    company = store.read("company")
    if "website" in company.columns:
        store.overwrite("company", migrate.drop_column(company, "website", "company"))
    cards = card_migration(store)
    # The payments' card key is declared 20 characters wide, like card ids;
    # listed (lazily) rather than enforced, as the payment table is not rewritten.
    card_key_width = migrate.migration_violations(
        store.read("payment"), "id", [migrate.resize("credit_card_id", CARD_WIDTHS["id"])], "payment"
    )
    lists = {
        "payment_card_key_width": card_key_width,
        "user_id_violations": checks.user_id_retype_violations(store.read("card_user")),
    }
    side = store.keep_lists("schema_upgrade", lists) | {
        "card_violations": cards.side["violations"],
        "user_link": backfill.side["user_link"],
        "backfilled": backfill.table,
    }
    return ChangeResult(store.read("data_user"), side, {"backfilled": backfill.counts["added"]})


# ---- runners: (spark, root) -> DataFrame -------------------------------------


def _store(spark: SparkSession, root: str, *names: str) -> TableStore:
    store = TableStore.for_session(spark)
    adopt_tables(store, root, *names)
    return store


def run_card_lookup(spark: SparkSession, root: str) -> DataFrame:
    return card_lookup(_store(spark, root, "credit_card").read("credit_card"))


def run_card_migration(spark: SparkSession, root: str) -> DataFrame:
    return card_migration(_store(spark, root, "credit_card")).table


def run_card_pan_drop(spark: SparkSession, root: str) -> DataFrame:
    return card_pan_drop(_store(spark, root, "credit_card")).table


def run_card_iban_correction(spark: SparkSession, root: str) -> DataFrame:
    return card_iban_correction(_store(spark, root, "credit_card", "card_fix")).table


def run_card_correction_diff(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "credit_card", "card_fix")
    return card_correction_diff(store.read("credit_card"), store.read("card_fix"))


def run_payment_delete_requests(spark: SparkSession, root: str) -> DataFrame:
    return payment_delete_requests(_store(spark, root, "payment", "payment_cancel")).table


def run_record_transactions(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "payment", "payment_batch", "credit_card", "card_batch", "company")
    return record_transactions(store).table


def run_payment_upsert(spark: SparkSession, root: str) -> DataFrame:
    return payment_upsert(_store(spark, root, "payment", "payment_batch")).table


def run_late_batch_daily_merge(spark: SparkSession, root: str) -> DataFrame:
    return late_batch_daily_merge(_store(spark, root, "payment", "payment_batch")).table


def run_payment_by_day_export(spark: SparkSession, root: str) -> DataFrame:
    return payment_by_day_export(_store(spark, root, "payment"))[0]


def run_schema_upgrade(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "card_user", "payment", "company", "credit_card")
    return schema_upgrade(store).table


def run_user_backfill(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "payment", "card_user")
    store.overwrite("data_user", upgraded_users(store.read("card_user")))
    return user_backfill(store).table


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

CARD_LOOKUP_SQL = "SELECT * FROM credit_card WHERE id = 'CcU-1042'"

CARD_PAN_DROP_SQL = "SELECT id, iban, pin, cvv, expiring_date FROM credit_card"

_LATEST_FIX_SQL = """
SELECT card_id, arg_max(iban, (requested_at, iban)) AS iban
FROM card_fix WHERE iban IS NOT NULL GROUP BY card_id
"""

CARD_IBAN_CORRECTION_SQL = f"""
SELECT c.id, coalesce(f.iban, c.iban) AS iban, c.pan, c.pin, c.cvv, c.expiring_date
FROM credit_card c LEFT JOIN ({_LATEST_FIX_SQL}) f ON f.card_id = c.id
"""

CARD_CORRECTION_DIFF_SQL = f"""
SELECT c.id, c.iban AS old_iban, f.iban AS new_iban
FROM credit_card c JOIN ({_LATEST_FIX_SQL}) f ON f.card_id = c.id
WHERE c.iban IS DISTINCT FROM f.iban
"""

PAYMENT_DELETE_REQUESTS_SQL = """
SELECT * FROM payment
WHERE id NOT IN (SELECT transaction_id FROM payment_cancel WHERE transaction_id IS NOT NULL)
"""

_CLEAN_SQL = """
SELECT DISTINCT * FROM {t} WHERE id IN (
  SELECT id FROM (SELECT DISTINCT * FROM {t}) GROUP BY id HAVING count(*) = 1)
"""

PAYMENT_UPSERT_SQL = f"""
WITH b AS ({_CLEAN_SQL.format(t='payment_batch')}),
     p AS ({_CLEAN_SQL.format(t='payment')})
SELECT * FROM b
UNION ALL SELECT * FROM p WHERE id NOT IN (SELECT id FROM b)
"""

RECORD_TRANSACTIONS_SQL = f"""
WITH b AS ({_CLEAN_SQL.format(t='payment_batch')})
SELECT * FROM b
WHERE id NOT IN (SELECT id FROM payment)
  AND (credit_card_id IS NULL OR credit_card_id IN (SELECT id FROM credit_card)
       OR credit_card_id IN (SELECT id FROM card_batch))
"""

LATE_BATCH_DAILY_MERGE_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS tx_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM (SELECT timestamp, amount FROM payment UNION ALL SELECT timestamp, amount FROM payment_batch)
WHERE timestamp IS NOT NULL GROUP BY 1
"""

PAYMENT_BY_DAY_EXPORT_SQL = "SELECT *, CAST(timestamp AS DATE) AS day FROM payment"

SCHEMA_UPGRADE_SQL = """
WITH u AS (
  SELECT CAST(TRY_CAST(id AS BIGINT) AS INT) AS id, name, surname, email AS personal_email
  FROM card_user
  WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) <= 2147483647)
SELECT * FROM u
UNION ALL
SELECT DISTINCT CAST(user_id AS INT), NULL, NULL, NULL FROM payment
WHERE user_id IS NOT NULL AND user_id BETWEEN -2147483648 AND 2147483647
  AND user_id NOT IN (SELECT id FROM u)
"""

USER_BACKFILL_SQL = """
WITH u AS (
  SELECT TRY_CAST(id AS BIGINT) AS id FROM card_user
  WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) <= 2147483647)
SELECT DISTINCT CAST(user_id AS INT) AS id, CAST(NULL AS VARCHAR) AS name,
       CAST(NULL AS VARCHAR) AS surname, CAST(NULL AS VARCHAR) AS personal_email
FROM payment
WHERE user_id IS NOT NULL AND user_id BETWEEN -2147483648 AND 2147483647
  AND user_id NOT IN (SELECT id FROM u)
"""

CARD_MIGRATION_SQL = f"""
WITH k AS ({PARSED_CARD_SQL})
SELECT c.id, c.iban, c.pin,
       CASE WHEN regexp_full_match(c.cvv, '[0-9]{{1,9}}') THEN CAST(c.cvv AS INT) END AS cvv,
       strftime(k.expiry, '%Y-%m-%d') AS expiring_date, CAST(NULL AS DATE) AS fecha_actual
FROM credit_card c JOIN k ON c.id = k.id
"""
