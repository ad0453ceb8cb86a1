"""The daily run: every waiting change batch applied to the stored tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.contracts import PAYMENT_COLUMNS
from paytables.functions import digits_value
from paytables.operators import changes, integrity
from paytables.plans.maintenance import ChangeResult, card_iban_correction
from paytables.plans.views import TECHNICAL_REPORT_VIEW, define_views
from paytables.session import checkpoint_dir
from paytables.sources import TableStore, WriteRefused, adopt_tables

TABLES = (
    "payment", "payment_batch", "payment_cancel", "credit_card", "card_batch", "card_fix", "company", "card_user"
)


def numbered_users(card_user: DataFrame) -> DataFrame:
    """The users whose id is a number, with that number as id."""
    number = digits_value(F.col("id")).cast("bigint")
    return card_user.withColumn("id", number).where(F.col("id").isNotNull())


def _key_only(keys: DataFrame, table: DataFrame) -> DataFrame:
    fields = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    return integrity.key_only_rows(keys.select(F.col("key").alias("id")), "id", fields)


def daily_change_run(store: TableStore) -> ChangeResult:
    """Apply corrections, new cards, new payments and deletions, in this order.

    A batch payment replaces the stored one of its id.  It is refused when its
    id has differing batch rows or its card is unknown.  Stored payments of an
    id with differing rows are set aside.  Companies and users that remaining
    payments name but no table holds get key-only rows.  Parents are written
    before the payments, and the reporting views then show the new state.
    Refused, writing nothing, when two users have the same number.
    """
    checkpoint_dir(store.spark)
    users = numbered_users(store.read("card_user"))
    same_number = changes.repeated_keys(users, "id")
    if not same_number.isEmpty():
        raise WriteRefused("data_user", "two users have one number", same_number)

    corrected = card_iban_correction(store)
    cards = store.read("credit_card")
    new_cards = store.read("card_batch").distinct().join(cards.select("id"), "id", "left_anti")
    store.append("credit_card", new_cards.select(*cards.columns))
    cards = store.read("credit_card")

    stored = store.read("payment").select(*PAYMENT_COLUMNS)
    batch = store.read("payment_batch").select(*PAYMENT_COLUMNS)
    cancel = store.read("payment_cancel")
    base, base_conflicts = changes.split_conflicts(stored, "id")
    new, new_conflicts = changes.split_conflicts(batch, "id")
    unknown_card = integrity.foreign_key_violations(new, "credit_card_id", cards, "id").select("id")
    accepted = new.join(unknown_card, "id", "left_anti").checkpoint()
    merged = changes.upsert(base, accepted, "id").checkpoint()
    remaining = changes.delete_by_keys(merged, "id", cancel, "transaction_id")
    deleted = changes.rows_of_keys(merged.select("id"), cancel.select(F.col("transaction_id").alias("id")), "id")
    refused = new_conflicts.withColumn("reason", F.lit("id has differing rows")).unionByName(
        unknown_card.distinct().withColumn("reason", F.lit("unknown card"))
    )
    lists = store.keep_lists("daily_change_run", {
        "set_aside": changes.rows_of_keys(stored, base_conflicts, "id"),
        "refused": batch.join(refused, "id"),
        "unmatched_deletions": cancel.join(
            deleted.select(F.col("id").alias("transaction_id")), "transaction_id", "left_anti"
        ),
    })

    company = store.read("company")
    store.append("company", _key_only(integrity.orphan_keys(remaining, "company_id", company, "id"), company))
    new_users = _key_only(integrity.orphan_keys(remaining, "user_id", users, "id"), users).checkpoint()
    store.append("card_user", new_users)
    store.overwrite("data_user", users.unionByName(new_users))
    written = store.overwrite("payment", remaining)
    define_views(store)
    return ChangeResult(store.read("payment"), lists | corrected.side, {"written": written})


def run_daily_change_run(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_session(spark)
    adopt_tables(store, root, *TABLES)
    daily_change_run(store)
    return spark.table(TECHNICAL_REPORT_VIEW)


DAILY_CHANGE_RUN_SQL = """
WITH fixes AS (
  SELECT card_id, max_by(iban, (requested_at, iban)) AS iban FROM card_fix WHERE iban IS NOT NULL GROUP BY card_id
), cards AS (
  SELECT c.id, coalesce(f.iban, c.iban) AS iban FROM credit_card c LEFT JOIN fixes f ON f.card_id = c.id
  UNION ALL
  SELECT id, iban FROM (SELECT DISTINCT * FROM card_batch) WHERE id NOT IN (SELECT id FROM credit_card)
), base AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment) QUALIFY count(*) OVER (PARTITION BY id) = 1
), fresh AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment_batch) QUALIFY count(*) OVER (PARTITION BY id) = 1
), accepted AS (
  SELECT * FROM fresh WHERE credit_card_id IS NULL OR credit_card_id IN (SELECT id FROM cards)
), merged AS (
  SELECT * FROM accepted UNION ALL SELECT * FROM base WHERE id NOT IN (SELECT id FROM accepted)
)
SELECT m.id AS Transaction_ID, u.name AS First_Name, u.surname AS Given_Name, k.iban AS IBAN,
       c.company_name AS Company_Name
FROM merged m
JOIN cards k ON k.id = m.credit_card_id
LEFT JOIN company c ON c.id = m.company_id
LEFT JOIN card_user u ON regexp_full_match(u.id, '[0-9]+') AND try_cast(u.id AS BIGINT) = m.user_id
WHERE m.company_id IS NOT NULL AND m.user_id IS NOT NULL
  AND m.id NOT IN (SELECT transaction_id FROM payment_cancel WHERE transaction_id IS NOT NULL)
"""
