"""Loads of the raw feeds into the typed payment tables, with key checks.

A load reads a feed with its declared schema, checks what the table
declares (primary key, required columns) and writes only when the checks
pass; otherwise it raises ``WriteRefused`` and writes nothing.  The checks
are aggregations over the feed, run before the write, so a refused load
leaves the previous table state untouched.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytables.contracts import CONTRACTS, PAYMENT_COLUMNS
from paytables.functions import parse_mdy
from paytables.operators import changes, integrity
from paytables.plans import checks
from paytables.sources import TableStore, WriteRefused, adopt_tables


@dataclass
class LoadResult:
    """What a load wrote, what it set aside, and its side outputs."""

    table: str
    rows_written: int
    rows_set_aside: int = 0
    side: dict[str, DataFrame] = field(default_factory=dict)
    rows_read: int | None = None


def _checked_write(
    store: TableStore,
    table: str,
    feed: DataFrame,
    key: str,
    required: tuple[str, ...],
    columns: list[Column] | None = None,
) -> int:
    """Write the feed (projected to columns) as table after its checks pass.

    A NULL or repeated key refuses the write before anything is written (one
    aggregation by key).  NULLs in the other required columns of the feed are
    counted while the rows are written, and the new table is published only
    when there are none.  Raises WriteRefused with the violations.
    """
    bad_keys = integrity.primary_key_violations(feed, key)
    if not bad_keys.isEmpty():
        raise WriteRefused(table, f"NULL or repeated {key}", bad_keys)
    others = [c for c in required if c != key]
    blocked = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in others], F.lit(False))
    out = columns if columns is not None else [F.col(c) for c in feed.columns]
    flagged = feed.select(*out, blocked.alias("__blocked"))
    written, stopped = store.overwrite_unless(table, flagged, "__blocked")
    if stopped:
        nulls = integrity.null_counts(feed, table, others).where(F.col("null_count") > 0)
        raise WriteRefused(table, "NULL in a required column", nulls)
    return written


def load_keyed(store: TableStore, table: str, feed: DataFrame, source: str) -> LoadResult:
    """Load a feed whose rows are written as given once its key checks pass."""
    contract = CONTRACTS[source]
    columns = [F.col(c) for c in contract.columns]
    written = _checked_write(store, table, feed, contract.key, contract.required, columns)
    return LoadResult(table, written)


def load_company(store: TableStore) -> LoadResult:
    return load_keyed(store, "company", store.read("company_feed"), "company")


def load_user(store: TableStore) -> LoadResult:
    return load_keyed(store, "user", store.read("user_feed"), "card_user")


def onboard_cards(store: TableStore, feed: DataFrame, payment: DataFrame | None = None) -> LoadResult:
    """Create the card table from the raw card feed with a parsed expiry date.

    Refused on a NULL or repeated id or a NULL in any column.  Expiry text
    that does not parse becomes NULL and is listed; values longer than the
    declared widths are listed but kept.  With payment given, the payments
    whose non-NULL card id has no card are listed as well.
    """
    contract = CONTRACTS["credit_card"]
    typed = [F.col(c) for c in ("id", "iban", "pan", "pin", "cvv")] + [
        parse_mdy(F.col("expiring_date")).alias("expiring_date")
    ]
    written = _checked_write(store, "credit_card", feed, contract.key, contract.required, typed)
    side = {
        "unparseable_expiry": feed.where(parse_mdy(F.col("expiring_date")).isNull()).select(
            "id", "expiring_date"
        ),
        "width_violations": checks.card_width_violations(feed),
    }
    if payment is not None:
        side["payment_card_orphans"] = checks.card_fk_violations(payment, store.read("credit_card"))
    return LoadResult("credit_card", written, 0, store.keep_lists("card_onboarding", side))


def load_payments(store: TableStore, feed: DataFrame) -> LoadResult:
    """Load the payment feed: one row per id, conflicting ids set aside.

    Exact repeats collapse; every row of an id whose rows differ goes to the
    ``payment_quarantine`` table and none of them is loaded.  Refused on a
    NULL id.
    """
    clean, conflicting = changes.split_conflicts(feed.select(*PAYMENT_COLUMNS), "id")
    flagged = clean.withColumn("__blocked", F.col("id").isNull())
    written, stopped = store.overwrite_unless("transaction", flagged, "__blocked")
    if stopped:
        nulls = integrity.null_counts(feed, "payment", ("id",))
        raise WriteRefused("transaction", "NULL in a required column", nulls)
    set_aside = store.overwrite("payment_quarantine", changes.rows_of_keys(feed, conflicting, "id"))
    return LoadResult("transaction", written, set_aside, rows_read=feed.count())


def open_feeds(spark: SparkSession, root: str) -> TableStore:
    """A fresh store whose raw feeds are the tables of folder root."""
    store = TableStore.for_session(spark)
    adopt_tables(store, root, *CONTRACTS)
    for feed, raw in (("company_feed", "company"), ("user_feed", "card_user")):
        store.adopt(feed, store.paths(raw)[0], CONTRACTS[raw].schema)
    return store


REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), False),
        T.StructField("rows_set_aside", T.LongType(), False),
    ]
)


def full_refresh(store: TableStore) -> tuple[list[LoadResult], dict[str, DataFrame]]:
    """Load company, user, credit_card and transaction, parents first.

    A refused load is reported with 0 rows written and stops the later
    ones.  Afterwards the payments with unknown cards, companies or users
    are listed and the reporting views are rebuilt over the new tables.
    """
    from paytables.plans.views import define_views

    results: list[LoadResult] = []
    steps = (
        lambda: load_company(store),
        lambda: load_user(store),
        lambda: onboard_cards(store, store.read("credit_card")),
        lambda: load_payments(store, store.read("payment")),
    )
    names = ("company", "user", "credit_card", "transaction")
    for name, step in zip(names, steps):
        try:
            results.append(step())
        except WriteRefused:
            results.append(LoadResult(name, 0, 0))
            break
    side: dict[str, DataFrame] = {}
    if store.has("transaction"):
        tx = store.read("transaction")
        side["unknown_card"] = checks.card_fk_violations(tx, store.read("credit_card"))
        side["unknown_company"] = checks.company_fk_violations(tx, store.read("company"))
        side["unknown_user"] = checks.user_fk_violations(tx, store.read("user"))
        side = store.keep_lists("full_refresh", side)
        define_views(store, fact="transaction", users="user")
    return results, side


def run_company_load(spark: SparkSession, root: str) -> DataFrame:
    store = open_feeds(spark, root)
    load_company(store)
    return store.read("company")


def run_user_load(spark: SparkSession, root: str) -> DataFrame:
    store = open_feeds(spark, root)
    load_user(store)
    return store.read("user")


def run_payment_load(spark: SparkSession, root: str) -> DataFrame:
    store = open_feeds(spark, root)
    load_payments(store, store.read("payment"))
    return store.read("transaction")


def run_payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    store = open_feeds(spark, root)
    load_payments(store, store.read("payment"))
    return store.read("payment_quarantine")


def run_card_onboarding(spark: SparkSession, root: str) -> DataFrame:
    store = open_feeds(spark, root)
    onboard_cards(store, store.read("credit_card"), store.read("payment"))
    return store.read("credit_card")


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    store = open_feeds(spark, root)
    results, _ = full_refresh(store)
    rows = [Row(r.table, int(r.rows_written), int(r.rows_set_aside)) for r in results]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

# Ids whose rows are all equal in every column (NULLs equal) count once.
_AGREEING_IDS_SQL = """
SELECT id FROM (SELECT DISTINCT * FROM payment) GROUP BY id HAVING count(*) = 1
"""

PAYMENT_LOAD_SQL = f"""
SELECT DISTINCT * FROM payment WHERE id IN ({_AGREEING_IDS_SQL})
"""

PAYMENT_QUARANTINE_SQL = f"""
SELECT * FROM payment WHERE id NOT IN ({_AGREEING_IDS_SQL})
"""

COMPANY_LOAD_SQL = "SELECT * FROM company"

USER_LOAD_SQL = "SELECT * FROM card_user"

CARD_ONBOARDING_SQL = """
SELECT id, iban, pan, pin, cvv, CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
  THEN CAST(try_strptime(printf('%04d-%02d-%02d',
      CASE WHEN CAST(split_part(expiring_date, '/', 3) AS INT) >= 70 THEN 1900 ELSE 2000 END
        + CAST(split_part(expiring_date, '/', 3) AS INT),
      CAST(split_part(expiring_date, '/', 1) AS INT),
      CAST(split_part(expiring_date, '/', 2) AS INT)), '%Y-%m-%d') AS DATE) END AS expiring_date
FROM credit_card
"""

FULL_REFRESH_SQL = f"""
SELECT 'company' AS table_name, count(*) AS rows_written, 0 AS rows_set_aside FROM company
UNION ALL SELECT 'user', count(*), 0 FROM card_user
UNION ALL SELECT 'credit_card', count(*), 0 FROM credit_card
UNION ALL SELECT 'transaction', (SELECT count(*) FROM ({_AGREEING_IDS_SQL})),
  (SELECT count(*) FROM payment WHERE id NOT IN ({_AGREEING_IDS_SQL}))
"""
