"""Declaring the links from payments to cards, users and companies.

Parquet has no foreign keys.  A declared link is checked by the table store at
each later write, which refuses changes that would leave payments without
their parent row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.operators import integrity
from paytables.plans.checks import converted_user_ids
from paytables.plans.maintenance import INT_MAX, INT_MIN
from paytables.sources import TableStore, adopt_tables
from paytables.sources.store import Link

PAYMENT_LINKS = (
    Link("payment", "credit_card_id", "credit_card", lambda cards: cards.select("id")),
    Link("payment", "user_id", "card_user", converted_user_ids),
    Link("payment", "company_id", "company", lambda companies: companies.select("id")),
)
ADDED_PARENTS = ("card_user", "company")  # a card's other columns are required


def _add_parents(store: TableStore, link: Link) -> int:
    """Append a key-only parent row for each key that has none."""
    keys = store.read(link.table).select(link.column)
    if link.column == "user_id":
        keys = keys.where(F.col("user_id").between(INT_MIN, INT_MAX))
    parents = store.read(link.parent)
    missing = integrity.orphan_keys(keys, link.column, link.keys(parents), "id")
    # A parent added before whose id matches no payment, such as "-5", is not added again.
    missing = integrity.orphan_keys(missing.select(F.col("key").cast("string")), "key", parents, "id")
    columns = [(f.name, f.dataType.simpleString()) for f in parents.schema.fields]
    rows = integrity.key_only_rows(missing.select(F.col("key").alias("id")), "id", columns)
    return store.append(link.parent, rows)


def declare_payment_links(store: TableStore) -> DataFrame:
    """Add missing parents, then declare each link that no payment breaks.

    One row per link: parents added, payments still without a parent, and
    whether the link is declared.  The result is stored as payment_links, the
    payments that break a link as payment_links_<column>.
    """
    found = []
    for link in PAYMENT_LINKS:
        added = _add_parents(store, link) if link.parent in ADDED_PARENTS else 0
        orphans = store.overwrite(f"payment_links_{link.column}", store.broken_rows(link))
        if not orphans:
            store.declare(link)
        found.append((link.column, link.parent, added, orphans, not orphans))
    schema = (
        "column_name string, referenced_table string, parents_added bigint, "
        "orphan_rows bigint, declared boolean"
    )
    store.overwrite("payment_links", store.spark.createDataFrame(found, schema))
    return store.read("payment_links")


def run_declare_payment_links(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_session(spark)
    adopt_tables(store, root, "payment", "credit_card", "card_user", "company")
    return declare_payment_links(store)
