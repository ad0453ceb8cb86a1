"""Reporting views: marketing (mean approved sale per company) and technical
(each payment with its user, card and company).

A view is a function of the current tables registered under a stable name.
The table store rebuilds it whenever one of its tables is rewritten, since a
view registered from a DataFrame would otherwise keep reading the old plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from paytables.functions import rounded_mean, user_id_to_int
from paytables.operators.rollups import company_totals, with_company
from paytables.sources import TableStore, adopt_tables

MARKETING_VIEW = "marketing_view"
TECHNICAL_REPORT_VIEW = "technical_report_view"
DEFAULT_COUNTRY = "Germany"


def marketing(payment: DataFrame, company: DataFrame) -> DataFrame:
    """Mean approved amount per company with its name, phone and country.

    Approved means declined = 0, so a NULL flag is not approved.  Namesakes
    stay separate rows; highest mean first, NULL last.
    """
    approved = company_totals(payment, where=F.col("declined") == 0)
    joined = with_company(approved, company, "company_name", "phone", "country")
    rows = joined.select(
        F.col("company_name").alias("Company_Name"),
        F.col("phone").alias("Phone_Number"),
        F.col("country").alias("Country"),
        rounded_mean("total", "amounts").alias("Average"),
        "company_id",
    )
    ordered = rows.orderBy(F.desc_nulls_last("Average"), F.asc("company_id"))
    return ordered.select("Company_Name", "Phone_Number", "Country", "Average")


def marketing_in(view: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Rows of the marketing view whose country equals the parameter exactly.

    The filter is on a grouping key, so Catalyst moves it below the
    aggregate and into the company scan.
    """
    return view.where(F.col("Country") == F.lit(country))


def technical_report(
    payment: DataFrame, data_user: DataFrame, credit_card: DataFrame, company: DataFrame
) -> DataFrame:
    """Each payment whose user, card and company exist, id descending.

    data_user is the upgraded user table (integer ids, backfilled users
    included), so a payment whose user was backfilled shows NULL names.
    """
    uid = F.col("id")
    if isinstance(data_user.schema["id"].dataType, T.StringType):
        uid = user_id_to_int(uid)
    users = data_user.select(
        uid.cast("bigint").alias("user_id"),
        F.col("name").alias("First_Name"),
        F.col("surname").alias("Given_Name"),
    )
    cards = credit_card.select(F.col("id").alias("credit_card_id"), F.col("iban").alias("IBAN"))
    companies = company.select(F.col("id").alias("company_id"), F.col("company_name").alias("Company_Name"))
    rows = (
        payment.select("id", "user_id", "credit_card_id", "company_id")
        .where(F.col("user_id").isNotNull())
        .join(users, "user_id")
        .join(cards, "credit_card_id")
        .join(companies, "company_id")
    )
    return rows.select(
        F.col("id").alias("Transaction_ID"), "First_Name", "Given_Name", "IBAN", "Company_Name"
    ).orderBy(F.desc("Transaction_ID"))


def define_views(store: TableStore, fact: str = "payment", users: str = "data_user") -> None:
    """Register both views over the store's tables and keep them current.

    fact and users name the store tables holding the payments and the users.
    """
    store.define_view(MARKETING_VIEW, (fact, "company"), marketing)
    store.define_view(
        TECHNICAL_REPORT_VIEW, (fact, users, "credit_card", "company"), technical_report
    )


def run_marketing_view(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_session(spark)
    adopt_tables(store, root, "payment", "company")
    define_views(store)
    return spark.table(MARKETING_VIEW)


def run_marketing_view_country(spark: SparkSession, root: str) -> DataFrame:
    return marketing_in(run_marketing_view(spark, root))


def run_technical_report_view(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades the user table (with its backfill), then reads the view."""
    from paytables.plans.maintenance import upgrade_users

    store = TableStore.for_session(spark)
    adopt_tables(store, root, "payment", "company", "credit_card", "card_user")
    define_views(store)
    upgrade_users(store)
    return spark.table(TECHNICAL_REPORT_VIEW)


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

_MEAN_SQL = (
    "CASE WHEN n = 0 THEN NULL ELSE CAST(sign(cents) * ((20 * abs(cents) + n) "
    "// (2 * n)) AS DOUBLE) / 1000 END"
)

MARKETING_VIEW_SQL = f"""
WITH g AS (
  SELECT c.id, c.company_name, c.phone, c.country,
         sum(CAST(p.amount * 100 AS BIGINT)) AS cents, count(p.amount) AS n
  FROM payment p JOIN company c ON p.company_id = c.id
  WHERE p.declined = 0 GROUP BY c.id, c.company_name, c.phone, c.country)
SELECT company_name AS Company_Name, phone AS Phone_Number, country AS Country,
       {_MEAN_SQL} AS Average
FROM g ORDER BY Average DESC NULLS LAST
"""

MARKETING_VIEW_COUNTRY_SQL = f"""
SELECT * FROM ({MARKETING_VIEW_SQL}) WHERE Country = 'Germany'
"""
