"""Summaries of the payment feed per company, country, day, user and card.

All are single aggregations (plus at most one dimension join) planned by
Catalyst: partial aggregates in every map task, then a final aggregate
after one shuffle on the grouping key.  Wherever a report groups by a
company attribute, payments are first reduced per company id, so the hot
company collapses to one row per task before it meets the company table.
Distinct counts are taken as two nested groupings, so the heavy company's
users spread over all reducers instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytables.contracts import TOTAL
from paytables.functions import parse_mdy
from paytables.operators.rollups import company_totals, recombine, with_company
from paytables.session import checkpoint_dir
from paytables.sources import read_tables


def _exact_sum(column: str = "amount") -> F.Column:
    return F.sum(column).cast(TOTAL)


def company_first_last_sale(payment: DataFrame) -> DataFrame:
    """Earliest and latest payment time and active days per company id."""
    days = payment.groupBy("company_id", F.to_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    return days.groupBy("company_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("day").alias("active_days"),
    )


def amount_outliers_by_company(payment: DataFrame, z: float = 3.0) -> DataFrame:
    """Payments whose amount exceeds their company's mean by z deviations.

    The statistics are one aggregate row per company, payments without a
    company being one group.  They are read back from a checkpoint: Spark can
    split a hot company in a join of two plain inputs, but not in one with an
    aggregate.
    """
    checkpoint_dir(payment.sparkSession)
    sums = (
        payment.where(F.col("amount").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count("amount").alias("n"),
            F.sum("amount").alias("total"),
            F.stddev_pop(F.col("amount").cast("double")).alias("company_stddev"),
        )
        .where(F.col("n") >= 2)
    )
    # The mean as the double nearest the exact mean: the exact sum in cents
    # (an integer, exact as a double) divided once.  avg() on decimals would
    # first round to six places.
    cents = (F.col("total") * 100).cast("long").cast("double")
    stats = sums.select(
        "company_id",
        "n",
        (cents / (F.col("n").cast("double") * 100.0)).alias("company_mean"),
        "company_stddev",
    ).withColumnRenamed("company_id", "stats_company_id").checkpoint()
    rows = payment.select("id", "company_id", "amount").where(F.col("amount").isNotNull())
    joined = rows.join(stats, F.col("company_id").eqNullSafe(F.col("stats_company_id")))
    return joined.where(
        F.col("amount").cast("double") > F.col("company_mean") + F.lit(z) * F.col("company_stddev")
    ).select("id", "company_id", "amount", "company_mean", "company_stddev")


def company_daily_sales(payment: DataFrame) -> DataFrame:
    """Counts and totals of all, approved and declined payments per company and day."""
    approved = F.col("declined") == 0
    return (
        payment.where(F.col("timestamp").isNotNull())
        .groupBy("company_id", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(approved).alias("approved_count"),
            F.count_if(F.col("declined") == 1).alias("declined_count"),
            _exact_sum().alias("total_amount"),
            F.sum(F.when(approved, F.col("amount"))).cast(TOTAL).alias("approved_amount"),
        )
    )


def country_monthly_sales(payment: DataFrame, company: DataFrame) -> DataFrame:
    """Per country and month: payments, total and distinct selling companies.

    Payments are reduced per company and month first; each company counts
    once per month in its country afterwards, so the distinct count needs no
    second pass over the payments.
    """
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    per_company = company_totals(payment, month, where=F.col("timestamp").isNotNull())
    joined = with_company(per_company, company, "country")
    return joined.groupBy(F.col("country").alias("Country"), "month").agg(
        F.sum("rows").alias("tx_count"),
        F.sum("total").cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("company_count"),
    )


def _decline_rate(flagged: str = "flagged_count", declined: str = "declined_count") -> F.Column:
    return F.when(F.col(flagged) > 0, F.col(declined) / F.col(flagged)).cast("double")


def decline_rate_by_company(payment: DataFrame) -> DataFrame:
    """Rows with a decline flag, declined rows and their share, per company id."""
    counts = payment.groupBy("company_id").agg(
        F.count("declined").alias("flagged_count"),
        F.count_if(F.col("declined") == 1).alias("declined_count"),
    )
    return counts.withColumn("decline_rate", _decline_rate())


def decline_rate_by_country(payment: DataFrame, company: DataFrame) -> DataFrame:
    """Rows with a decline flag, declined rows and their share, per country."""
    joined = with_company(company_totals(payment), company, "country")
    groups = recombine(joined, "country").select(
        F.col("country").alias("Country"),
        F.col("flagged").alias("flagged_count"),
        F.col("declines").alias("declined_count"),
    )
    return groups.withColumn("decline_rate", _decline_rate())


def expired_card_payments(payment: DataFrame, credit_card: DataFrame) -> DataFrame:
    """Payments dated after the expiry of the card used.

    Only cards whose expiry text parses take part; the payments meet that
    card list in one join keyed by card id.
    """
    cards = credit_card.select(
        F.col("id").alias("credit_card_id"), parse_mdy(F.col("expiring_date")).alias("expiring_date")
    ).where(F.col("expiring_date").isNotNull())
    rows = payment.select("id", "credit_card_id", "timestamp").where(
        F.col("timestamp").isNotNull() & F.col("credit_card_id").isNotNull()
    )
    joined = rows.join(cards, "credit_card_id")
    return joined.where(F.to_date("timestamp") > F.col("expiring_date")).select(
        "id", "credit_card_id", "timestamp", "expiring_date"
    )


def user_spend_summary(payment: DataFrame) -> DataFrame:
    """Per user: payments, total, first and last time and distinct cards."""
    rows = payment.where(F.col("user_id").isNotNull())
    per_card = rows.groupBy("user_id", "credit_card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_card.groupBy("user_id").agg(
        F.sum("n").alias("tx_count"),
        F.sum("s").cast(TOTAL).alias("total_amount"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("credit_card_id").alias("card_count"),
    )


def card_usage_summary(payment: DataFrame) -> DataFrame:
    """Per card: payments, declined payments, total and distinct companies."""
    rows = payment.where(F.col("credit_card_id").isNotNull())
    per_company = rows.groupBy("credit_card_id", "company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("declined") == 1).alias("d"),
        F.sum("amount").alias("s"),
    )
    return per_company.groupBy("credit_card_id").agg(
        F.sum("n").alias("tx_count"),
        F.sum("d").alias("declined_count"),
        F.sum("s").cast(TOTAL).alias("total_amount"),
        F.count("company_id").alias("company_count"),
    )


def company_user_reach(payment: DataFrame) -> DataFrame:
    """Exact number of distinct users per company id.

    Grouping by (company, user) first spreads a hot company's rows over all
    reducers by user; the second grouping then counts one row per user.
    """
    pairs = payment.select("company_id", "user_id").distinct()
    return pairs.groupBy("company_id").agg(F.count("user_id").alias("user_count"))


def card_expiry_calendar(credit_card: DataFrame) -> DataFrame:
    """Cards per calendar month of expiry; unparseable expiry is one NULL month."""
    month = F.trunc(parse_mdy(F.col("expiring_date")), "month").alias("expiry_month")
    return credit_card.groupBy(month).agg(F.count(F.lit(1)).alias("card_count"))


def top_companies_by_country(payment: DataFrame, company: DataFrame, k: int = 3) -> DataFrame:
    """The k companies with the highest total in each country.

    The ranking runs over one row per company, never over payments.  Spark
    plans ``row_number() <= k`` as a group limit that keeps only k rows per
    country in each task before the shuffle, so even a country holding a
    third of all companies sends k rows per task to its reducer.
    """
    totals = with_company(company_totals(payment), company, "company_name", "country")
    w = Window.partitionBy("country").orderBy(
        F.desc_nulls_last("total"), F.asc("company_id")
    )
    ranked = totals.select(
        F.col("country").alias("Country"),
        F.row_number().over(w).alias("rank"),
        "company_id",
        "company_name",
        F.col("total").cast(TOTAL).alias("total_amount"),
    )
    return ranked.where(F.col("rank") <= k)


# ---- runners: (spark, root) -> DataFrame -------------------------------------


def run_company_first_last_sale(spark: SparkSession, root: str) -> DataFrame:
    return company_first_last_sale(*read_tables(spark, root, "payment"))


def run_amount_outliers_by_company(spark: SparkSession, root: str) -> DataFrame:
    return amount_outliers_by_company(*read_tables(spark, root, "payment"))


def run_company_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Builds the daily table, writes it to the run's store and reads it back."""
    from paytables.sources import TableStore

    store = TableStore.for_session(spark)
    store.overwrite("company_daily_sales", company_daily_sales(*read_tables(spark, root, "payment")))
    return store.read("company_daily_sales")


def run_country_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return country_monthly_sales(*read_tables(spark, root, "payment", "company"))


def run_decline_rate_by_company(spark: SparkSession, root: str) -> DataFrame:
    return decline_rate_by_company(*read_tables(spark, root, "payment"))


def run_decline_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    return decline_rate_by_country(*read_tables(spark, root, "payment", "company"))


def run_expired_card_payments(spark: SparkSession, root: str) -> DataFrame:
    return expired_card_payments(*read_tables(spark, root, "payment", "credit_card"))


def run_user_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_spend_summary(*read_tables(spark, root, "payment"))


def run_card_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return card_usage_summary(*read_tables(spark, root, "payment"))


def run_company_user_reach(spark: SparkSession, root: str) -> DataFrame:
    return company_user_reach(*read_tables(spark, root, "payment"))


def run_card_expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    return card_expiry_calendar(*read_tables(spark, root, "credit_card"))


def run_top_companies_by_country(spark: SparkSession, root: str) -> DataFrame:
    return top_companies_by_country(*read_tables(spark, root, "payment", "company"))


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

COMPANY_FIRST_LAST_SALE_SQL = """
SELECT company_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM payment GROUP BY company_id
"""

AMOUNT_OUTLIERS_BY_COMPANY_SQL = """
WITH s AS (
  SELECT company_id,
         CAST(sum(CAST(amount * 100 AS BIGINT)) AS DOUBLE) / (100.0 * count(amount)) AS company_mean,
         stddev_pop(CAST(amount AS DOUBLE)) AS company_stddev, count(amount) AS n
  FROM payment GROUP BY company_id)
SELECT p.id, p.company_id, p.amount, s.company_mean, s.company_stddev
FROM payment p JOIN s ON p.company_id IS NOT DISTINCT FROM s.company_id
WHERE s.n >= 2 AND CAST(p.amount AS DOUBLE) > s.company_mean + 3 * s.company_stddev
"""

COMPANY_DAILY_SALES_SQL = """
SELECT company_id, CAST(timestamp AS DATE) AS day, count(*) AS tx_count,
       count(*) FILTER (WHERE declined = 0) AS approved_count,
       count(*) FILTER (WHERE declined = 1) AS declined_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(sum(amount) FILTER (WHERE declined = 0) AS DECIMAL(20,2)) AS approved_amount
FROM payment WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_MONTHLY_SALES_SQL = """
SELECT c.country AS Country, CAST(date_trunc('month', p.timestamp) AS DATE) AS month,
       count(*) AS tx_count, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_amount,
       count(DISTINCT p.company_id) AS company_count
FROM payment p JOIN company c ON p.company_id = c.id
WHERE p.timestamp IS NOT NULL GROUP BY 1, 2
"""

DECLINE_RATE_BY_COMPANY_SQL = """
SELECT company_id, count(declined) AS flagged_count,
       count(*) FILTER (WHERE declined = 1) AS declined_count,
       CASE WHEN count(declined) > 0
            THEN (count(*) FILTER (WHERE declined = 1)) / count(declined) END AS decline_rate
FROM payment GROUP BY company_id
"""

DECLINE_RATE_BY_COUNTRY_SQL = """
SELECT c.country AS Country, count(p.declined) AS flagged_count,
       count(*) FILTER (WHERE p.declined = 1) AS declined_count,
       CASE WHEN count(p.declined) > 0
            THEN (count(*) FILTER (WHERE p.declined = 1)) / count(p.declined) END AS decline_rate
FROM payment p JOIN company c ON p.company_id = c.id GROUP BY c.country
"""

# Expiry parsed in SQL from its parts: M/D/YY, 70-99 as 19YY, the date must exist.
PARSED_CARD_SQL = """
SELECT id, CASE WHEN regexp_full_match(expiring_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
  THEN CAST(try_strptime(
    printf('%04d-%02d-%02d',
      CASE WHEN CAST(split_part(expiring_date, '/', 3) AS INT) >= 70
           THEN 1900 ELSE 2000 END + CAST(split_part(expiring_date, '/', 3) AS INT),
      CAST(split_part(expiring_date, '/', 1) AS INT),
      CAST(split_part(expiring_date, '/', 2) AS INT)), '%Y-%m-%d') AS DATE) END AS expiry
FROM credit_card
"""

EXPIRED_CARD_PAYMENTS_SQL = f"""
WITH k AS ({PARSED_CARD_SQL})
SELECT p.id, p.credit_card_id, p.timestamp, k.expiry AS expiring_date
FROM payment p JOIN k ON p.credit_card_id = k.id
WHERE CAST(p.timestamp AS DATE) > k.expiry
"""

USER_SPEND_SUMMARY_SQL = """
SELECT user_id, count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT credit_card_id) AS card_count
FROM payment WHERE user_id IS NOT NULL GROUP BY user_id
"""

CARD_USAGE_SUMMARY_SQL = """
SELECT credit_card_id, count(*) AS tx_count,
       count(*) FILTER (WHERE declined = 1) AS declined_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       count(DISTINCT company_id) AS company_count
FROM payment WHERE credit_card_id IS NOT NULL GROUP BY credit_card_id
"""

COMPANY_USER_REACH_SQL = """
SELECT company_id, count(DISTINCT user_id) AS user_count FROM payment GROUP BY company_id
"""

CARD_EXPIRY_CALENDAR_SQL = f"""
WITH k AS ({PARSED_CARD_SQL})
SELECT CAST(date_trunc('month', expiry) AS DATE) AS expiry_month, count(*) AS card_count
FROM k GROUP BY 1
"""

TOP_COMPANIES_BY_COUNTRY_SQL = """
WITH t AS (
  SELECT c.country, c.id AS company_id, c.company_name,
         CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_amount
  FROM payment p JOIN company c ON p.company_id = c.id
  GROUP BY c.country, c.id, c.company_name),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
         ORDER BY total_amount DESC NULLS LAST, company_id) AS INT) AS rank FROM t)
SELECT country AS Country, rank, company_id, company_name, total_amount
FROM r WHERE rank <= 3
"""
