"""Approximate summaries of the payment feed, cheap enough for the whole feed.

Each aggregate is a mergeable sketch (HyperLogLog++ for distinct users,
Greenwald-Khanna for quantiles), so Spark builds a partial sketch per map
task and only the sketches cross the shuffle.  A hot company that takes a
large share of the rows collapses to one sketch per task before the shuffle,
so it cannot overload a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.sources import read_tables

# 2^14 registers per company at most keep every estimate more than five
# deviations inside a 5% error band; the sketch of a company with few users
# starts small.
USER_SKETCH_LOG_SIZE = 14
# Rank accuracy of the quantile sketch: ranks are off by at most n / accuracy,
# a tenth of the 1% band allowed, while keeping each sketch a few KiB.
QUANTILE_ACCURACY = 1_000
DEFAULT_SHARE = 0.01


def approx_users_per_company(payment: DataFrame, log_size: int = USER_SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct non-NULL user ids per company id, as stored.

    A company whose user ids are all NULL gets exactly 0.
    """
    return payment.groupBy("company_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)), F.lit(0))
        .cast("double").alias("approx_user_count")
    )


def approx_amount_quantiles_by_country(
    payment: DataFrame, company: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 95th percentile of amounts per company country.

    Each quantile is one of the group's amounts.  Payments of unknown
    companies drop out; a NULL country is one group; count is exact.
    """
    dims = company.select(F.col("id").alias("company_id"), F.col("country").alias("Country"))
    rows = payment.select("company_id", "amount").join(dims, "company_id", "inner")
    stats = rows.groupBy("Country").agg(
        F.count("amount").alias("amount_count"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy).alias("q"),
    )
    return stats.select(
        "Country",
        "amount_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
    )


def approx_heavy_companies(payment: DataFrame, s: float = DEFAULT_SHARE) -> DataFrame:
    """Companies with at least share s of all payment rows.

    The count per company is a partial aggregate (one row per company and
    map task crosses the shuffle), so the share is computed exactly at the
    cost of a sketch; the total is a scalar subquery over the same scan.
    """
    per_company = payment.groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"))
    total = payment.select(F.count(F.lit(1))).scalar()
    shares = per_company.select(
        "company_id", (F.col("rows").cast("double") / total).alias("share")
    )
    return shares.where(F.col("share") >= F.lit(s))


def run_approx_users_per_company(spark: SparkSession, root: str) -> DataFrame:
    return approx_users_per_company(*read_tables(spark, root, "payment"))


def run_approx_amount_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles_by_country(*read_tables(spark, root, "payment", "company"))


def run_approx_heavy_companies(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_companies(*read_tables(spark, root, "payment"))
