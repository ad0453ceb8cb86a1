"""Partial aggregates of the fact table, taken before joining dimensions.

Reports that group by a company attribute first sum the payments per
company id, which Spark partially aggregates in each map task.  Only one
row per company and task crosses the shuffle, a hot company collapses to a
single row before it can skew a join, and the join then meets the company
table at its own size.  The final grouping re-combines the partial sums, so
the result equals joining first and aggregating after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytables.contracts import TOTAL


def company_totals(payment: DataFrame, *extra_keys: Column | str, where: Column | None = None) -> DataFrame:
    """Per company id (and extra keys): rows, ids, non-NULL amounts and their sum."""
    rows = payment if where is None else payment.where(where)
    return rows.groupBy(F.col("company_id"), *extra_keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("ids"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
        F.count("declined").alias("flagged"),
        F.count_if(F.col("declined") == 1).alias("declines"),
    )


def with_company(totals: DataFrame, company: DataFrame, *columns: str) -> DataFrame:
    """Join per-company partials to the company rows they belong to."""
    dims = company.select(F.col("id").alias("company_id"), *columns)
    return totals.join(dims, "company_id", "inner")


def recombine(joined: DataFrame, *keys: Column | str) -> DataFrame:
    """Group joined partials by the report's keys, adding the partials up."""
    return joined.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("ids").alias("ids"),
        F.sum("amounts").alias("amounts"),
        F.sum("total").cast(TOTAL).alias("total"),
        F.sum("flagged").alias("flagged"),
        F.sum("declines").alias("declines"),
    )
