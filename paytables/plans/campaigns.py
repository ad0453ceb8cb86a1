"""Jobs for marketing campaigns: returning customers, companies' best days, close rivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytables.contracts import TOTAL
from paytables.operators.walks import walk_shares
from paytables.plans.reports import DEFAULT_COMPANY_NAME
from paytables.sources import read_table, read_tables


def user_retention(payment: DataFrame) -> DataFrame:
    """How many of each month's new users pay again in later months.

    Payments without a user or time are left out.  Each user is reduced to the
    distinct months of their payments first, so a busy user is a few rows.
    """
    months = (
        payment.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", F.trunc("timestamp", "month").alias("month")).distinct()
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = (F.months_between("month", "first_month")).cast("int").alias("months_later")
    active = (
        months.withColumn("first_month", first).groupBy("first_month", later)
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # In the first month itself everyone is active.
    new = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_month"))
    return active.withColumn("new_users", new).select("first_month", "months_later", "new_users", "active_users")


def company_best_run(payment: DataFrame) -> DataFrame:
    """Each company's unbroken run of days that is furthest above its daily average.

    A run's excess is its sales less the average times its days, where the average
    is over all days from the company's first to its last payment.  Of equal runs
    the one that starts first wins, then the one that ends first.

    Payments are reduced to daily sums.  The days without sales between two of them
    belong to a run together or not at all, so each day of sales also stands for
    those around it.  Amounts are compared as whole numbers: a day's excess in cents,
    times the number of days.  One sort by company and day serves every step.
    """
    sales = (
        payment.where(F.col("company_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("company_id", F.to_date("timestamp").alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("sales"))
    )
    in_order = Window.partitionBy("company_id").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    always = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = sales.select(
        "company_id", "day", "sales", F.sum("sales").over(so_far).cast(TOTAL).alias("sold"),
        F.sum("sales").over(always).cast(TOTAL).alias("total"), F.min("day").over(always).alias("opened"),
        (F.datediff(F.max("day").over(always), F.min("day").over(always)) + 1).alias("days"),
        F.lag("day").over(in_order).alias("day_before"), F.lead("day").over(in_order).alias("next_day"),
    )

    def whole(amount: Column) -> Column:
        return (amount * 100).cast("decimal(38,0)")

    def morning(day: Column, sold: Column) -> Column:
        """The excess of all days before this one, the day, and what was sold before it."""
        above = whole(sold) * F.col("days") - whole(F.col("total")) * F.datediff(day, "opened")
        return F.struct(above.cast("decimal(38,0)").alias("above"), day.alias("day"), sold.cast(TOTAL).alias("sold"))

    def run(start: Column, end: Column) -> Column:
        return F.struct(
            (start["above"] - end["above"]).alias("less"), start["day"].alias("first_day"),
            F.date_sub(end["day"], 1).alias("last_day"), (end["sold"] - start["sold"]).cast(TOTAL).alias("run_sales"), "days",
        )

    sold_before = F.col("sold") - F.col("sales")
    opening, closing = morning(F.col("day"), sold_before), morning(F.date_add("day", 1), F.col("sold"))
    after_last = F.when(F.col("day_before").isNotNull(), morning(F.date_add("day_before", 1), sold_before))
    # The best run that ends here starts where the excess before it is least, the earliest of these.
    start = F.min(F.least(opening, after_last)).over(so_far)
    ends = days.select("company_id", "day", "days", start.alias("start"), closing.alias("closing"), F.when(
        F.datediff("next_day", "day") > 1, morning(F.col("next_day"), F.col("sold"))
    ).alias("idle_until"))
    idle = F.when(F.col("idle_until").isNotNull(), run(F.least("start", "closing"), F.col("idle_until")))
    best = ends.groupBy("company_id").agg(F.min(F.least(run(F.col("start"), F.col("closing")), idle)).alias("run"))
    excess = (-F.col("run.less")).cast("double") / (100 * F.col("run.days"))
    return best.select("company_id", "run.first_day", "run.last_day", "run.run_sales", excess.alias("excess"))


def rival_closeness(
    payment: DataFrame, company: DataFrame, name: str = DEFAULT_COMPANY_NAME, back: float = 0.15
) -> DataFrame:
    """Companies of a named company's country, by how closely shared customers tie them to it.

    Closeness is the share of its steps that a random walk over companies and their
    customers, which keeps returning to the named company, spends at a company.
    It counts customers of customers as well, and is 0 without any connection.
    """
    named = company.where(F.col("company_name") == name).limit(2).collect()
    if len(named) > 1:
        raise ValueError(f"more than one company is named {name!r}")
    if not named:
        return company.limit(0).select("id", "company_name", F.lit(0.0).alias("closeness")).toDF(
            "company_id", "company_name", "closeness"
        )
    shares = walk_shares(payment, "company_id", "user_id", named[0].id, back)
    rivals = company.where((F.col("country") == named[0].country) & (F.col("id") != named[0].id))
    return rivals.join(shares.withColumnRenamed("company_id", "id"), "id", "left").select(
        F.col("id").alias("company_id"), "company_name", F.coalesce("share", F.lit(0.0)).alias("closeness")
    ).orderBy(F.desc("closeness"), "company_id")


def run_rival_closeness(spark: SparkSession, root: str) -> DataFrame:
    return rival_closeness(*read_tables(spark, root, "payment", "company"))


def run_user_retention(spark: SparkSession, root: str) -> DataFrame:
    return user_retention(read_table(spark, root, "payment"))


def run_company_best_run(spark: SparkSession, root: str) -> DataFrame:
    return company_best_run(read_table(spark, root, "payment"))


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

USER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timestamp) AS DATE) AS month
  FROM payment WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), f AS (SELECT user_id, min(month) AS first_month FROM m GROUP BY user_id)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INT) AS months_later,
       (SELECT count(*) FROM f g WHERE g.first_month = f.first_month) AS new_users, count(*) AS active_users
FROM m JOIN f USING (user_id) GROUP BY first_month, months_later
"""
