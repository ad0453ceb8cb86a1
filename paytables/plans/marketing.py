"""Jobs behind marketing campaigns: rivals, segments and expected volume per company."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytables.contracts import TOTAL
from paytables.functions import WHITE_SPACE, fold_text, fold_text_py
from paytables.session import checkpoint_dir
from paytables.sources import read_tables

DEFAULT_TARGET = "quorvane institute"
MEASURES = ("tx_count", "mean_amount", "declined_share")


def _folded(name: str) -> F.Column:
    return fold_text(F.trim(F.col(name), F.lit(WHITE_SPACE)))


def campaign_rivals(payment: DataFrame, company: DataFrame, name: str = DEFAULT_TARGET) -> DataFrame:
    """The other companies of a named company's country, with sales and shared customers.

    Names and countries match without regard to case, accents and outer white
    space.  Raises ValueError when several companies have the name; with none
    the result is empty.
    """
    wanted = fold_text_py(name.strip(WHITE_SPACE))
    found = company.select("id", "country", _folded("company_name").alias("folded")).where(
        F.col("folded") == F.lit(wanted)
    ).take(2)
    if len(found) > 1:
        raise ValueError(f"several companies are named {name!r}")
    target, country = (found[0].id, found[0].country) if found else (None, None)
    home = None if country is None else fold_text_py(country.strip(WHITE_SPACE))
    spellings = (
        company.select("country").distinct()
        .select("country", _folded("country").alias("folded")).where(F.col("folded") == F.lit(home))
    )
    rivals = (
        company.join(spellings, "country", "left_semi").where(F.col("id") != F.lit(target))
        .select(F.col("id").alias("company_id"), "company_name", "phone", "country")
    )
    rival_sales = payment.join(rivals, "company_id", "left_semi")
    sales = rival_sales.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )
    customers = payment.where(F.col("company_id") == F.lit(target)).select("user_id").distinct()
    shared = (
        rival_sales.select("company_id", "user_id").distinct().join(customers, "user_id", "left_semi")
        .groupBy("company_id").agg(F.count(F.lit(1)).alias("shared_users"))
    )
    return rivals.join(sales, "company_id", "left").join(shared, "company_id", "left").select(
        "company_id", "company_name", "phone", "country",
        F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
        "total_amount",
        F.coalesce("shared_users", F.lit(0)).alias("shared_users"),
    )


def share_below(rows: DataFrame, measure: str) -> DataFrame:
    """Per value of measure: the share of rows with a smaller one, as <measure>_share.

    Values are ranked within ranges, each in a task of its own, so no task
    sorts them all; only the ranges' sizes meet in one window.
    """
    # The range numbers must not be computed twice.
    values = (
        rows.groupBy(measure).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(measure)
        .withColumn("part", F.spark_partition_id()).checkpoint()
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("part").agg(F.sum("n").alias("size"))  # one row per range
    starts = sizes.select(
        "part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("start")
    )
    within = F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy(measure)), F.lit(0))
    total = F.lit(max(rows.count(), 1))
    return values.join(starts, "part").select(
        measure, ((F.col("start") + within) / total).alias(f"{measure}_share")
    )


def company_segments(payment: DataFrame, company: DataFrame, k: int = 5) -> DataFrame:
    """Companies in k segments of similar volume, mean approved sale and declined share.

    Each measure is replaced by the share of companies below it, so that a few
    very large companies do not decide the segments; k-means groups the shares.
    Companies without one of the measures are left out.
    """
    checkpoint_dir(payment.sparkSession)
    approved = F.when(F.col("declined") == 0, F.col("amount"))
    measured = (
        payment.groupBy("company_id").agg(
            F.count(F.lit(1)).alias("tx_count"),
            (F.sum(approved).cast("double") / F.nullif(F.count(approved), F.lit(0))).alias("mean_amount"),
            (F.count_if(F.col("declined") == 1) / F.nullif(F.count("declined"), F.lit(0))).alias(
                "declined_share"
            ),
        )
        .join(company.select(F.col("id").alias("company_id")).distinct(), "company_id", "left_semi")
        .dropna(subset=list(MEASURES))
        .checkpoint()
    )
    ranked = measured
    for measure in MEASURES:
        ranked = ranked.join(share_below(measured, measure), measure)
    shares = [f"{measure}_share" for measure in MEASURES]
    # In a fixed order, so that the same input gives the same segments.
    points = VectorAssembler(inputCols=shares, outputCol="features").transform(
        ranked.repartition("company_id").sortWithinPartitions("company_id").checkpoint()
    )
    different = points.select(*shares).distinct().limit(k).count()
    if different == 0:
        return measured.withColumn("segment", F.lit(1))
    for seed in range(1, 21):  # a start may leave a segment empty when there are few companies
        model = KMeans(k=max(different, 2), seed=seed, maxIter=200, tol=1e-6).fit(points)
        sizes = model.summary.clusterSizes
        if len([size for size in sizes if size]) >= different:
            break
    return model.transform(points).select(
        "company_id", *MEASURES, (F.col("prediction") + 1).alias("segment")
    )


def _common_course(totals: dict[int, int], start: int) -> tuple[float, list[float]]:
    """All companies' growth over a year, and the season of the next three months.

    totals has the payments by months of age; those from age start on are known.
    Both are 1 unless the counts clearly show something else.
    """
    years = np.array([[totals.get(start + 12 * year + i, 0) for i in range(12)] for year in range(3)], dtype=float)
    late, early, first = years.sum(axis=1)
    growth = 1.0
    if late and early:  # only what is more than chance
        change, chance = late / early - 1, 2 * (1 / late + 1 / early) ** 0.5
        growth += float(np.sign(change)) * max(abs(change) - chance, 0)
    if not years.all():
        return growth, [1.0] * 3
    # By months of age within each year, without the growth during the year.
    level = years * (late / first) ** (np.arange(12) / 24)
    season, noise = (level / level.mean(axis=1, keepdims=True)).mean(axis=0), 1 / years.sum(axis=0)
    real = max(season.var() - 2 * noise.mean(), 0)  # clearly more than chance
    season = 1 + real / (real + noise) * (season - 1)
    return growth, [float(season[12 - ahead]) for ahead in (1, 2, 3)]


def company_volume_forecast(payment: DataFrame) -> DataFrame:
    """Payments expected per company in the latest three months and the next three.

    A company's level is its mean monthly count over the twelve months before.  It
    is carried on by the company's own growth over the year before that, as far as
    companies differ in growth by more than chance, and otherwise by that of all
    companies, and by the season that all share.  The latest three months come with their
    actual counts, as a test of a forecast made before them.  One aggregation per
    company; a payment without a time or company is left out.
    """
    checkpoint_dir(payment.sparkSession)
    dated = payment.where(F.col("timestamp").isNotNull() & F.col("company_id").isNotNull())
    months = dated.groupBy((F.year("timestamp") * 12 + F.month("timestamp") - 1).alias("month")).count()
    totals = {r.month: r["count"] for r in months.collect()}  # calendar months
    last = max(totals, default=0)
    ages = {last - month: n for month, n in totals.items()}
    age = F.lit(last) - (F.year("timestamp") * 12 + F.month("timestamp") - 1)
    years = {"test_late": 3, "test_early": 15, "next_late": 0, "next_early": 12}
    counts = dated.groupBy("company_id").agg(
        *[F.count_if(age == i).alias(f"ago_{i}") for i in range(3)],
        *[F.count_if(age.between(low, low + 11)).alias(name) for name, low in years.items()],
    ).checkpoint()

    def expected(name: str, start: int) -> list[F.Column]:
        growth, season = _common_course(ages, start)
        late, early = F.col(f"{name}_late"), F.col(f"{name}_early")
        # How far companies' growth differs beyond the noise of their counts, if it clearly does.
        noise = late + growth**2 * early
        beyond = F.sum((late - growth * early) ** 2 - noise) - 2 * F.sqrt(2 * F.sum(noise**2))
        spread = max(counts.agg(beyond / F.nullif(F.sum(early**2), F.lit(0))).first()[0] or 0.0, 0.0)
        trust = spread * early**2 / F.nullif(spread * early**2 + noise, F.lit(0.0))
        own = F.lit(growth) + F.coalesce(trust * (late / F.nullif(early, F.lit(0)) - growth), F.lit(0.0))
        own = F.greatest(F.lit(0.25), F.least(F.lit(4.0), own))
        # From the middle of the twelve months to the middle of the month forecast.
        return [late / 12 * F.pow(own, F.lit((5.5 + i) / 12)) * season[i - 1] for i in (1, 2, 3)]

    def month(ahead: int) -> F.Column:
        at = last + ahead
        return F.make_date(F.lit(at // 12), F.lit(at % 12 + 1), F.lit(1)).alias("month")

    test = [
        F.struct(month(-i), forecast.alias("expected_tx"), F.col(f"ago_{i}").alias("actual_tx"))
        for i, forecast in zip((2, 1, 0), expected("test", 3))
    ]
    future = [
        F.struct(month(i), forecast.alias("expected_tx"), F.lit(None).cast("bigint").alias("actual_tx"))
        for i, forecast in zip((1, 2, 3), expected("next", 0))
    ]
    return counts.select("company_id", F.inline(F.array(*test, *future)))


def run_campaign_rivals(spark: SparkSession, root: str) -> DataFrame:
    return campaign_rivals(*read_tables(spark, root, "payment", "company"))


def run_company_segments(spark: SparkSession, root: str) -> DataFrame:
    return company_segments(*read_tables(spark, root, "payment", "company"))


def run_company_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return company_volume_forecast(*read_tables(spark, root, "payment"))
