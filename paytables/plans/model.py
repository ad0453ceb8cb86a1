"""A model that scores the chance that a new payment is declined.

Features are built with joins, groupings and one bounded window, all known
when a payment arrives:

- the amount (log scale) and the hour of day;
- whether the card had expired on the payment's day;
- how many payments and declines the company had earlier the same day, their
  share, and whether its previous payment was declined (declines come in bursts), from
  a window over one company-day at a time,
  so even the hottest company spreads over its days;
- the company's and its country's decline rate over the training period
  only, so the held-out period never leaks into the features; a training
  payment's own label is taken out of its rates.

Exact repeats of a payment count once.

Training uses payments before a cutoff date and scoring those from it on.
The model is Spark ML's logistic regression, trained on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytables.functions import parse_mdy
from paytables.session import checkpoint_dir
from paytables.sources import read_tables

DEFAULT_CUTOFF = dt.date(2023, 1, 1)
FEATURES = (
    "log_amount",
    "hour",
    "card_expired",
    "prior_tx_today",
    "prior_declines_today",
    "prior_declined_share",
    "previous_declined",
    "company_rate",
    "country_rate",
)


RATE_WEIGHT = 20.0  # a rate counts as much as this many payments at the overall rate


def _tallies(train: DataFrame, key: str, name: str) -> DataFrame:
    """Declines and payments per key, stored so that Spark can split a join with a hot key."""
    return train.groupBy(key).agg(
        F.sum("label").alias(f"{name}_declines"), F.count(F.lit(1)).alias(f"{name}_payments")
    ).checkpoint()


def payment_features(
    payment: DataFrame, company: DataFrame, credit_card: DataFrame
) -> DataFrame:
    """Labelled payments with the per-row features (rates added later)."""
    rows = payment.where(F.col("timestamp").isNotNull()).distinct().select(
        "id", "company_id", "credit_card_id", "timestamp", "amount", "declined"
    )
    expiry = credit_card.select(
        F.col("id").alias("credit_card_id"), parse_mdy(F.col("expiring_date")).alias("expiry")
    )
    country = company.select(F.col("id").alias("company_id"), "country")
    ordered = Window.partitionBy("company_id", F.to_date("timestamp")).orderBy("timestamp", "id")
    day = ordered.rowsBetween(Window.unboundedPreceding, -1)
    is_decline = F.coalesce((F.col("declined") == 1).cast("double"), F.lit(0.0))
    prior_tx = F.coalesce(F.count(F.lit(1)).over(day), F.lit(0)).cast("double")
    prior_declines = F.coalesce(F.sum(is_decline).over(day), F.lit(0.0))
    return (
        rows.join(expiry, "credit_card_id", "left")
        .join(country, "company_id", "left")
        .select(
            "id",
            "company_id",
            "timestamp",
            "declined",
            F.coalesce(F.col("country"), F.lit("")).alias("country"),
            F.log1p(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.hour("timestamp").cast("double").alias("hour"),
            F.coalesce((F.to_date("timestamp") > F.col("expiry")).cast("double"), F.lit(0.0)).alias(
                "card_expired"
            ),
            prior_tx.alias("prior_tx_today"),
            prior_declines.alias("prior_declines_today"),
            (prior_declines / (prior_tx + 1)).alias("prior_declined_share"),
            F.coalesce(F.lag(is_decline).over(ordered), F.lit(0.0)).alias("previous_declined"),
        )
    )


def _with_rates(rows: DataFrame, tallies: dict[str, DataFrame], prior: float, own: bool) -> DataFrame:
    """Decline rates per key, shrunk towards the overall rate for small keys.

    own says that the rows are among those counted; each then leaves itself out.
    """
    for key, counted in tallies.items():
        name = key.removesuffix("_id")
        declines, payments = (
            F.coalesce(f"{name}_{part}", F.lit(0)) - (label if own else F.lit(0))
            for part, label in (("declines", F.col("label")), ("payments", F.lit(1)))
        )
        rate = (declines + F.lit(prior * RATE_WEIGHT)) / (payments + F.lit(RATE_WEIGHT))
        rows = rows.join(counted, key, "left").withColumn(f"{name}_rate", rate)
    return rows


def train_decline_model(
    payment: DataFrame,
    company: DataFrame,
    credit_card: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled payments before cutoff; score those from cutoff on.

    Returns the fitted pipeline and the scored held-out payments with id,
    company_id, timestamp, declined and decline_probability.
    """
    # The features (a window sort and two joins) are read by the scaler, the
    # optimiser and the scoring; checkpointing them to the shared folder
    # computes them once and cuts the lineage.
    checkpoint_dir(payment.sparkSession)
    features = (
        payment_features(payment, company, credit_card)
        .where(F.col("declined").isin(0, 1))
        .withColumn("label", F.col("declined").cast("double"))
        .checkpoint()
    )
    before = F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    train_rows = features.where(before)
    test_rows = features.where(~before)
    prior = train_rows.agg(F.avg("label")).scalar()
    known = train_rows.where(F.col("company_id").isNotNull())
    tallies = {
        "company_id": _tallies(known, "company_id", "company"),
        "country": _tallies(train_rows, "country", "country"),
    }
    train = _with_rates(known, tallies, prior, own=True)
    test = _with_rates(test_rows, tallies, prior, own=False)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    scored = test.select(
        "id", "company_id", "timestamp", "declined", score_column(model).alias("decline_probability")
    )
    return model, scored


def score_column(model: PipelineModel) -> Column:
    """The fitted model's decline probability as a built-in expression.

    The scaling and the logistic function are written out from the fitted
    coefficients, so scoring runs inside whole-stage code generation with no
    vector conversion or model object shipped to the executors.
    """
    scaler, regression = model.stages[1], model.stages[2]
    linear = F.lit(float(regression.intercept))
    for name, std, weight in zip(FEATURES, scaler.std.toArray(), regression.coefficients.toArray()):
        if std > 0:
            linear = linear + F.col(name) * F.lit(float(weight / std))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the held-out scores."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="decline_probability", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn("label", F.col("declined").cast("double")))


def decline_risk_model(payment: DataFrame, company: DataFrame, credit_card: DataFrame) -> DataFrame:
    return train_decline_model(payment, company, credit_card)[1]


def run_decline_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return decline_risk_model(*read_tables(spark, root, "payment", "company", "credit_card"))
