"""The marketing view kept current from changes alone.

Stored are the payments' effects on the view: signed rows of payment id,
company, approved payments and their amounts.  A corrected or deleted payment
adds rows that take its old effect back.  The rows are filed by a hash of the
payment id, so a change reads only the files where the old effects of its ids
can be; the rest of the payments is not read again.  Effects per company are
added up into company totals, which are all that the view reads.

A change is stored as a step of its own and counts once its totals are written.
A step that was cut short is written anew, so nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.contracts import TOTAL
from paytables.functions import rounded_mean
from paytables.operators import changes
from paytables.session import store_root
from paytables.sources import read_tables

CURRENT_VIEW = "marketing_view_current"
SUMS = ("approved", "amounts", "total")
EFFECT = "id string, company_id string, approved bigint, amounts bigint, total decimal(20,2)"


@dataclass(frozen=True)
class MarketingUpkeep:
    """The view's stored state in a folder; a new object on the same folder continues."""

    spark: SparkSession
    folder: str
    buckets: int = 64

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _stored(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")

    def _totals(self) -> DataFrame:
        return self._stored("totals", "company_id string, approved bigint, amounts bigint, total decimal(20,2), step int")

    def _write_step(self, step: int, effects: DataFrame) -> None:
        """Store the effects of a step, then what they add to each company's totals."""
        path = f"{self.folder}/effects/step={step}"
        filed = effects.withColumn("total", F.col("total").cast(TOTAL)).withColumn("bucket", self._bucket(F.col("id")))
        filed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        added = self.spark.read.schema(EFFECT).parquet(path).groupBy("company_id").agg(
            *[F.sum(c).cast(TOTAL if c == "total" else "bigint").alias(c) for c in SUMS]
        )
        added.write.mode("overwrite").parquet(f"{self.folder}/totals/step={step}")

    def start(self, payment: DataFrame) -> None:
        """Begin with all payments as they are, repeats counted."""
        self._write_step(0, _effects(payment))

    def apply(self, upserts: DataFrame, deleted: DataFrame) -> None:
        """Replace or add the payments of upserts, then delete the ids in deleted.

        upserts has one row per id; deleted has a column id.
        """
        step = self._totals().agg(F.max("step")).first()[0] + 1
        deleted = deleted.where(F.col("id").isNotNull()).distinct()
        ids = upserts.select("id").union(deleted).distinct()
        hit = [r[0] for r in ids.select(self._bucket(F.col("id"))).distinct().collect()]  # at most self.buckets
        stored = self._stored("effects", f"{EFFECT}, step int, bucket int")
        old = (
            stored.where(F.col("bucket").isin(hit) & (F.col("step") < step)).join(ids, "id", "left_semi")
            .groupBy("id", "company_id").agg(*[F.sum(c).alias(c) for c in SUMS]).where("approved > 0")
        )
        taken_back = old.select("id", "company_id", *[(-F.col(c)).alias(c) for c in SUMS])
        new = _effects(upserts.join(deleted, "id", "left_anti"))
        self._write_step(step, taken_back.unionByName(new))

    def view(self, company: DataFrame) -> DataFrame:
        """Mean approved amount per company; registered as marketing_view_current."""
        totals = self._totals().groupBy("company_id").agg(*[F.sum(c).alias(c) for c in SUMS])
        rows = totals.where("approved > 0").join(company.withColumnRenamed("id", "company_id"), "company_id").select(
            F.col("company_id").alias("Company_ID"),
            F.col("company_name").alias("Company_Name"),
            F.col("phone").alias("Phone_Number"),
            F.col("country").alias("Country"),
            rounded_mean("total", "amounts").alias("Average"),
        )
        rows.createOrReplaceTempView(CURRENT_VIEW)
        return rows


def _effects(payment: DataFrame) -> DataFrame:
    """What each approved payment adds to its company's row of the view."""
    return payment.where((F.col("declined") == 0) & F.col("company_id").isNotNull()).select(
        "id", "company_id",
        F.lit(1).cast("bigint").alias("approved"),
        F.col("amount").isNotNull().cast("bigint").alias("amounts"),
        F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("total"),
    )


def run_marketing_view_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """The view after the waiting payment batch and the waiting deletions."""
    payment, company, batch, cancel = read_tables(spark, root, "payment", "company", "payment_batch", "payment_cancel")
    folder = f"{store_root(spark)}/marketing-{uuid.uuid4().hex[:12]}"
    MarketingUpkeep(spark, folder).start(payment)
    # Each change goes through an object of its own, as on different days.
    MarketingUpkeep(spark, folder).apply(changes.split_conflicts(batch, "id")[0], batch.select("id").limit(0))
    upkeep = MarketingUpkeep(spark, folder)
    upkeep.apply(batch.limit(0), cancel.select(F.col("transaction_id").alias("id")))
    return upkeep.view(company)


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

MARKETING_VIEW_UPKEEP_SQL = """
WITH batch AS (
  SELECT * FROM (SELECT DISTINCT * FROM payment_batch) QUALIFY count(*) OVER (PARTITION BY id) = 1
), remaining AS (
  SELECT * FROM (SELECT * FROM batch UNION ALL SELECT * FROM payment WHERE id NOT IN (SELECT id FROM batch))
  WHERE id NOT IN (SELECT transaction_id FROM payment_cancel WHERE transaction_id IS NOT NULL)
), g AS (
  SELECT company_id, sum(CAST(amount * 100 AS BIGINT)) AS cents, count(amount) AS n
  FROM remaining WHERE declined = 0 GROUP BY company_id
)
SELECT c.id AS Company_ID, c.company_name AS Company_Name, c.phone AS Phone_Number, c.country AS Country,
  CASE WHEN n > 0 THEN CAST(sign(cents) * ((20 * abs(cents) + n) // (2 * n)) AS DOUBLE) / 1000 END AS Average
FROM g JOIN company c ON c.id = g.company_id
"""
