"""A keyed result table fed by the update-mode output of a streaming query.

Each micro-batch of an update-mode aggregation holds the new running values
of the keys it touched.  The batch is written to its own folder named by
the batch id, replacing that folder if it exists, so a batch replayed after
a restart rewrites the same rows instead of adding them twice.  Writing a
batch costs the size of the batch, not of the table.  Readers take, per
key, the row of the highest batch id: the current value.

Every so many batches the current rows of all keys are written together.
Readers start from them and look only at the batches after.  They trust such a
fold once a later batch exists, as that begins after the fold was finished.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "log_batch"
FOLD_EVERY = 50


@dataclass(frozen=True)
class KeyedChangeLog:
    path: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]

    @classmethod
    def create(cls, path: str, keys: Sequence[str], columns: Sequence[str]) -> "KeyedChangeLog":
        return cls(path.rstrip("/"), tuple(keys), tuple(columns))

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store the batch's rows under its id."""
        target = f"{self.path}/{BATCH_COLUMN}={int(batch_id):012d}"
        updates.select(*self.columns).write.mode("overwrite").parquet(target)
        if (int(batch_id) + 1) % FOLD_EVERY == 0:
            folded = f"{self.path}/folded/up_to={int(batch_id)}"
            self.read(updates.sparkSession).write.mode("overwrite").parquet(folded)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key: the one from its latest batch."""
        log = spark.read.option("basePath", self.path).parquet(f"{self.path}/{BATCH_COLUMN}=*")
        log = log.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
        try:
            folds = spark.read.parquet(f"{self.path}/folded")
        except AnalysisException:  # there is none yet
            folds = None
        if folds is not None:
            newest = log.agg(F.max(BATCH_COLUMN)).first()[0]
            last = folds.where(F.col("up_to") < newest).agg(F.max("up_to")).first()[0]
            if last is not None:
                fold = folds.where(F.col("up_to") == last).withColumnRenamed("up_to", BATCH_COLUMN)
                log = log.where(F.col(BATCH_COLUMN) > last).unionByName(fold)
        values = [c for c in self.columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
        return latest.select(*self.keys, *[F.col("v")[c].alias(c) for c in values]).select(
            *self.columns
        )
