"""Bucketed tables join without a shuffle; Bloom filters spare row groups.

Ids below are made up for the tests.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from paytables.contracts import CREDIT_CARD, PAYMENT_SCHEMA
from paytables.plans import layout


def payments(spark, n: int):
    number = F.col("n")
    columns = {
        "id": F.md5(number.cast("string")), "credit_card_id": F.when(number % 3 == 0, "busy").otherwise(F.concat(F.lit("c"), number % 50))
    }
    return spark.range(n).toDF("n").select(*[
        columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PAYMENT_SCHEMA.fields
    ])


def test_join_by_card_without_an_exchange(spark):
    database = f"layout_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    rows = payments(spark, 3000)
    cards = spark.createDataFrame([(c, f"iban {c}", "", "", "", "") for c in ["busy", *[f"c{i}" for i in range(40)]]], CREDIT_CARD.schema)
    layout.store_by_card(rows, cards, database, buckets=4)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the cards here are few enough to be sent around
    try:
        joined = layout.payments_with_cards(spark, database)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        found = Counter((r.id, r.iban) for r in joined.collect())
    finally:
        spark.conf.set(limit, before)
    plain = rows.join(cards.select(F.col("id").alias("credit_card_id"), F.col("iban").alias("its_iban")), "credit_card_id")
    assert found == Counter((r.id, r.its_iban) for r in plain.collect())


def test_lookup_skips_row_groups_without_the_id(spark, tmp_path):
    def rows_read(path: str, wanted: str) -> tuple[int, int]:
        found = layout.payment_lookup(spark, path, wanted)
        n = len(found.collect())
        plan = found._jdf.queryExecution().executedPlan()
        while plan.children().size():
            plan = plan.children().apply(0)
        return n, plan.metrics().apply("numOutputRows").value()

    rows = payments(spark, 20_000).coalesce(4)
    with_filter, without = str(tmp_path / "with"), str(tmp_path / "without")
    layout.store_for_lookup(rows, with_filter, payments_per_file=5_000)
    rows.write.parquet(without)
    absent, present = "7" * 32, rows.first().id
    assert rows_read(with_filter, absent) == (0, 0)
    assert rows_read(without, absent)[1] >= 5_000
    found, read = rows_read(with_filter, present)
    assert found == 1 and read <= 10_000
