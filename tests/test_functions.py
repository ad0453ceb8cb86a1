"""Column expressions on small hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paytables.functions import cvv_to_int, fold_text, parse_mdy, rounded_mean, user_id_to_int


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_parse_mdy_accepts_only_exact_month_day_year(spark):
    cases = {
        "09/24/16": dt.date(2016, 9, 24),
        "9/4/16": dt.date(2016, 9, 4),
        "1/2/22": dt.date(2022, 1, 2),
        "12/31/69": dt.date(2069, 12, 31),
        "01/01/70": dt.date(1970, 1, 1),
        "02/29/00": dt.date(2000, 2, 29),
        "02/29/99": None,  # 1999 is no leap year
        "02/30/16": None,
        "13/01/16": None,
        "09/24/2016": None,
        "2016-09-24": None,
        " 09/24/16": None,
        "09/24/16 ": None,
        "09/24/16\n": None,
        "": None,
        None: None,
    }
    rows = _one_column(spark, list(cases)).select("v", parse_mdy(F.col("v")).alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_user_id_to_int_takes_plain_digits_in_int_range(spark):
    cases = {
        "42": 42,
        "007": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "-5": None,
        "+5": None,
        " 5": None,
        "u123": None,
        "1.0": None,
        None: None,
    }
    rows = _one_column(spark, list(cases)).select("v", user_id_to_int(F.col("v")).alias("i")).collect()
    assert {r.v: r.i for r in rows} == cases


def test_cvv_to_int_drops_leading_zeros_and_rejects_others(spark):
    cases = {"083": 83, "000": 0, "123456789": 123456789, "1234567890": None,
             "abc": None, "1.5": None, " 083": None, "": None}
    rows = _one_column(spark, list(cases)).select("v", cvv_to_int(F.col("v")).alias("i")).collect()
    assert {r.v: r.i for r in rows} == cases


def test_rounded_mean_rounds_halves_away_from_zero_exactly(spark):
    # 0.0005 exactly between 0.000 and 0.001; 1/3 repeats forever.
    rows = [
        (Decimal("0.01"), 20, 0.001),
        (Decimal("1.00"), 3, 0.333),
        (Decimal("2.00"), 3, 0.667),
        (Decimal("-0.01"), 20, -0.001),
        (Decimal("10.00"), 0, None),
        (None, 0, None),
    ]
    df = spark.createDataFrame(rows, "total decimal(20,2), n bigint, want double")
    got = df.select(rounded_mean("total", "n").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_fold_text_ignores_case_and_accents_in_both_unicode_forms(spark):
    composed = "München"
    decomposed = "München"
    rows = _one_column(spark, [composed, decomposed, "MUNCHEN", " munchen", "Straße", None])
    got = [r.f for r in rows.select(fold_text(F.col("v")).alias("f")).collect()]
    assert got == ["munchen", "munchen", "munchen", " munchen", "strasse", None]
