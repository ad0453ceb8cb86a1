"""Column expressions: expiry parsing, key conversion, exact rounding, folding.

All but the text folding are built-in Spark expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce
from typing import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Expiry text: month and day of one or two ASCII digits and a two-digit year,
# joined by '/', with nothing around them (\z: a final newline does not
# match either).
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
# Two-digit years from this value up are read as 19YY, below it as 20YY.
CENTURY_PIVOT = 70


def parse_mdy(text: Column) -> Column:
    """Month/day/two-digit-year text to a date, NULL when it does not parse.

    Years 70-99 are 19YY and 00-69 are 20YY.  The date must exist, so
    February 30th gives NULL rather than rolling over.
    """
    ok = text.rlike(MDY_PATTERN)
    month = F.regexp_extract(text, MDY_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(text, MDY_PATTERN, 2).try_cast("int")
    yy = F.regexp_extract(text, MDY_PATTERN, 3).try_cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def user_id_to_int(text: Column) -> Column:
    """A user id text as a 32-bit int: ASCII digits only, no sign or spaces.

    Leading zeros are allowed; values beyond the int range give NULL.
    """
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(T.IntegerType()))


def digits_value(text: Column) -> Column:
    """The numeric value of an all-digit text as a bigint, NULL otherwise."""
    stripped = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    return F.when(text.rlike(r"^[0-9]+\z"), stripped.try_cast(T.LongType()))


def cvv_to_int(text: Column) -> Column:
    """One to nine ASCII digits and nothing else as an int; leading zeros drop."""
    return F.when(text.rlike(r"^[0-9]{1,9}\z"), text.cast(T.IntegerType()))


def rounded_mean(total: str, count: str, places: int = 3) -> Column:
    """Exact mean total/count rounded half away from zero, as a double.

    total is a decimal sum with two decimals (euros and cents) and count the
    number of summed values.  Spark's avg() rounds to six decimals before any
    further rounding, which can flip a half; this is computed with integral
    division on the decimal values instead, so it is exact at any row count.
    NULL when count is 0.
    """
    scale = 10**places
    expr = (
        f"CASE WHEN `{count}` = 0 OR `{count}` IS NULL THEN NULL ELSE "
        f"CAST(sign(`{total}`) * ((abs(`{total}`) * {2 * scale} + `{count}`) "
        f"div (2 * `{count}`)) AS DOUBLE) / {scale} END"
    )
    return F.expr(expr)


def calendar_days_filter(ts: Column, days: Iterable[dt.date]) -> Column:
    """Rows whose timestamp falls on one of the days.

    Written as half-open timestamp ranges, which reach the Parquet scan as
    pushed filters, alongside the date test that states the meaning.
    """
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    ranges = [
        (ts >= F.lit(d).cast("timestamp_ntz"))
        & (ts < F.lit(d + dt.timedelta(days=1)).cast("timestamp_ntz"))
        for d in days
    ]
    return reduce(lambda a, b: a | b, ranges) & F.to_date(ts).isin(*days)


# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def fold_text_py(text: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, full case folding."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.casefold()


@F.pandas_udf(T.StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """Vectorised fold_text_py; Spark has no built-in full case folding."""
    return texts.map(fold_text_py, na_action="ignore")


# Spark moves no such function past a distinct() or to the other side of a join.
fold_text = fold_text.asNondeterministic()
