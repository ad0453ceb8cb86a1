"""People entered under two ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytables.functions import WHITE_SPACE
from paytables.operators.similar import similar_texts
from paytables.sources import read_table


@F.pandas_udf(T.StringType())
def person_text(name: pd.Series, surname: pd.Series, email: pd.Series) -> pd.Series:
    """One comparable text of a person; NULL where a part is missing.

    White space around the parts, case and the way accents are encoded drop out.
    """
    parts = [column.str.strip(WHITE_SPACE) for column in (name, surname, email)]
    joined = parts[0] + " " + parts[1] + " " + parts[2]
    return joined.map(lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore")


def double_entered_users(users: DataFrame, slips: int = 3) -> DataFrame:
    """Pairs of ids whose name, surname and e-mail are at most ``slips`` edits apart.

    Users without one of the three are left out.
    """
    people = users.select("id", person_text("name", "surname", "email").alias("text")).where("text IS NOT NULL").distinct()
    ids_a, ids_b = people.toDF("id_a", "a"), people.toDF("id_b", "b")
    near = similar_texts(people, slips).join(ids_a, "a").join(ids_b, "b").select("id_a", "id_b", "edits")
    equal = ids_a.join(ids_b, F.col("a") == F.col("b")).where("id_a < id_b").select("id_a", "id_b", F.lit(0).alias("edits"))
    return equal.unionByName(
        near.where("id_a != id_b").select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "edits")
    )


def run_double_entered_users(spark: SparkSession, root: str) -> DataFrame:
    return double_entered_users(read_table(spark, root, "user_batch"))
