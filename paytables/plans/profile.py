"""Profiles of the payments tables: tables, columns and links, measured.

The facts a database catalog would report (columns, types, keys, links)
come from the table contracts and the schemas as read; the measured ones
(row, NULL and orphan counts) come from one aggregation per table.  Only
metadata is built on the driver; every count is a Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytables.contracts import CONTRACTS
from paytables.functions import digits_value
from paytables.operators.integrity import foreign_key_orphan_rows
from paytables.sources import read_tables

# The payments tables, in the order profiles list them.
PROFILED_TABLES = ("company", "credit_card", "card_user", "payment")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_count and exact row_count per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            "row_count",
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _required(table: str, column: str) -> bool:
    contract = CONTRACTS.get(table)
    return contract is not None and column in contract.required


def _is_key(table: str, column: str) -> bool:
    contract = CONTRACTS.get(table)
    return contract is not None and contract.key == column


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: position, type as read, required and key flags,
    and the measured NULL count, from one aggregate per table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
        rows = ", ".join(
            f"{_sql_text(f.name)}, {i + 1}, {_sql_text(f.dataType.simpleString())}, "
            f"{str(_required(name, f.name)).lower()}, {str(_is_key(name, f.name)).lower()}, n{i}"
            for i, f in enumerate(fields)
        )
        parts.append(
            agg.selectExpr(
                f"{_sql_text(name)} AS table_name",
                f"stack({len(fields)}, {rows}) AS (column_name, ordinal_position, data_type, "
                "is_required, is_key, null_count)",
            ).select(
                "table_name",
                "column_name",
                F.col("ordinal_position").cast("int"),
                "data_type",
                F.col("is_required").cast("boolean"),
                F.col("is_key").cast("boolean"),
                F.col("null_count").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def profile_relationships(
    payment: DataFrame, credit_card: DataFrame, card_user: DataFrame, company: DataFrame
) -> DataFrame:
    """One row per link from payments to a parent, with its orphan row count.

    A user matches when its id text is ASCII digits whose value equals the
    payment's user_id.
    """
    links = [
        ("credit_card_id", "credit_card", "id", credit_card, F.col("id")),
        ("user_id", "card_user", "id", card_user, digits_value(F.col("id"))),
        ("company_id", "company", "id", company, F.col("id")),
    ]
    parts = [
        foreign_key_orphan_rows(payment, column, parent, key).select(
            F.lit("payment").alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent_name).alias("referenced_table"),
            F.lit(parent_column).alias("referenced_column"),
            "orphan_rows",
        )
        for column, parent_name, parent_column, parent, key in links
    ]
    return reduce(DataFrame.unionByName, parts)


def _profiled(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return dict(zip(PROFILED_TABLES, read_tables(spark, root, *PROFILED_TABLES)))


def run_profile_tables(spark: SparkSession, root: str) -> DataFrame:
    return profile_tables(_profiled(spark, root))


def run_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(_profiled(spark, root))


def run_profile_relationships(spark: SparkSession, root: str) -> DataFrame:
    return profile_relationships(
        *read_tables(spark, root, "payment", "credit_card", "card_user", "company")
    )


# ---- SQL stating each result (DuckDB, tables registered as views by name) -------------

PROFILE_TABLES_SQL = """
SELECT 'company' AS table_name, 5 AS column_count, count(*) AS row_count FROM company
UNION ALL SELECT 'credit_card', 6, count(*) FROM credit_card
UNION ALL SELECT 'card_user', 4, count(*) FROM card_user
UNION ALL SELECT 'payment', 9, count(*) FROM payment
"""

PROFILE_RELATIONSHIPS_SQL = """
SELECT 'payment' AS table_name, 'credit_card_id' AS column_name,
       'credit_card' AS referenced_table, 'id' AS referenced_column, count(*) AS orphan_rows
FROM payment p WHERE p.credit_card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM credit_card c WHERE c.id = p.credit_card_id)
UNION ALL
SELECT 'payment', 'user_id', 'card_user', 'id', count(*)
FROM payment p WHERE p.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_user u WHERE regexp_full_match(u.id, '[0-9]+')
                  AND TRY_CAST(u.id AS HUGEINT) = p.user_id)
UNION ALL
SELECT 'payment', 'company_id', 'company', 'id', count(*)
FROM payment p WHERE p.company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company c WHERE c.id = p.company_id)
"""
