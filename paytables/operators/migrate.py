"""Schema migration as table rewrites.

Parquet has no ALTER for dropping, renaming or retyping a column, so each
change is a projection and the table is written again once.  Spark's
``drop`` and ``withColumnRenamed`` silently ignore unknown columns, while a
migration must fail on them, so every step checks the column first.
Retyping and narrowing are checked before anything is written: a value that
would be lost or would not fit is a violation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumn(KeyError):
    def __init__(self, table: str, column: str):
        super().__init__(f"table {table} has no column {column}")
        self.table = table
        self.column = column


def require_column(df: DataFrame, column: str, table: str = "table") -> None:
    if column not in df.columns:
        raise MissingColumn(table, column)


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append a nullable column with no default: all NULL."""
    if name in df.columns:
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def drop_column(df: DataFrame, name: str, table: str = "table") -> DataFrame:
    require_column(df, name, table)
    return df.drop(name)


def rename_column(df: DataFrame, old: str, new: str, table: str = "table") -> DataFrame:
    """Rename a column in place, keeping the column order."""
    require_column(df, old, table)
    if new in df.columns:
        raise ValueError(f"column {new} already exists")
    return df.withColumnRenamed(old, new)


@dataclass(frozen=True)
class Step:
    """One column change of a migration.

    ``convert`` maps the old column to the new value (None keeps it);
    ``violation`` is true for stored values that block the change.
    A step with ``drop`` removes the column; ``rename_to`` renames it.
    """

    column: str
    convert: Callable[[Column], Column] | None = None
    violation: Callable[[Column], Column] | None = None
    rename_to: str | None = None
    drop: bool = False
    add_type: str | None = None


def retype(column: str, convert: Callable[[Column], Column], rename_to: str | None = None) -> Step:
    """Convert stored values; a non-NULL value that converts to NULL is a violation."""
    return Step(
        column,
        convert=convert,
        violation=lambda c: c.isNotNull() & convert(c).isNull(),
        rename_to=rename_to,
    )


def resize(column: str, width: int) -> Step:
    """Declare a new text width; longer values are violations."""
    return Step(column, violation=lambda c: F.char_length(c) > width)


def drop(column: str) -> Step:
    return Step(column, drop=True)


def rename(column: str, new: str) -> Step:
    return Step(column, rename_to=new)


def add(column: str, data_type: str) -> Step:
    return Step(column, add_type=data_type)


def _check_steps(df: DataFrame, steps: Sequence[Step], table: str) -> None:
    for s in steps:
        if s.add_type is None:
            require_column(df, s.column, table)
        elif s.column in df.columns:
            raise ValueError(f"column {s.column} already exists in {table}")


def migration_violations(
    df: DataFrame, key: str, steps: Sequence[Step], table: str = "table"
) -> DataFrame:
    """One row per row and blocked column: key, column_name, value (as text).

    A single pass over the table, with no shuffle.
    """
    _check_steps(df, steps, table)
    checks = [s for s in steps if s.violation is not None]
    if not checks:
        return df.select(F.col(key), F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("value")).limit(0)
    flags = F.array(
        *[
            F.when(s.violation(F.col(s.column)), F.struct(
                F.lit(s.column).alias("column_name"),
                F.col(s.column).cast("string").alias("value"),
            ))
            for s in checks
        ]
    )
    return (
        df.select(F.col(key), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("v"))
        .select(F.col(key), "v.column_name", "v.value")
    )


def migrate(df: DataFrame, steps: Sequence[Step], table: str = "table") -> DataFrame:
    """Apply all steps in one projection, keeping the column order."""
    _check_steps(df, steps, table)
    by_column = {s.column: s for s in steps if s.add_type is None}
    out: list[Column] = []
    for name in df.columns:
        s = by_column.get(name)
        if s is None:
            out.append(F.col(name))
            continue
        if s.drop:
            continue
        value = s.convert(F.col(name)) if s.convert else F.col(name)
        out.append(value.alias(s.rename_to or name))
    for s in steps:
        if s.add_type is not None:
            out.append(F.lit(None).cast(s.add_type).alias(s.column))
    return df.select(*out)
