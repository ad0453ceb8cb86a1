"""Set-based row changes: collapse repeats, quarantine, update, delete, upsert.

Each function takes the table's current state (and a batch of any size) and
returns its next state as a DataFrame; writing it is the caller's business.
Batches are reduced to one row per key before they meet the table, so the
large table is streamed past a small, usually broadcast, set of keys.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytables.session import checkpoint_dir

FEW_KEYS = 1_000_000  # about 150 MB on each machine


def sent_if_few(keys: DataFrame) -> DataFrame:
    """The same keys, to be sent whole to every task if there are few of them.

    A large table joined to them is then read in place instead of shuffled.  The
    keys are counted here, so they should be stored ones.
    """
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def key_agreement(df: DataFrame, key: str) -> DataFrame:
    """Per key: whether all its rows are equal in every column, and one of them.

    One aggregation shuffled by key.  The smallest and the largest whole row
    of a key (as structs, where NULL fields compare equal to each other) are
    equal exactly when every row of the key is the same, so exact repeats
    collapse and conflicting keys are found in the same pass.
    Columns: the key, ``agrees`` and ``row`` (the smallest row, a struct).
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    per_key = df.groupBy(key).agg(F.min(whole).alias("lo"), F.max(whole).alias("hi"))
    return per_key.select(
        F.col(key),
        F.col("lo").eqNullSafe(F.col("hi")).alias("agrees"),
        F.col("lo").alias("row"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows; only the keys are shuffled to find them."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(key)


def split_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(clean, conflicting keys): one row per key whose rows agree, and the keys
    whose rows differ (column ``key``'s name kept).

    Rows are compared only for the few keys that repeat; the rest pass through.
    Rows without a key pass through as well: they identify nothing to compare.
    The repeated keys are found once, here, and checkpointed, so using both
    results does not search the table again.
    """
    checkpoint_dir(df.sparkSession)
    repeated = sent_if_few(repeated_keys(df, key).checkpoint())
    agreement = key_agreement(df.join(repeated, key, "left_semi"), key).checkpoint()
    agreeing = agreement.where("agrees").select("row.*")
    clean = df.join(sent_if_few(agreement.select(key)), key, "left_anti").unionByName(agreeing)
    return clean, agreement.where(~F.col("agrees")).select(key)


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Every row of df whose key is in keys, repeats kept."""
    return df.join(sent_if_few(keys.select(key)), key, "left_semi")


def latest_by_key(
    changes: DataFrame, key: str, value: str, order: Sequence[str]
) -> DataFrame:
    """One change per key: the greatest (order..., value), compared left to right.

    With order = [time] this is "the latest request wins, ties to the
    greatest value".  Partially aggregated, so a key changed a million times
    still reduces to one row per map task before the shuffle.
    """
    ranked = F.struct(*[F.col(c) for c in order], F.col(value).alias("__value"))
    return changes.groupBy(key).agg(F.max(ranked)["__value"].alias(value))


def update_by_key(
    table: DataFrame,
    changes: DataFrame,
    table_key: str,
    change_key: str,
    assignments: Mapping[str, str],
) -> DataFrame:
    """Set table columns from changes where the keys match, others unchanged.

    changes must hold at most one row per key (see latest_by_key).
    assignments maps a table column to the changes column holding its new
    value.  Column order and types of the table are kept.
    """
    renamed = changes.select(
        F.col(change_key).alias("__k"),
        F.lit(True).alias("__matched"),
        *[F.col(src).alias(f"__new_{dst}") for dst, src in assignments.items()],
    )
    joined = table.join(renamed, table[table_key] == renamed["__k"], "left")
    out = []
    for field in table.schema.fields:
        c = field.name
        if c in assignments:
            out.append(
                F.when(F.col("__matched"), F.col(f"__new_{c}"))
                .otherwise(table[c])
                .cast(field.dataType)
                .alias(c)
            )
        else:
            out.append(table[c])
    return joined.select(*out)


def update_where(table: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """Recompute columns from their old values where the predicate is true.

    A NULL predicate leaves the row unchanged, as in SQL UPDATE.
    """
    cond = F.coalesce(where, F.lit(False))
    return table.withColumns(
        {c: F.when(cond, e).otherwise(F.col(c)) for c, e in assignments.items()}
    )


def delete_where(table: DataFrame, where: Column) -> DataFrame:
    """Remove rows where the predicate is true; NULL keeps the row."""
    return table.where(~F.coalesce(where, F.lit(False)))


def delete_by_keys(table: DataFrame, key: str, keys: DataFrame, keys_col: str) -> DataFrame:
    """Remove the rows whose key is among the non-NULL values of keys."""
    wanted = keys.select(F.col(keys_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(wanted, key, "left_anti")


def upsert(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of batch, plus rows of table whose key the batch does not hold.

    Both sides must have one row per key.  The batch wins whole rows.
    """
    kept = table.join(sent_if_few(batch.select(key)), key, "left_anti")
    return batch.select(*table.columns).unionByName(kept)


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that may name only some columns; the rest become NULL."""
    typed = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema.fields
        ]
    )
    return table.unionByName(typed)
