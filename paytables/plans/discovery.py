"""Finding the rules that the payment tables follow from their rows alone.

Links are found by grouping all values of all columns once.  Keys and determined
columns are found by refining partitions: a set of columns splits the rows into
groups, and it determines a column that is constant in every group.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytables.contracts import CORE_TABLES
from paytables.session import checkpoint_dir
from paytables.sources import read_table

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
RULE_SCHEMA = "table_name string, column_set string, determines string"
# One in so many groups of equal values is looked at before all of them are.
PARTS = 64
# Up to so many values shared by rows are sent to every executor.
MOST_SHARED = 1_000_000
# Sets of columns whose digests are shuffled together, and examples kept of each.
TOGETHER_BITS = 3
TOGETHER = 1 << TOGETHER_BITS
EXAMPLES = 2_000


def link_discovery(tables: dict[str, DataFrame], max_orphans: float = 0.05) -> DataFrame:
    """Column pairs where (nearly) every child value is among a unique parent's.

    All text and whole-number columns are compared, numbers as digits.  Each
    column is reduced to its distinct values with their row counts before the one
    grouping by value, so a frequent value is a single row per column.  A parent
    has no value twice; max_orphans is the share of child rows it may lack.
    """
    counted = []
    for name, table in tables.items():
        columns = [f.name for f in table.schema.fields if isinstance(f.dataType, (T.StringType, *WHOLE_NUMBERS))]
        cells = F.explode(F.array(*[
            F.struct(F.lit(f"{name}.{c}").alias("of"), F.col(c).cast("string").alias("value")) for c in columns
        ]))
        values = table.select(cells.alias("cell")).select("cell.*").where("value IS NOT NULL")
        counted.append(values.groupBy("of", "value").agg(F.count(F.lit(1)).alias("n")))
    checkpoint_dir(counted[0].sparkSession)
    counted = reduce(DataFrame.unionByName, counted).checkpoint()
    # From here on there is one row per column, or per pair of columns.
    columns = counted.groupBy("of").agg(F.sum("n").alias("child_rows"), F.max("n").alias("most"))
    parents = columns.where("most = 1").select(F.col("of").alias("parent"))
    unique = counted.join(parents.withColumnRenamed("parent", "of"), "of", "left_semi")
    holders = unique.groupBy("value").agg(F.collect_list("of").alias("holders"))  # a column at most once
    shared = (
        counted.join(holders, "value").select("of", "n", F.explode("holders").alias("parent"))
        .groupBy("of", "parent").agg(F.sum("n").alias("found"))
    )
    pairs = columns.join(parents, F.col("of") != F.col("parent")).join(shared, ["of", "parent"], "left")
    orphans = F.col("child_rows") - F.coalesce("found", F.lit(0))
    share = orphans / F.col("child_rows")
    return pairs.where(share <= max_orphans).select(
        *[
            F.split_part(column, F.lit("."), F.lit(part)).alias(name)
            for column, part, name in (
                (F.col("of"), 1, "table_name"), (F.col("of"), 2, "column_name"),
                (F.col("parent"), 1, "referenced_table"), (F.col("parent"), 2, "referenced_column"),
            )
        ],
        "child_rows", orphans.alias("orphan_rows"), share.alias("orphan_share"),
    )


Columns = frozenset[str]


def _smallest(sets: Iterable[Columns]) -> list[Columns]:
    """Those of which no other is a part."""
    kept: list[Columns] = []
    for one in sorted(set(sets), key=len):
        if not any(k <= one for k in kept):
            kept.append(one)
    return kept


class _Sample:
    """Rows on which a rule can be refuted without reading the table."""

    def __init__(self, rows: pd.DataFrame):
        self.codes = {c: pd.factorize(rows[c].astype(object), use_na_sentinel=False)[0] for c in rows.columns}
        self.size = len(rows)
        self.groups: dict[Columns, np.ndarray] = {frozenset(): np.zeros(self.size, dtype=np.int64)}

    def _grouped(self, columns: Columns) -> np.ndarray:
        if columns not in self.groups:
            last = max(columns)
            joint = self._grouped(columns - {last}) * (self.size + 1) + self.codes[last]
            self.groups[columns] = np.unique(joint, return_inverse=True)[1]
        return self.groups[columns]

    def refutes(self, columns: Columns, determined: str) -> bool:
        if not self.size:
            return False
        return self._grouped(columns).max() < self._grouped(columns | {determined}).max()


def _hashed(table: DataFrame, columns: Iterable[str]) -> Column:
    """A digest of some columns, equal for equal values (0.0 and -0.0 are)."""
    doubles = {f.name for f in table.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return F.xxhash64(*[F.col(c) + 0.0 if c in doubles else F.col(c) for c in sorted(columns)])


def _broken(
    checks: dict[Columns, list[str]], rows: dict[Columns, DataFrame]
) -> tuple[set[tuple[Columns, str]], dict[Columns, tuple[int, int]]]:
    """Which (columns, determined column) do not hold on the rows given for the columns.

    Also how many rows there are for each set of columns, and how many of them
    agree on the set with another one.  One job for all checks.
    """
    results = []
    for number, (columns, determined) in enumerate(checks.items()):
        differs = [
            (~F.min(F.struct(c)).eqNullSafe(F.max(F.struct(c)))).alias(f"d{i}") for i, c in enumerate(determined)
        ]
        per_group = rows[columns].groupBy(*sorted(columns)).agg(*differs, F.count(F.lit(1)).alias("n"))
        flags = F.array(*[F.coalesce(F.bool_or(f"d{i}"), F.lit(False)) for i in range(len(determined))])
        several = F.sum(F.when(F.col("n") > 1, F.col("n")))
        results.append(per_group.agg(
            F.lit(number).alias("number"), flags.alias("broken"), F.sum("n").alias("n"), several.alias("several")
        ))
    sets = list(checks)
    found = reduce(DataFrame.union, results).collect()  # a row per set of columns
    broken = {(sets[r.number], c) for r in found for c, b in zip(checks[sets[r.number]], r.broken) if b}
    return broken, {sets[r.number]: (r.n or 0, r.several or 0) for r in found}


def _sharing(table: DataFrame, sets: list[Columns]) -> tuple[dict[Columns, DataFrame], list[DataFrame]]:
    """For each set of columns, the rows that agree on it with a different row.

    Only digests are shuffled: one of the set's values and one of the row.  Sets on
    which too many rows agree are left out.  The second result holds examples.
    """
    found, examples = {}, []
    for start in range(0, len(sets), TOGETHER):
        some = sets[start:start + TOGETHER]
        # The lowest bits tell which set a digest is of.
        digests = F.explode(F.array(*[
            F.shiftleft(_hashed(table, s), TOGETHER_BITS).bitwiseOR(F.lit(i).cast("long")) for i, s in enumerate(some)
        ]))
        which = F.col("digest").bitwiseAND(F.lit(TOGETHER - 1).cast("long"))
        shared = (
            table.select(_hashed(table, table.columns).alias("row"), digests.alias("digest"))
            .repartition("digest").groupBy("digest").agg(F.min("row").alias("low"), F.max("row").alias("high"))
            .where("low != high").select("digest").checkpoint()
        )
        counts = {r[0]: r[1] for r in shared.groupBy(which).count().collect()}
        few = [i for i in range(len(some)) if counts.get(i, 0) <= MOST_SHARED]
        rows = (
            table.select("*", digests.alias("digest"))
            .join(F.broadcast(shared.where(which.isin(few))), "digest", "left_semi").distinct().checkpoint()
        )
        for i in few:
            of_set = rows.where(which == i)
            found[some[i]] = of_set.drop("digest")
            examples.append(of_set.orderBy("digest").limit(EXAMPLES).drop("digest"))
    return found, examples


def column_rules(table: DataFrame, name: str, sample_rows: int = 20_000) -> DataFrame:
    """The smallest sets of columns that determine a column, and the smallest keys.

    Goes from small sets to large ones and leaves out sets whose part has already
    been found to do.  NULLs are equal, and repeated rows change nothing.  A key
    determines all other columns, so keys follow from the rules without looking at
    the rows again.  '' stands for no column at all (which determines a constant
    one), '*' for a key.

    A bounded sample of rows refutes many candidates, and a part of the groups of
    each set, taken whole, most others.  Where few rows agree on a set, these are
    stored: only they can break a rule of this set or of a larger one, so the table
    isn't shuffled again for any set that contains it.
    """
    spark, columns = table.sparkSession, table.columns
    checkpoint_dir(spark)
    # As text, so that the sample tells apart only what the table does.
    as_text = [(F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("string").alias(f.name)
               for f in table.schema.fields]
    seen = table.limit(sample_rows).select(*as_text).toPandas()
    sample, sampled = _Sample(seen), len(seen) >= sample_rows  # else these are all rows
    rules: dict[str, list[Columns]] = {c: [] for c in columns}
    sharing: dict[Columns, DataFrame] = {}

    def unrefuted(candidates: dict[Columns, list[str]], broken: set[tuple[Columns, str]]) -> dict[Columns, list[str]]:
        left = {
            s: [c for c in found if (s, c) not in broken and not sample.refutes(s, c)] for s, found in candidates.items()
        }
        return {s: found for s, found in left.items() if found}

    for size in range(len(columns)):
        checks = unrefuted({
            chosen: [c for c in columns if c not in chosen and not any(r <= chosen for r in rules[c])]
            for chosen in map(frozenset, combinations(columns, size))
        }, set())
        unknown = {s: found for s, found in checks.items() if s and not any(k <= s for k in sharing)}
        if unknown and sampled:
            part = {s: table.where(F.pmod(_hashed(table, s), F.lit(PARTS)) == 0) for s in unknown}
            broken, counts = _broken(unknown, part)
            # Sets that nearly tell all rows apart.
            nearly = [
                s for s, (n, several) in counts.items() if 4 * several <= n and n and PARTS * several <= 2 * MOST_SHARED
            ]
            found, examples = _sharing(table, nearly)
            sharing |= found
            if examples:
                seen = pd.concat([seen, reduce(DataFrame.union, examples).select(*as_text).toPandas()], ignore_index=True)
                sample = _Sample(seen)
            checks = unrefuted(checks, broken)
        if checks:
            rows = {s: next((sharing[k] for k in sharing if k <= s), table) for s in checks}
            broken, _ = _broken(checks, rows)
            for chosen, determined in checks.items():
                for c in determined:
                    if (chosen, c) not in broken:
                        rules[c].append(chosen)

    def closed(chosen: Columns) -> bool:
        """Whether chosen determines every column outside it; its rules are complete."""
        return all(c in chosen or any(r <= chosen for r in rules[c]) for c in columns)

    keys = _smallest(
        chosen for size in range(len(columns) + 1) for chosen in map(frozenset, combinations(columns, size)) if closed(chosen)
    )
    written = lambda chosen: ",".join(c for c in columns if c in chosen)
    rows = [(name, written(r), c) for c, found in rules.items() for r in found]
    return spark.createDataFrame(rows + [(name, written(k), "*") for k in keys], RULE_SCHEMA)


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in CORE_TABLES}


def run_link_discovery(spark: SparkSession, root: str) -> DataFrame:
    return link_discovery(_core(spark, root))


def run_column_rules(spark: SparkSession, root: str) -> DataFrame:
    return reduce(DataFrame.union, [column_rules(table, name) for name, table in _core(spark, root).items()])
