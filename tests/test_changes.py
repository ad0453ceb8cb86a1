"""Row changes, key checks and migrations on small tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paytables.operators import changes, integrity, migrate

SCHEMA = "id string, v int, name string"


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_delete_where_keeps_rows_whose_predicate_is_null(spark):
    t = _table(spark, [("a", 1, "x"), ("b", None, "y"), ("c", 3, None)])
    kept = changes.delete_where(t, F.col("v") > 2)
    removed = t.where(F.col("v") > 2)
    assert sorted(r.id for r in kept.collect()) == ["a", "b"]
    assert kept.count() + removed.count() == t.count()


def test_update_where_recomputes_only_where_true(spark):
    t = _table(spark, [("a", 1, "x"), ("b", None, "y"), ("c", 3, "z")])
    out = changes.update_where(t, {"v": F.col("v") * 10}, F.col("v") >= 1)
    assert sorted((r.id, r.v) for r in out.collect()) == [("a", 10), ("b", None), ("c", 30)]


def test_split_conflicts_collapses_repeats_and_sets_aside_conflicts(spark):
    t = _table(
        spark,
        [("a", 1, None), ("a", 1, None), ("b", 1, "x"), ("b", 2, "x"), ("c", None, None)],
    )
    clean, conflicting = changes.split_conflicts(t, "id")
    assert sorted((r.id, r.v, r.name) for r in clean.collect()) == [("a", 1, None), ("c", None, None)]
    assert [r.id for r in conflicting.collect()] == ["b"]


def test_a_table_is_not_shuffled_to_meet_few_keys(spark, monkeypatch):
    t = _table(spark, [("a", 1, None), ("a", 1, None), ("b", 1, "x"), ("b", 2, "x"), ("c", 3, None), (None, 4, "y"), (None, 5, "y")])
    batch = _table(spark, [("c", 9, "new"), ("d", 9, "new")])

    def merged():
        clean, conflicting = changes.split_conflicts(t, "id")
        return changes.upsert(clean, batch, "id"), changes.rows_of_keys(t, conflicting, "id")

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as for tables whose size says that both sides are large
    try:
        few = merged()
        assert all("SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString() for df in few)
        monkeypatch.setattr(changes, "FEW_KEYS", 0)
        many = merged()
        assert all("SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString() for df in many)
        rows = [[sorted(map(str, df.collect())) for df in found] for found in (few, many)]
    finally:
        spark.conf.set(limit, before)
    assert rows[0] == rows[1] and [len(r) for r in rows[0]] == [5, 2]


def test_latest_by_key_takes_latest_time_then_greatest_value(spark):
    fixes = spark.createDataFrame(
        [("k", "A", 1), ("k", "C", 2), ("k", "B", 2), ("m", "Z", 5)], "card_id string, iban string, t int"
    )
    got = changes.latest_by_key(fixes, "card_id", "iban", ["t"]).collect()
    assert sorted((r.card_id, r.iban) for r in got) == [("k", "C"), ("m", "Z")]


def test_update_by_key_sets_null_when_told_and_keeps_the_rest(spark):
    t = _table(spark, [("a", 1, "x"), ("b", 2, "y")])
    fixes = spark.createDataFrame([("a", None), ("zz", "w")], "k string, new_name string")
    out = changes.update_by_key(t, fixes, "id", "k", {"name": "new_name"})
    assert sorted(out.collect()) == sorted([("a", 1, None), ("b", 2, "y")])
    assert out.columns == t.columns


def test_upsert_lets_the_batch_win_and_is_idempotent(spark):
    t = _table(spark, [("a", 1, "x"), ("b", 2, "y")])
    batch = _table(spark, [("b", 20, "yy"), ("c", 3, "z")])
    once = changes.upsert(t, batch, "id")
    twice = changes.upsert(once, batch, "id")
    want = [("a", 1, "x"), ("b", 20, "yy"), ("c", 3, "z")]
    assert sorted(once.collect()) == want
    assert sorted(twice.collect()) == want


def test_insert_rows_fills_missing_columns_with_null(spark):
    t = _table(spark, [("a", 1, "x")])
    partial = spark.createDataFrame([("k",)], "id string")
    assert sorted(changes.insert_rows(t, partial).collect()) == [("a", 1, "x"), ("k", None, None)]


def test_primary_key_violations_find_repeats_and_null(spark):
    t = _table(spark, [("a", 1, "x"), ("a", 2, "x"), (None, 3, "y"), ("b", 4, "z")])
    bad = integrity.primary_key_violations(t, "id").collect()
    assert sorted((r[0] is None, r[0]) for r in bad) == [(False, "a"), (True, None)]


def test_migration_checks_columns_exist_before_touching_data(spark):
    t = _table(spark, [("a", 1, "x")])
    with pytest.raises(KeyError):
        migrate.drop_column(t, "pan", "credit_card")
    with pytest.raises(KeyError):
        migrate.rename_column(t, "email", "personal_email", "card_user")
    out = migrate.migrate(t, [migrate.drop("name"), migrate.add("extra", "date")], "t")
    assert out.columns == ["id", "v", "extra"]
    assert out.collect()[0].extra is None


def test_resize_lists_values_that_do_not_fit(spark):
    t = _table(spark, [("a", 1, "abcd"), ("b", 2, "abcde"), ("c", 3, None)])
    bad = migrate.migration_violations(t, "id", [migrate.resize("name", 4)], "t").collect()
    assert [(r.id, r.column_name, r.value) for r in bad] == [("b", "name", "abcde")]
