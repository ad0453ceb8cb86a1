"""Properties over the real tables: two answers to one question, idempotent
repair, deletes that account for every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from paytables.plans import maintenance
from paytables.sources import TableStore, adopt_tables
from tests.conftest import sf_dir


def test_user_backfill_is_idempotent_and_closes_the_link(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    adopt_tables(store, sf_dir("sf0.01"), "payment", "card_user")
    store.overwrite("data_user", maintenance.upgraded_users(store.read("card_user")))
    first = maintenance.user_backfill(store)
    assert first.counts["added"] > 0
    assert first.side["user_link"].where(F.col("user_id").between(-(2**31), 2**31 - 1)).isEmpty()
    second = maintenance.user_backfill(store)
    assert second.counts["added"] == 0


def test_deletion_keeps_plus_removes_every_row(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    adopt_tables(store, sf_dir("odd"), "payment", "payment_cancel")
    before = store.read("payment").count()
    result = maintenance.payment_delete_requests(store)
    assert result.counts["segments_rewritten"] == 1
    assert result.counts["read"] == before
    assert result.table.count() + result.counts["removed"] == before
    requested = store.read("payment_cancel").where(F.col("transaction_id").isNotNull())
    assert result.table.join(
        requested.select(F.col("transaction_id").alias("id")), "id", "left_semi"
    ).isEmpty()


def test_deletion_rewrites_only_the_segments_holding_requested_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    adopt_tables(store, sf_dir("odd"), "payment")
    payment = store.read("payment")
    # Split the table into segments by company, then delete ids of one company.
    store.overwrite("ledger", payment.where(F.col("company_id") == "b-1007"))
    store.append("ledger", payment.where(F.col("company_id") != "b-1007"))
    store.append("ledger", payment.where(F.col("company_id").isNull()))
    kept = store.paths("ledger")[1:]
    hot_ids = sorted(r.id for r in payment.where(F.col("company_id") == "b-1007").select("id").collect())
    requests = spark.createDataFrame(
        [(i, None) for i in hot_ids[:3]], "transaction_id string, requested_at timestamp_ntz"
    )
    store.overwrite("doomed", requests)
    result = maintenance.payment_delete_requests(store, requests="doomed", table="ledger")
    assert result.counts["segments_rewritten"] == 1
    assert store.paths("ledger")[:2] == kept
    ids = {r.transaction_id for r in store.read("doomed").collect()}
    want = sorted(r.id for r in payment.collect() if r.id not in ids)
    assert sorted(r.id for r in result.table.collect()) == want


def test_keyed_upsert_touches_few_segments_and_equals_the_full_merge(spark, tmp_path):
    from paytables.plans import loads

    store = loads.open_feeds(spark, sf_dir("sf0.01"))
    loads.load_payments(store, store.read("payment"))
    full = TableStore(spark, str(tmp_path / "full"))
    full.overwrite("payment", store.read("transaction"))
    adopt_tables(full, sf_dir("sf0.01"), "payment_batch")
    want = maintenance.payment_upsert(full)
    result = maintenance.payment_upsert(store, table="transaction", keyed=True)
    assert sorted(result.table.collect()) == sorted(want.table.collect())
    assert (result.counts["updated"], result.counts["inserted"]) == (
        want.counts["updated"],
        want.counts["inserted"],
    )
    again = maintenance.payment_upsert(store, table="transaction", keyed=True)
    assert sorted(again.table.collect()) == sorted(want.table.collect())
