"""Purging idle customers: what leaves, what stays, the archive, and a stopped purge."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from retailbank.plans import load, retention
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store
from tests.conftest import duckdb_rows

_DORMANT = """
SELECT customer_id, max(txn_date), count(*)
FROM bank_transactions
WHERE customer_id IN (SELECT customer_id FROM bank_customers)
  AND category IN ('Groceries', 'Dining', 'Utilities', 'Travel', 'Healthcare', 'Entertainment', 'Transfer', 'ATM Withdrawal', 'Payroll', 'Fees')
GROUP BY customer_id
HAVING max(txn_date) <= DATE '{day}'
"""


def _contents(spark, root):
    found = store.warehouse_tables(spark, root)
    return {name: {tuple(r) for r in found[name].collect()} for name in ("dim_customer", "fact_transaction")}


@pytest.fixture
def warehouse(spark, small_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    feed = tables.transaction_feed(spark, small_dir)
    load.load_warehouse(spark, tables.customer_extracts(spark, small_dir), feed.where("transaction_id % 2 = 0"), root, validate_rules=False).collect()
    load.load_warehouse(spark, None, feed.where("transaction_id % 2 = 1"), root, validate_rules=False, with_calendar=False).collect()
    return root


def test_idle_customers_and_their_facts_move_to_the_archive(spark, small_dir, warehouse):
    day = dt.date(2025, 12, 15)  # late enough that the small tables hold idle customers
    before = _contents(spark, warehouse)
    removed = {tuple(r) for r in retention.purge_dormant_customers(spark, warehouse, day).collect()}
    assert removed == set(duckdb_rows(small_dir, _DORMANT.format(day=day))[1]) and removed
    gone = {r[1] for r in before["dim_customer"]} & {r[0] for r in removed}
    keys = {r[0] for r in before["dim_customer"] if r[1] in gone}
    key = store.warehouse_tables(spark, warehouse)["fact_transaction"].columns.index("customer_key")
    after = _contents(spark, warehouse)
    assert after["dim_customer"] == {r for r in before["dim_customer"] if r[0] not in keys}
    assert after["fact_transaction"] == {r for r in before["fact_transaction"] if r[key] not in keys}
    archive = {name: {tuple(r) for r in spark.read.parquet(f"{warehouse}/_archive_{name}").drop("load_id").select(*store.warehouse_tables(spark, warehouse)[name].columns).collect()} for name in before}
    assert all(archive[name] == before[name] - after[name] for name in before)
    assert retention.purge_dormant_customers(spark, warehouse, day).isEmpty()
    assert _contents(spark, warehouse) == after


def test_a_stopped_purge_changes_nothing_and_completes_on_restart(spark, warehouse, monkeypatch):
    day, before = dt.date(2025, 12, 15), _contents(spark, warehouse)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit_load", stop)
        with pytest.raises(RuntimeError):
            retention.purge_dormant_customers(spark, warehouse, day, purge_id="first")
    assert _contents(spark, warehouse) == before
    removed = sorted(retention.purge_dormant_customers(spark, warehouse, day, purge_id="first").collect())
    after = _contents(spark, warehouse)
    assert len(after["dim_customer"]) == len(before["dim_customer"]) - len(removed)
    assert sorted(retention.purge_dormant_customers(spark, warehouse, day, purge_id="first").collect()) == removed
    assert _contents(spark, warehouse) == after


def test_months_without_removed_facts_keep_their_files(spark, warehouse):
    retention.purge_dormant_customers(spark, warehouse, dt.date(2025, 12, 15), purge_id="first").collect()
    written = {name for name in os.listdir(f"{warehouse}/fact_transaction/load_id=first") if name.startswith("txn_month")}
    assert written and max(written) <= "txn_month=2025-12-01"


def test_a_lost_table_is_an_error_and_not_an_empty_one(spark, warehouse):
    os.rename(f"{warehouse}/dim_customer", f"{warehouse}/moved")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.warehouse_tables(spark, warehouse)


def test_facts_are_not_sorted_to_find_those_of_removed_customers(spark, warehouse, monkeypatch):
    plans = []

    def planned(facts):
        plans.append(facts._jdf.queryExecution().executedPlan().toString())
        raise RuntimeError("planned")

    monkeypatch.setattr(store, "clustered_fact", planned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(RuntimeError, match="planned"):
            retention.purge_dormant_customers(spark, warehouse, dt.date(2025, 12, 15))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
