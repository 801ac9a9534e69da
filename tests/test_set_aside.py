"""A load that keeps rule-breaking rows out of the warehouse, with their rules."""

from __future__ import annotations

import pytest

from retailbank.operators.constraints import constraint_check
from retailbank.plans import expected, set_aside
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("copy", ["small_dir", "odd_dir"])
def test_outcomes_match_sql_and_published_rows_are_valid(spark, request, tmp_path, copy):
    folder, root = request.getfixturevalue(copy), str(tmp_path / "warehouse")
    extracts, feed = tables.customer_extracts(spark, folder), tables.transaction_feed(spark, folder)
    outcomes = set_aside.load_valid_rows(spark, extracts, feed, root, load_id="first")
    assert_same_rows(outcomes, folder, expected.statement("load_valid_rows"))
    published = store.warehouse_tables(spark, root)
    assert published["fact_transaction"].count() > 0 and constraint_check(published).isEmpty()
    kept_out = set_aside.set_aside(spark, root, "fact_transaction", "first")
    assert kept_out.columns == [*feed.columns, "rule"]
    assert published["fact_transaction"].count() + kept_out.count() == feed.count()
    again = set_aside.load_valid_rows(spark, extracts, feed, root, load_id="first")
    assert sorted(again.collect()) == sorted(outcomes.collect())
    assert store.read_table(spark, root, "fact_transaction").count() == published["fact_transaction"].count()


def test_transactions_are_not_sorted_to_find_unknown_customers(spark, small_dir, tmp_path, monkeypatch):
    plans = {}

    def planned(rows, root, name, load_id):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        if name == "_set_aside_fact_transaction":
            raise RuntimeError("planned")

    monkeypatch.setattr(store, "write_load_part", planned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(RuntimeError, match="planned"):
            set_aside.load_valid_rows(spark, tables.customer_extracts(spark, small_dir), tables.transaction_feed(spark, small_dir), str(tmp_path / "warehouse"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = plans["_set_aside_fact_transaction"]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
