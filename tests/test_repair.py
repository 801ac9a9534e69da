"""Repairing facts that lack rows or hold them twice."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailbank.plans import load, repair
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store

_ROW = ["transaction_id", "customer_key", "category_key", "txn_date", "amount", "channel"]


def _rows(facts):
    return Counter(tuple(r) for r in facts.select(*_ROW).collect())


@pytest.mark.parametrize("copy", ["small_dir", "odd_dir"])
def test_only_wrong_months_are_rewritten(spark, request, tmp_path, monkeypatch, copy):
    folder, root, whole = request.getfixturevalue(copy), str(tmp_path / "broken"), str(tmp_path / "whole")
    extracts, feed = tables.customer_extracts(spark, folder), tables.transaction_feed(spark, folder)
    month = F.trunc("txn_date", "month")
    lost = (month == "2024-05-01") & (F.col("transaction_id") % 3 == 0)
    load.load_warehouse(spark, extracts, feed, whole, validate_rules=False).collect()
    load.load_warehouse(spark, extracts, feed.where(~lost & (month != "2023-02-01")), root, validate_rules=False).collect()
    load.load_warehouse(spark, None, feed.where(month == "2025-03-01"), root, validate_rules=False, with_calendar=False).collect()
    right, before = store.read_table(spark, whole, "fact_transaction"), store.read_table(spark, root, "fact_transaction").collect()

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit_load", stop)
        with pytest.raises(RuntimeError):
            repair.repair_fact_months(spark, feed, root, repair_id="first")
    assert sorted(store.read_table(spark, root, "fact_transaction").collect(), key=str) == sorted(before, key=str)

    result = {str(r.month): r for r in repair.repair_fact_months(spark, feed, root, repair_id="first").collect()}
    after = store.read_table(spark, root, "fact_transaction")
    assert _rows(after) == _rows(right)
    old, new = ({str(k): n for k, n in Counter(r.txn_month for r in rows).items()} for rows in (before, after.collect()))
    assert {m: (r.rows_before, r.rows_after) for m, r in result.items()} == {m: (old.get(m, 0), new.get(m, 0)) for m in old | new}
    assert all(r.rows_after == r.rows_before + r.rows_missing - r.rows_surplus for r in result.values())
    wrong = {m for m, r in result.items() if r.rows_missing or r.rows_surplus}
    assert wrong <= {"2023-02-01", "2024-05-01", "2025-03-01"} and wrong
    assert {r for r in before if str(r.txn_month) not in wrong} == {r for r in after.collect() if str(r.txn_month) not in wrong}
    assert after.select("transaction_key").distinct().count() == after.count()
    again = repair.repair_fact_months(spark, feed, root)
    assert again.where("rows_missing + rows_surplus > 0").isEmpty()
