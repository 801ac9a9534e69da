"""The stored customer-month summary: merged batches, compaction, reports, stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailbank.plans import customer_months, expected, reports
from retailbank.sources import warehouse_store as store
from tests.conftest import assert_same_rows, rows_of


def test_many_batches_stay_few_parts(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(customer_months, "FAN_OUT", 2)
    root = str(tmp_path / "months")
    txns, customers = reports.report_inputs(spark, small_dir)
    for i in [*range(7), 3]:
        customer_months.merge_batch(spark, txns.where(F.col("transaction_id") % 7 == i), customers, root, f"batch-{i}")
    assert len(store.visible_loads(spark, root)["customer_months"]) == 3  # 4 + 2 + 1 batches
    merged = customer_months.customer_months(customer_months.read_summary(spark, root), customers)
    assert_same_rows(merged, small_dir, expected.statement("customer_months"))
    assert_same_rows(customer_months.read_trends(spark, root), small_dir, expected.statement("monthly_trends"))


def test_a_later_batch_reads_no_earlier_transactions_and_a_stopped_one_counts_once(spark, small_dir, tmp_path, monkeypatch):
    root, feed = str(tmp_path / "months"), str(tmp_path / "feed")
    txns, customers = reports.report_inputs(spark, small_dir)
    txns.where("transaction_id % 2 = 0").write.parquet(f"{feed}/first")
    txns.where("transaction_id % 2 = 1").write.parquet(f"{feed}/second")
    customer_months.merge_batch(spark, spark.read.parquet(f"{feed}/first"), customers, root, "first")
    (tmp_path / "feed" / "first").rename(tmp_path / "moved")
    before = rows_of(customer_months.read_summary(spark, root).collect())

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit_load", stop)
        with pytest.raises(RuntimeError):
            customer_months.merge_batch(spark, spark.read.parquet(f"{feed}/second"), customers, root, "second")
    assert rows_of(customer_months.read_summary(spark, root).collect()) == before
    for _ in range(2):
        customer_months.merge_batch(spark, spark.read.parquet(f"{feed}/second"), customers, root, "second")
    merged = customer_months.customer_months(customer_months.read_summary(spark, root), customers)
    assert_same_rows(merged, small_dir, expected.statement("customer_months"))
