"""Plan shapes: no Python UDFs, no single-partition window over rows, pruned scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest

from retailbank.operators import spending, warehouse
from retailbank.plans import reports, warehouse_jobs
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [reports.run_churn_flags, reports.run_rfm_segments, reports.run_monthly_trends, reports.run_cohort_retention,
     reports.run_numeric_summary, reports.run_segment_spend, reports.run_category_spend, reports.run_cross_sell,
     reports.run_segment_spend_monthly, reports.run_churn_by_cohort, reports.run_rfm_segment_migration],
)
def test_no_python_and_no_global_window_over_rows(spark, small_dir, job):
    lines = plan_text(job(spark, small_dir)).splitlines()
    text = "\n".join(lines)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # A single-partition exchange may only feed the per-partition offset table of a
    # global numbering, whose input is grouped by partition id, the final merge of a
    # global aggregate (one partial row per task), or a report's final total over at
    # most a handful of label rows.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            partial_global = "HashAggregate(keys=[], functions=[partial_" in below
            assert "keys=[_part" in below or "hashpartitioning(_part" in below or "rfm_segment" in below or partial_global, below


def test_segment_spend_prunes_months_and_pushes_filters(spark, small_dir):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    store.write_fact_clustered(warehouse_jobs.built_tables(spark, small_dir)["fact_transaction"], path)
    fact = store.read_fact_clustered(spark, path)
    customers = warehouse.dim_customer(tables.customer_extracts(spark, small_dir))
    df = spending.segment_spend(fact, customers, dt.date(2025, 1, 1), dt.date(2025, 12, 31), key="customer_key")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(txn_month" in text and "2025-01-01" in text
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(txn_date), LessThan(amount,0.00)" in text


def test_feed_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(reports.run_segment_spend(spark, small_dir))
    assert "ReadSchema: struct<customer_id:bigint,txn_date:date,category:string,amount:decimal(12,2)>" in text
