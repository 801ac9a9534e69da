"""The scheduled run's reports equal the single reports.

The run derives all seven reports from one pinned customer-month summary;
each single report computes straight from the transactions.  Both must
give the same rows, on raw inputs and on warehouse tables.
"""

from __future__ import annotations

import pytest

from retailbank.operators import lifecycle, rfm, spending, warehouse
from retailbank.plans import reports, runs, warehouse_jobs
from tests.conftest import rows_of

AS_OF = reports.AS_OF


def _assert_equal(day, single):
    for name, df in single.items():
        assert day[name].columns == df.columns, name
        assert rows_of(day[name].collect()) == rows_of(df.collect()), name


@pytest.mark.parametrize("copy", ["small_dir", "odd_dir"])
def test_day_reports_equal_single_reports(spark, request, copy):
    folder = request.getfixturevalue(copy)
    txns, customers = reports.report_inputs(spark, folder)
    day = runs.reports_for_day(txns, customers, warehouse.dim_category(spark), AS_OF, "customer_id")
    assert set(day) == {
        "rfm_segments", "rfm_summary", "cohort_retention", "cohort_retention_strict",
        "churn_flags", "cross_sell", "monthly_trends",
    }
    _assert_equal(
        day,
        {
            "rfm_segments": reports.run_rfm_segments(spark, folder),
            "rfm_summary": reports.run_rfm_summary(spark, folder),
            "cohort_retention": reports.run_cohort_retention(spark, folder),
            "cohort_retention_strict": reports.run_cohort_retention_strict(spark, folder),
            "churn_flags": reports.run_churn_flags(spark, folder),
            "cross_sell": reports.run_cross_sell(spark, folder),
            "monthly_trends": reports.run_monthly_trends(spark, folder),
        },
    )


def test_day_reports_over_warehouse_keys(spark, small_dir):
    wh = warehouse_jobs.built_tables(spark, small_dir)
    fact, dim = wh["fact_transaction"], wh["dim_customer"]
    day = runs.reports_for_day(fact, dim, wh["dim_category"], AS_OF, "customer_key")
    activity = lifecycle.customer_activity(fact, dim, "customer_key")
    scores = rfm.rfm_scores(rfm.rfm_metrics(fact, dim, AS_OF, "customer_key"), "customer_key")
    _assert_equal(
        day,
        {
            "churn_flags": lifecycle.churn_flags(activity, dim, AS_OF, "customer_key"),
            "cross_sell": lifecycle.cross_sell(activity, dim, AS_OF, "customer_key"),
            "rfm_segments": rfm.rfm_segments(scores, dim, "customer_key"),
            "monthly_trends": spending.monthly_trends(fact, dim, "customer_key"),
        },
    )


def test_profiling_run_reports_equal_single_reports(spark, small_dir):
    import tempfile

    from retailbank.sources import tables

    out = tempfile.mkdtemp(prefix="profiles-")
    written = runs.eda_profile_run(
        spark, tables.customer_extracts(spark, small_dir), tables.transaction_feed(spark, small_dir), out, AS_OF
    )
    assert {r["status"] for r in written.collect()} == {"written"}
    for name, single in {
        "monthly_trends": reports.run_monthly_trends(spark, small_dir),
        "credit_by_churn": reports.run_credit_by_churn(spark, small_dir),
    }.items():
        got = spark.read.parquet(f"{out}/{name}").select(*single.columns)
        assert rows_of(got.collect()) == rows_of(single.collect()), name
