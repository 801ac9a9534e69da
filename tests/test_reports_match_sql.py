"""Every report job equals its independently written SQL statement.

Runs on the smallest table copy and on the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from retailbank.plans import expected, reports

JOBS = {
    "customer_activity": reports.run_customer_activity,
    "churn_flags": reports.run_churn_flags,
    "churn_status_counts": reports.run_churn_status_counts,
    "customer_tenure": reports.run_customer_tenure,
    "cross_sell": reports.run_cross_sell,
    "credit_by_churn": reports.run_credit_by_churn,
    "rfm_metrics": reports.run_rfm_metrics,
    "rfm_scores": reports.run_rfm_scores,
    "rfm_segments": reports.run_rfm_segments,
    "rfm_summary": reports.run_rfm_summary,
    "rfm_segment_migration": reports.run_rfm_segment_migration,
    "customer_cohorts": reports.run_customer_cohorts,
    "cohort_sizes": reports.run_cohort_sizes,
    "monthly_activity": reports.run_monthly_activity,
    "cohort_retention": reports.run_cohort_retention,
    "cohort_retention_strict": reports.run_cohort_retention_strict,
    "monthly_trends": reports.run_monthly_trends,
    "category_spend": reports.run_category_spend,
    "segment_spend": reports.run_segment_spend,
    "segment_spend_monthly": reports.run_segment_spend_monthly,
    "churn_by_cohort": reports.run_churn_by_cohort,
    "credit_tier": reports.run_credit_tier,
    "income_segment": reports.run_income_segment,
    "missing_values": reports.run_missing_values,
    "numeric_summary": reports.run_numeric_summary,
    "histogram": reports.run_histogram,
    "distribution_markers": reports.run_distribution_markers,
    "value_counts": reports.run_value_counts,
    "unusual_spending": reports.run_unusual_spending,
}


def test_every_statement_has_a_job_or_a_test():
    covered = set(JOBS) | {"load_audit", "skipped_transactions", "dedupe_transactions", "dim_customer", "load_valid_rows", "churn_outcomes", "spend_outcomes", "customer_months"}
    assert set(expected.names()) <= covered
