"""Scheduled runs: load and report for one reporting day, views, profiling.

These jobs orchestrate the operators over a fixed, short list of reports;
each report is itself a distributed job whose result is written as
Parquet.  The returned DataFrame summarises what was produced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.operators import cohorts, lifecycle, profiling, rfm, spending, summary, warehouse
from retailbank.plans import load
from retailbank.plans.reports import (
    AS_OF,
    HISTOGRAM_COLUMNS,
    SUMMARY_COLUMNS,
    VALUE_COUNT_COLUMNS,
    report_inputs,
)
from retailbank.session import pin, scratch_path
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store

_RUN_SUMMARY = "step string, name string, status string, rows bigint, location string"


def reports_for_day(
    txns: DataFrame, customers: DataFrame, categories: DataFrame, as_of: _dt.date, key: str
) -> dict[str, DataFrame]:
    """The seven reports of one reporting day, derived from one scan of ``txns``.

    Works on raw feed rows (``key="customer_id"``) or on warehouse facts
    (``key="customer_key"``, with ``customers`` the customer dimension).
    The customer-month summary is computed and pinned here, once; every
    report then rolls it up, so the transactions are read a single time
    however many reports share them.  The RFM ranking is pinned here too;
    the returned DataFrames are otherwise lazy.
    """
    return reports_from_summary(pin(summary.customer_month_summary(txns, customers, key)), customers, as_of, key)


def reports_from_summary(months_summary: DataFrame, customers: DataFrame, as_of: _dt.date, key: str = "customer_id") -> dict[str, DataFrame]:
    """The seven reports of one reporting day from a customer-month summary of known customers."""
    activity = summary.activity_from_summary(months_summary, key)
    scores = rfm.rfm_scores(summary.rfm_metrics_from_summary(months_summary, as_of, key), key)
    months = summary.months_from_summary(months_summary, key)
    return {
        "rfm_segments": rfm.rfm_segments(scores, customers, key),
        "rfm_summary": rfm.rfm_summary(scores),
        "cohort_retention": cohorts.cohort_retention(months, key=key),
        "cohort_retention_strict": cohorts.cohort_retention(months, min_txns=3, key=key),
        "churn_flags": lifecycle.churn_flags(activity, customers, as_of, key),
        "cross_sell": lifecycle.cross_sell(activity, customers, as_of, key),
        "monthly_trends": spending.monthly_trends_from_summary(months_summary),
    }


def reporting_run(
    spark: SparkSession,
    extracts: DataFrame,
    feed: DataFrame,
    root: str,
    out: str,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Load the warehouse, then write the seven reports for ``as_of`` under ``out``.

    When the load is accepted the reports read the published warehouse,
    so they see exactly what was loaded.  When it is rejected nothing is
    published and the reports are computed from the same inputs the load
    was given, resolved the way the load would resolve them.
    """
    loaded = load.load_warehouse(spark, extracts, feed, root).collect()
    accepted = all(r["rows_written"] == r["rows_built"] for r in loaded)
    written = [
        ("load", r["table_name"], "written" if accepted else "rejected", r["rows_written"], root) for r in loaded
    ]
    if accepted:
        wh = store.warehouse_tables(spark, root)
        reports = reports_for_day(wh["fact_transaction"], wh["dim_customer"], wh["dim_category"], as_of, "customer_key")
        source = "warehouse"
    else:
        txns = warehouse.categorised(feed)
        customers = warehouse.customer_profile(extracts)
        reports = reports_for_day(txns, customers, warehouse.dim_category(spark), as_of, "customer_id")
        source = "inputs"
    for name, df in reports.items():
        target = f"{out.rstrip('/')}/{name}/as_of={as_of.isoformat()}"
        df.write.mode("overwrite").parquet(target)
        rows = spark.read.parquet(target).count()
        written.append(("report", name, f"from {source}", rows, target))
    return spark.createDataFrame(written, _RUN_SUMMARY)


def run_reporting_run(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Load ``folder`` into a fresh warehouse and write the day's reports."""
    base = scratch_path(spark, "reporting-run")
    return reporting_run(
        spark,
        tables.customer_extracts(spark, folder),
        tables.transaction_feed(spark, folder),
        f"{base}/warehouse",
        f"{base}/reports",
        as_of,
    )


# Names of the views published for ad-hoc SQL.
VIEWS = ["dim_date", "dim_category", "dim_customer", "fact_transaction", "v_rfm_segments", "v_churn_flags", "v_monthly_trends"]


def report_views(
    spark: SparkSession, wh: dict[str, DataFrame], as_of: _dt.date = AS_OF
) -> None:
    """Publish the warehouse tables and three reports as temporary views.

    ``v_churn_flags`` and ``v_monthly_trends`` are lazy: each query against them
    runs the report over the tables.  Customers are ranked once, here, so
    ``v_rfm_segments`` keeps showing those ranks.
    """
    for name in ("dim_date", "dim_category", "dim_customer", "fact_transaction"):
        wh[name].createOrReplaceTempView(name)
    fact, customers = wh["fact_transaction"], wh["dim_customer"]
    activity = lifecycle.customer_activity(fact, customers, "customer_key")
    scores = rfm.rfm_scores(rfm.rfm_metrics(fact, customers, as_of, "customer_key"), "customer_key")
    rfm.rfm_segments(scores, customers, "customer_key").createOrReplaceTempView("v_rfm_segments")
    lifecycle.churn_flags(activity, customers, as_of, "customer_key").createOrReplaceTempView("v_churn_flags")
    spending.monthly_trends(fact, customers, "customer_key").createOrReplaceTempView("v_monthly_trends")


def run_report_views(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Publish views over the tables a load of ``folder`` builds; rows per view, by SQL."""
    from retailbank.plans.warehouse_jobs import built_tables

    report_views(spark, built_tables(spark, folder), as_of)
    union = " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}" for v in VIEWS)
    return spark.sql(union)


def eda_profile_run(
    spark: SparkSession, extracts: DataFrame, feed: DataFrame, out: str, as_of: _dt.date = AS_OF
) -> DataFrame:
    """The profiling job: profiles of customers, transactions and reports, written under ``out``.

    The reports it profiles come from one pinned customer-month summary,
    as in :func:`reports_for_day`, so the churn report feeding three
    profiles does not re-read the transactions each time.
    """
    txns, customers = warehouse.categorised(feed), warehouse.customer_profile(extracts)
    dim = warehouse.with_customer_keys(customers)
    fact = warehouse.fact_transaction(feed, dim, warehouse.dim_category(spark))
    months_summary = pin(summary.customer_month_summary(txns, customers))
    activity = summary.activity_from_summary(months_summary)
    churn = lifecycle.churn_flags(activity, customers, as_of)
    scores = rfm.rfm_scores(summary.rfm_metrics_from_summary(months_summary, as_of))
    segments = rfm.rfm_segments(scores, customers)
    trends = spending.monthly_trends_from_summary(months_summary)
    profiles = {
        "table_profile": profiling.table_profile(
            [("dim_customer", dim), ("fact_transaction", fact), ("rfm_segments", segments), ("churn_flags", churn)]
        ),
        "missing_values": profiling.missing_values(dim),
        "numeric_summary": profiling.numeric_summary(customers, SUMMARY_COLUMNS),
        "histogram": profiling.histogram(customers, HISTOGRAM_COLUMNS),
        "distribution_markers": profiling.distribution_markers(customers),
        "value_counts": profiling.value_counts(customers, VALUE_COUNT_COLUMNS),
        "churn_status_counts": profiling.value_counts(churn, ["churn_status"]),
        "rfm_segment_counts": profiling.value_counts(segments, ["rfm_segment"]),
        "credit_by_churn": lifecycle.credit_by_churn(churn, customers),
        "monthly_trends": trends,
        "category_spend": spending.category_spend(txns, customers, warehouse.dim_category(spark)),
    }
    written = []
    for name, df in profiles.items():
        target = f"{out.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        written.append(("profile", name, "written", spark.read.parquet(target).count(), target))
    return spark.createDataFrame(written, _RUN_SUMMARY)


def run_eda_profile_run(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Profile ``folder``'s customers, transactions and reports into a fresh folder."""
    return eda_profile_run(
        spark,
        tables.customer_extracts(spark, folder),
        tables.transaction_feed(spark, folder),
        scratch_path(spark, "profiles"),
        as_of,
    )


__all__ = ["eda_profile_run", "report_views", "reporting_run", "reports_for_day", "schemas", "F"]
