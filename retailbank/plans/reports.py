"""Report jobs over the customer extract and the transaction feed.

The transactions a report sees are the feed rows the fact load would keep:
every row, repeats included, whose category is exactly one of the ten
names and whose customer appears in some extract.  The category test is
pushed into the Parquet scan; the customer test is applied after the rows
are aggregated to customer grain.  Customer attributes come from each
customer's earliest extract.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.functions import labels
from retailbank.operators import anonymous, clusters, cohorts, forecast, lifecycle, profiling, rfm, sketches, spending, unusual, warehouse
from retailbank.session import parts_needed, scratch_path
from retailbank.sources import bucketed, tables

AS_OF = schemas.DEFAULT_AS_OF


def report_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Known-category transactions and the customer profiles of ``folder``."""
    txns = warehouse.categorised(tables.transaction_feed(spark, folder))
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return txns, customers


def run_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last transaction date, count and spend of each transacting customer."""
    txns, customers = report_inputs(spark, folder)
    return lifecycle.customer_activity(txns, customers)


def run_churn_flags(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Churn status of every transacting customer, longest idle first."""
    txns, customers = report_inputs(spark, folder)
    activity = lifecycle.activity_by_customer(txns)
    return lifecycle.churn_flags(activity, customers, as_of).orderBy(
        F.desc("days_since_last_txn"), "customer_id"
    )


def run_churn_status_counts(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Transacting customers per churn status."""
    txns, customers = report_inputs(spark, folder)
    churn = lifecycle.churn_flags(lifecycle.activity_by_customer(txns), customers, as_of)
    return lifecycle.churn_status_counts(churn).orderBy(F.desc("customers"), "churn_status")


def run_customer_tenure(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Tenure in completed months and transactions per month of each transacting customer."""
    txns, customers = report_inputs(spark, folder)
    return lifecycle.customer_tenure(lifecycle.activity_by_customer(txns), customers, as_of)


def run_cross_sell(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Loan cross-sell targets, best credit score and income first."""
    txns, customers = report_inputs(spark, folder)
    activity = lifecycle.activity_by_customer(txns)
    return lifecycle.cross_sell(activity, customers, as_of).orderBy(
        F.desc("credit_score"), F.desc("annual_income"), "customer_id"
    )


def run_credit_by_churn(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Mean credit score per churn status, four rows in risk order."""
    txns, customers = report_inputs(spark, folder)
    churn = lifecycle.churn_flags(lifecycle.activity_by_customer(txns), customers, as_of)
    return lifecycle.credit_by_churn(churn, customers).orderBy("status_order")


def run_rfm_metrics(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of each spending customer."""
    txns, customers = report_inputs(spark, folder)
    return rfm.rfm_metrics(txns, customers, as_of)


def run_rfm_scores(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """RFM quintile scores of each spending customer."""
    txns, customers = report_inputs(spark, folder)
    return rfm.rfm_scores(rfm.rfm_metrics(txns, customers, as_of))


def run_rfm_segments(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """RFM segment of each spending customer, highest total score first."""
    txns, customers = report_inputs(spark, folder)
    scores = rfm.rfm_scores(rfm.rfm_metrics(txns, customers, as_of))
    return rfm.rfm_segments(scores, customers).orderBy(F.desc("rfm_total"), "customer_id")


def run_rfm_summary(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customers and share per RFM segment, largest first."""
    txns, customers = report_inputs(spark, folder)
    scores = rfm.rfm_scores(rfm.rfm_metrics(txns, customers, as_of))
    return rfm.rfm_summary(scores).orderBy(F.desc("customers"), "rfm_segment")


def run_rfm_segment_migration(
    spark: SparkSession,
    folder: str,
    earlier: _dt.date = _dt.date(2026, 5, 31),
    later: _dt.date = AS_OF,
) -> DataFrame:
    """Customers per pair of RFM segments a month apart (earlier day, then later day)."""
    txns, customers = report_inputs(spark, folder)
    return rfm.rfm_segment_migration(txns, customers, earlier, later).orderBy("from_segment", "to_segment")


def run_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """First-transaction month of each transacting customer."""
    txns, customers = report_inputs(spark, folder)
    return cohorts.customer_cohorts(txns, customers)


def run_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per first-transaction month."""
    txns, customers = report_inputs(spark, folder)
    return cohorts.cohort_sizes(cohorts.customer_cohorts(txns, customers)).orderBy("cohort_month")


def run_monthly_activity(spark: SparkSession, folder: str, min_txns: int = 1) -> DataFrame:
    """Customer-months with at least ``min_txns`` transactions."""
    txns, customers = report_inputs(spark, folder)
    return cohorts.monthly_activity(cohorts.customer_months(txns, customers), min_txns)


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-month retention of the June 2022 to June 2025 cohorts."""
    txns, customers = report_inputs(spark, folder)
    return cohorts.cohort_retention(cohorts.customer_months(txns, customers)).orderBy(
        "cohort_month", "month_number"
    )


def run_cohort_retention_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Retention counting a month only with three or more transactions."""
    txns, customers = report_inputs(spark, folder)
    return cohorts.cohort_retention(cohorts.customer_months(txns, customers), min_txns=3).orderBy(
        "cohort_month", "month_number"
    )


def run_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, customers, spend and income per calendar month."""
    txns, customers = report_inputs(spark, folder)
    return spending.monthly_trends(txns, customers).orderBy("month")


def run_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per transaction category, largest total first."""
    txns, customers = report_inputs(spark, folder)
    return spending.category_spend(txns, customers, warehouse.dim_category(spark)).orderBy(
        F.desc("total_spend"), "category_name"
    )


def run_segment_spend(
    spark: SparkSession,
    folder: str,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Spend per income segment within a date range, largest total first."""
    txns, customers = report_inputs(spark, folder)
    return spending.segment_spend(txns, customers, start, end).orderBy(F.desc("total_spend"), "segment")


def run_segment_spend_monthly(
    spark: SparkSession,
    folder: str,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Spend per calendar month and income segment within a date range."""
    txns, customers = report_inputs(spark, folder)
    return spending.segment_spend_monthly(txns, customers, start, end).orderBy("month", "segment")


def run_churn_by_cohort(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Customers per first-transaction cohort and churn status, in risk order."""
    txns, customers = report_inputs(spark, folder)
    return lifecycle.churn_by_cohort(lifecycle.customer_activity(txns, customers), as_of).orderBy(
        "cohort_month", "status_order"
    )


def run_approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and estimated distinct customers per month."""
    txns, customers = report_inputs(spark, folder)
    return spending.approx_monthly_active_customers(txns, customers).orderBy("month")


def run_credit_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Credit tier recomputed from the score for every extract row."""
    extracts = tables.customer_extracts(spark, folder)
    return extracts.select(
        "customer_id", "extract_date", "credit_score", labels.credit_tier(F.col("credit_score")).alias("credit_tier")
    )


def run_income_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Income segment of every extract row."""
    extracts = tables.customer_extracts(spark, folder)
    return extracts.select(
        "customer_id", "extract_date", "annual_income", labels.income_segment(F.col("annual_income")).alias("segment")
    )


# Numeric columns of the customer dimension that the profile summarises.
SUMMARY_COLUMNS = ["age", "credit_score", "annual_income", "current_balance", "risk_score"]
# Columns whose distribution the profile draws as a histogram.
HISTOGRAM_COLUMNS = ["age", "credit_score", "annual_income"]
# Text columns whose values the profile counts.
VALUE_COUNT_COLUMNS = ["segment", "account_type", "employment_status"]


def run_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Null count per customer-dimension column that has nulls.

    The surrogate key is never null, so customers are not numbered for this.
    """
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return profiling.missing_values(customers)


def run_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with exact quartiles of the customer numeric columns."""
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return profiling.numeric_summary(customers, SUMMARY_COLUMNS)


def run_approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with approximate quartiles of the customer numeric columns."""
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return profiling.approx_numeric_summary(customers, SUMMARY_COLUMNS)


def run_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-bin histograms of age, credit score and income."""
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return profiling.histogram(customers, HISTOGRAM_COLUMNS).orderBy("column_name", "bin")


def run_distribution_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age, mean credit score and median income of customers."""
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return profiling.distribution_markers(customers)


def run_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment, account type and employment status, largest first."""
    customers = warehouse.customer_profile(tables.customer_extracts(spark, folder))
    return profiling.value_counts(customers, VALUE_COUNT_COLUMNS).orderBy(
        "column_name", F.desc("count"), "value"
    )


def run_unusual_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions far above what the customer usually spends, for fraud review."""
    txns, customers = report_inputs(spark, folder)
    return unusual.unusual_spending(txns, customers)


def run_customer_clusters(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Five groups of spending customers by behaviour, to compare with the fixed segments."""
    return clusters.customer_clusters(run_rfm_metrics(spark, folder, as_of))


#: Days that forecasts are made for: one whose outcome is known, to judge them by, and the reporting day.
FORECAST_DAYS = (AS_OF - _dt.timedelta(91), AS_OF)


def _forecast(make, spark: SparkSession, folder: str) -> DataFrame:
    txns, customers = report_inputs(spark, folder)
    return reduce(DataFrame.unionByName, [make(txns, customers, day, AS_OF) for day in FORECAST_DAYS])


def run_churn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of each active customer to fall silent for 90 days, at two days."""
    return _forecast(forecast.churn_forecast, spark, folder)


def run_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected spending of each customer in the next 90 days, at two days."""
    return _forecast(forecast.spend_forecast, spark, folder)


def trailing_years(months: DataFrame) -> DataFrame:
    """For each ``month``, the period of twelve calendar months that ends with it."""
    return months.select(F.col("month").alias("period"), F.add_months("month", -11).alias("first_month"), F.col("month").alias("last_month"))


def run_trailing_year_activity(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store one sketch row per month under ``path``, and answer the year up to each month from those rows alone."""
    path = path or scratch_path(spark, "month-sketches")
    sketches.month_sketches(*report_inputs(spark, folder)).write.parquet(path)
    stored = spark.read.parquet(path)
    return sketches.activity_in_periods(stored, trailing_years(stored)).withColumnRenamed("period", "month")


def run_anonymous_customer_groups(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Groups of at least ten similar customers, with their loans and churn."""
    txns, customers = report_inputs(spark, folder)
    churn = lifecycle.churn_flags(lifecycle.activity_by_customer(txns), customers, as_of)
    churned = churn.where("churn_status = 'Churned'").select("customer_id", F.lit(True).alias("churned"))
    return anonymous.anonymous_groups(customers.join(churned, "customer_id", "left"))


def run_stored_segment_spend(spark: SparkSession, folder: str, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Segment spend from transactions and customers stored in matching buckets, read without shuffling either.

    Without ``buckets`` there are 16, or more if the transactions need them.
    """
    path, parts = path or scratch_path(spark, "by-customer"), {}
    inputs = report_inputs(spark, folder)
    buckets = buckets or max(16, parts_needed(inputs[0]))
    for name, rows in zip(("transactions", "customers"), inputs):
        bucketed.write_bucketed(rows, f"{path}/{name}", "customer_id", buckets)
        parts[name] = bucketed.read_bucketed(spark, f"{path}/{name}", "customer_id", buckets)
    return spending.segment_spend(parts["transactions"], parts["customers"])
