"""First-transaction cohorts and their month-by-month retention.

A customer's cohort is the month of their first transaction of any sign;
the account opening date is not used.  Retention counts, for each cohort
and each month offset, the cohort's customers active in that month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbank.functions import calendar, exact
from retailbank.operators import summary


def customer_cohorts(txns: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Each transacting customer's cohort month (first day of its first month)."""
    first = txns.groupBy(key).agg(F.min("txn_date").alias("_first"))
    return first.join(customers.select(key), key, "left_semi").select(
        key, calendar.month_start(F.col("_first")).alias("cohort_month")
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Customers per cohort month; months with no customer are absent."""
    return cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def customer_months(txns: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Transaction count of every customer-month with at least one transaction."""
    return summary.months_from_summary(summary.customer_month_summary(txns, customers, key), key)


def monthly_activity(months: DataFrame, min_txns: int = 1) -> DataFrame:
    """Customer-months having at least ``min_txns`` transactions."""
    return months.filter(F.col("txn_count") >= min_txns)


def cohort_retention(
    months: DataFrame,
    first: _dt.date = _dt.date(2022, 6, 1),
    last: _dt.date = _dt.date(2025, 6, 1),
    max_month: int = 12,
    min_txns: int = 1,
    key: str = "customer_id",
) -> DataFrame:
    """Active customers and retention per cohort and month offset.

    ``months`` is :func:`customer_months`.  Cohorts are assigned over all
    months before any window is applied, so customers who started before
    ``first`` never move into a later cohort.  Cohorts from ``first`` to
    ``last`` and offsets 0 to ``max_month`` are kept, bounds included; a
    month counts as active with at least ``min_txns`` transactions, while
    cohort sizes always count every cohort customer.  Cells with nobody
    active are absent.  With ``min_txns`` above 1, month 0 can be below
    100% or missing.
    """
    with_cohort = months.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy(key))
    )
    offset = (
        (F.year("activity_month") - F.year("cohort_month")) * 12
        + F.month("activity_month")
        - F.month("cohort_month")
    ).cast("int")
    grid = (
        with_cohort.filter(F.col("cohort_month").between(F.lit(first), F.lit(last)))
        .withColumn("month_number", offset)
        .filter(F.col("month_number").between(0, max_month))
        .groupBy("cohort_month", "month_number")
        .agg(
            F.count(F.lit(1)).alias("_customers"),
            F.count_if(F.col("txn_count") >= min_txns).alias("active_customers"),
        )
    )
    # Every cohort customer has a row in month 0, so that cell's customer
    # count is the cohort size.  The grid holds at most one row per cohort
    # and offset, so this window is small whatever the input size.
    size = F.max(F.when(F.col("month_number") == 0, F.col("_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        grid.withColumn("total_customers", size)
        .filter(F.col("active_customers") > 0)
        .select(
            "cohort_month",
            "total_customers",
            "month_number",
            "active_customers",
            exact.rounded_ratio(F.col("active_customers") * 100, F.col("total_customers"), 1)
            .cast("decimal(4,1)")
            .alias("retention_pct"),
        )
    )
