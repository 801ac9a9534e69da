"""Spending reports: monthly trends, category spend and segment spend.

Amounts follow one sign rule: below zero is spend, above zero is income,
zero is neither but still counts as a transaction.  The category group
plays no part, so negative transfers and cash withdrawals are spend.
Sums are exact: rows are summed as whole cents and shown as decimals;
means are rounded half away from zero from whole cents.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.functions import calendar, exact
from retailbank.operators import summary



def _spend():
    return F.col("amount") < 0


def _income():
    return F.col("amount") > 0


def _mean_amount(total_cents: str, count: str):
    return exact.to_money(exact.rounded_ratio(F.col(total_cents), F.col(count), 0), 12)


def monthly_trends(txns: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per calendar month: volume, distinct customers, spend, mean spend and income.

    Rows are first summed per customer-month (the customer-month summary),
    which is also the grain the distinct-customer count needs; the
    customer check is applied at that grain, and a second aggregate rolls
    the rows up to months.
    """
    return monthly_trends_from_summary(summary.customer_month_summary(txns, customers, key))


def monthly_trends_from_summary(customer_months: DataFrame) -> DataFrame:
    """Monthly trends rolled up from a customer-month summary.

    Sums and the mean are null and counts 0 when no row qualifies.  Months
    without transactions are absent.
    """
    monthly = customer_months.groupBy("month").agg(
        F.sum("txn_count").cast("long").alias("total_transactions"),
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("spend_cents").alias("_spend_cents"),
        F.sum("income_cents").alias("_income_cents"),
        F.sum("spend_rows").cast("long").alias("spending_transactions"),
        F.sum("income_rows").cast("long").alias("income_transactions"),
    )
    return monthly.select(
        "month",
        "total_transactions",
        "active_customers",
        exact.to_money(F.col("_spend_cents")).alias("total_spend"),
        _mean_amount("_spend_cents", "spending_transactions").alias("avg_transaction_size"),
        exact.to_money(F.col("_income_cents")).alias("total_income_received"),
        "spending_transactions",
        "income_transactions",
    )


def category_spend(
    txns: DataFrame, customers: DataFrame, categories: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Per category, over spending rows: count, exact total and rounded mean.

    ``txns`` identifies categories either by ``category_key`` (fact rows)
    or by ``category`` name (feed rows).  The ten-row category dimension is
    broadcast.
    """
    by = "category_key" if "category_key" in txns.columns else "category"
    per_customer = txns.filter(_spend()).groupBy(by, key).agg(
        F.count(F.lit(1)).alias("_rows"), exact.cents_sum(-F.col("amount")).alias("_spend")
    )
    known = per_customer.join(customers.select(key), key, "left_semi")
    totals = known.groupBy(by).agg(
        F.sum("_rows").cast("long").alias("transactions"),
        F.sum("_spend").alias("_spend_cents"),
    )
    dim = categories.select("category_key", "category_name", "category_group")
    if by == "category":
        dim = dim.withColumnRenamed("category_name", "category").withColumn("category_name", F.col("category"))
    return totals.join(F.broadcast(dim), by).select(
        "category_name",
        "category_group",
        "transactions",
        exact.to_money(F.col("_spend_cents")).alias("total_spend"),
        _mean_amount("_spend_cents", "transactions").alias("avg_spend"),
    )


def _spend_between(txns: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Spending rows dated ``start`` to ``end`` inclusive, pruned at the scan.

    The date range and the sign test reach the Parquet scan as pushed
    filters; when the rows carry the ``txn_month`` partition column, the
    matching month predicate is added so whole month folders are skipped.
    """
    rows = txns.filter(_spend() & F.col("txn_date").between(F.lit(start), F.lit(end)))
    if "txn_month" in txns.columns:
        rows = rows.filter(
            F.col("txn_month").between(F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month"))
        )
    return rows


def segment_spend(
    txns: DataFrame,
    customers: DataFrame,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = _dt.date(2025, 12, 31),
    key: str = "customer_id",
) -> DataFrame:
    """Spend per customer income segment between ``start`` and ``end`` inclusive.

    Rows are summed per customer before the segment is joined, so the join
    is customer-sized.
    """
    per_customer = _spend_between(txns, start, end).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), exact.cents_sum(-F.col("amount")).alias("_spend")
    )
    return (
        per_customer.join(customers.select(key, "segment"), key)
        .groupBy("segment")
        .agg(
            F.sum("_rows").cast("long").alias("transactions"),
            exact.to_money(F.sum("_spend")).alias("total_spend"),
        )
    )


def segment_spend_monthly(
    txns: DataFrame,
    customers: DataFrame,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = _dt.date(2025, 12, 31),
    key: str = "customer_id",
) -> DataFrame:
    """Segment spend broken down by calendar month of the transaction date.

    Same rows as :func:`segment_spend`; rows are summed per customer-month
    before the segment is joined, and a month or segment without spending
    is absent.  Summing a segment's rows over the months gives
    :func:`segment_spend`.
    """
    per_customer = (
        _spend_between(txns, start, end)
        .groupBy(key, calendar.month_start(F.col("txn_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("_rows"), exact.cents_sum(-F.col("amount")).alias("_spend"))
    )
    return (
        per_customer.join(customers.select(key, "segment"), key)
        .groupBy("month", "segment")
        .agg(
            F.sum("_rows").cast("long").alias("transactions"),
            exact.to_money(F.sum("_spend")).alias("total_spend"),
        )
    )


def approx_monthly_active_customers(
    txns: DataFrame,
    customers: DataFrame,
    key: str = "customer_id",
    relative_sd: float = 0.01,
) -> DataFrame:
    """Per month: exact transaction count and an estimate of distinct customers.

    The estimate is a HyperLogLog++ sketch per month (standard error
    ``relative_sd``), merged across executors without shuffling
    customer-month rows; it depends only on the input, not on partitioning.
    """
    ids = customers.select(key)
    return (
        txns.join(ids, key, "left_semi")
        .groupBy(calendar.month_start(F.col("txn_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.approx_count_distinct(key, relative_sd).cast("long").alias("active_customers"),
        )
    )
