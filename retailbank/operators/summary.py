"""The customer-month summary: one pass over the transactions for a whole reporting day.

Every customer report reduces transactions to one row per customer, or
per customer and month, before anything else.  The customer-month summary
holds every such per-row aggregate at once: counts and exact sums (in whole
cents) of all, spending and income rows, and the first, last and last
spending dates.  Customer-grain reports roll it up, month-grain reports
roll it up the other way, and cohort retention reads it as it is.

A scheduled run pins the summary once (it is far smaller than the
transactions: at most one row per customer and active month) and derives
all of its reports from it, so the transactions are scanned once instead of
once per report.  Single reports use it too; columns they do not need are
pruned from the aggregate, so they compute nothing extra.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.functions import calendar, exact


def month_sums(txns: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per customer, known or not, and month with at least one transaction.

    Columns: ``key``, ``month`` (first day), ``txn_count``,
    ``first_txn_date``, ``last_txn_date``, ``spend_rows``, ``spend_cents``
    (absolute, null without spending rows), ``last_spend_date``,
    ``income_rows`` and ``income_cents`` (null without income rows).  Below
    zero is spend, above zero income; zero rows count only in ``txn_count``.
    The aggregate is partial on every executor before the shuffle.
    """
    spend = F.col("amount") < 0
    income = F.col("amount") > 0
    return txns.groupBy(key, calendar.month_start(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.count_if(spend).alias("spend_rows"),
        exact.cents_sum(F.when(spend, -F.col("amount"))).alias("spend_cents"),
        F.max(F.when(spend, F.col("txn_date"))).alias("last_spend_date"),
        F.count_if(income).alias("income_rows"),
        exact.cents_sum(F.when(income, F.col("amount"))).alias("income_cents"),
    )


def customer_month_summary(txns: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """:func:`month_sums` of the known customers; they are looked up per customer-month, not per transaction."""
    return month_sums(txns, key).join(customers.select(key), key, "left_semi")


def combined_sums(parts: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per customer and month from several :func:`month_sums` of different transactions."""
    kinds = {"txn_count": F.sum, "first_txn_date": F.min, "last_txn_date": F.max, "spend_rows": F.sum, "spend_cents": F.sum}
    kinds |= {"last_spend_date": F.max, "income_rows": F.sum, "income_cents": F.sum}
    return parts.groupBy(key, "month").agg(*(kind(column).alias(column) for column, kind in kinds.items()))


def activity_from_summary(summary: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customer activity (first and last date, count, spend) rolled up from the summary.

    Same columns and values as :func:`retailbank.operators.lifecycle.customer_activity`.
    """
    return summary.groupBy(key).agg(
        F.min("first_txn_date").alias("first_txn_date"),
        F.max("last_txn_date").alias("last_txn_date"),
        F.sum("txn_count").cast("long").alias("total_transactions"),
        exact.to_money(F.sum("spend_cents")).alias("total_spend"),
    )


def rfm_metrics_from_summary(summary: DataFrame, as_of: _dt.date, key: str = "customer_id") -> DataFrame:
    """RFM metrics of every spending customer rolled up from the summary.

    Same columns and values as :func:`retailbank.operators.rfm.rfm_metrics`.
    """
    spending = summary.filter(F.col("spend_rows") > 0).groupBy(key).agg(
        F.max("last_spend_date").alias("last_txn_date"),
        F.sum("spend_rows").cast("long").alias("frequency"),
        exact.to_money(F.sum("spend_cents")).alias("monetary"),
    )
    return spending.select(
        key,
        "last_txn_date",
        calendar.days_between(F.col("last_txn_date"), F.lit(as_of)).alias("days_since_last_txn"),
        "frequency",
        "monetary",
    )


def months_from_summary(summary: DataFrame, key: str = "customer_id") -> DataFrame:
    """Transaction count per customer-month, the input of cohort retention."""
    return summary.select(key, F.col("month").alias("activity_month"), "txn_count")
