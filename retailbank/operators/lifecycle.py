"""Customer lifecycle reports: activity, churn status, tenure and cross-sell.

Every report aggregates transactions to one row per customer first (a hash
aggregate with map-side partial aggregation, so a customer holding a large
share of all rows is pre-summed on every executor) and only then joins
customer attributes.  The joins are therefore customer-grain, never
transaction-grain.

``txns`` holds transactions with a known category (see
:func:`retailbank.operators.warehouse.categorised`) and a customer column
named by ``key``; ``customers`` holds one row per customer with that
column, ``customer_id`` and the profile columns.  A transaction whose
customer is not in ``customers`` drops out at the customer-grain join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailbank import schemas
from retailbank.functions import calendar, exact, labels
from retailbank.sources.literal import literal_table


def activity_by_customer(txns: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer, over rows of every sign: first and last date, count, spend.

    ``total_spend`` is the exact sum of absolute amounts of rows below zero,
    null (not 0) for a customer without spending rows.  Customers are not
    checked; the reports that join their attributes drop unknown ones there.
    """
    return txns.groupBy(key).agg(
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.count(F.lit(1)).alias("total_transactions"),
        exact.to_money(exact.cents_sum(F.when(F.col("amount") < 0, -F.col("amount")))).alias("total_spend"),
    )


def customer_activity(txns: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """:func:`activity_by_customer` of the known customers."""
    return activity_by_customer(txns, key).join(customers.select(key), key, "left_semi")


def churn_flags(
    activity: DataFrame,
    customers: DataFrame,
    as_of: _dt.date = schemas.DEFAULT_AS_OF,
    key: str = "customer_id",
    thresholds: tuple[int, int, int] = (30, 60, 90),
) -> DataFrame:
    """Churn status of every transacting customer at ``as_of``.

    Days since the last transaction of any sign: at least 90 Churned, at
    least 60 At Risk, at least 30 Slipping, otherwise Active.  ``as_of``
    replaces the clock; it does not filter rows, so activity dated after it
    gives negative days and Active.  Customers without transactions are
    absent rather than Churned.
    """
    days = calendar.days_between(F.col("last_txn_date"), F.lit(as_of))
    attrs = customers.select(key, *({"customer_id"} - {key}), "customer_name", "segment", "credit_tier", "annual_income")
    return activity.join(attrs, key).select(
        "customer_id",
        "customer_name",
        "segment",
        "credit_tier",
        "annual_income",
        "last_txn_date",
        days.alias("days_since_last_txn"),
        "total_transactions",
        "total_spend",
        labels.churn_status(days, thresholds).alias("churn_status"),
    )


def churn_status_counts(churn: DataFrame) -> DataFrame:
    """Customers per churn status held by at least one customer."""
    return churn.groupBy("churn_status").agg(F.count(F.lit(1)).alias("customers"))


def churn_by_cohort(
    activity: DataFrame,
    as_of: _dt.date = schemas.DEFAULT_AS_OF,
    thresholds: tuple[int, int, int] = (30, 60, 90),
) -> DataFrame:
    """Transacting customers per first-transaction cohort and churn status.

    ``activity`` is :func:`customer_activity`: the cohort is the month of
    the first transaction and the status follows :func:`churn_flags` from
    the last one, so both come from the same per-customer row and no join
    is needed.  ``status_order`` runs 1 (Active) to 4 (Churned); a status
    no cohort customer holds is absent.
    """
    days = calendar.days_between(F.col("last_txn_date"), F.lit(as_of))
    order = F.array_position(F.array(*[F.lit(s) for s in schemas.CHURN_STATUSES]), F.col("churn_status"))
    return (
        activity.groupBy(
            calendar.month_start(F.col("first_txn_date")).alias("cohort_month"),
            labels.churn_status(days, thresholds).alias("churn_status"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("cohort_month", "churn_status", order.cast("int").alias("status_order"), "customers")
    )


def customer_tenure(
    activity: DataFrame, customers: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF, key: str = "customer_id"
) -> DataFrame:
    """Completed months since account opening and lifetime transactions per month.

    ``avg_monthly_transactions`` divides the transaction count by the
    tenure, at least 1 (also when the opening date is missing), rounded
    half away from zero to one place.
    """
    tenure = calendar.completed_months(F.col("account_created_date"), F.lit(as_of))
    per_month = exact.rounded_ratio(
        F.col("total_transactions"), F.greatest(F.col("tenure_months"), F.lit(1)).cast("long"), 1
    )
    attrs = customers.select(key, *({"customer_id"} - {key}), "account_created_date")
    return (
        activity.join(attrs, key)
        .select("customer_id", "account_created_date", tenure.alias("tenure_months"), "total_transactions")
        .withColumn("avg_monthly_transactions", per_month.cast("decimal(12,1)"))
    )


def cross_sell(
    activity: DataFrame,
    customers: DataFrame,
    as_of: _dt.date = schemas.DEFAULT_AS_OF,
    key: str = "customer_id",
    min_score: int = 650,
    min_income: int = 30000,
    min_tenure: int = 6,
) -> DataFrame:
    """Loan cross-sell targets with a priority label.

    Keeps Active customers with no loan, a credit score of at least 650, an
    income of at least 30,000 and at least six completed months of tenure;
    a null in any of these excludes the customer.  The priority uses the
    exact income; the income is then shown rounded half away from zero to
    a whole number.
    """
    days = calendar.days_between(F.col("last_txn_date"), F.lit(as_of))
    tenure = calendar.completed_months(F.col("account_created_date"), F.lit(as_of))
    attrs = customers.select(
        key,
        *({"customer_id"} - {key}),
        "customer_name",
        "credit_score",
        "credit_tier",
        "annual_income",
        "segment",
        "has_active_loan",
        "account_created_date",
    )
    joined = activity.join(attrs, key).select(
        "*",
        labels.churn_status(days).alias("status"),
        tenure.alias("tenure_months"),
    )
    eligible = joined.filter(
        (F.col("has_active_loan") == F.lit(False))
        & (F.col("credit_score") >= min_score)
        & (F.col("annual_income") >= min_income)
        & (F.col("status") == "Active")
        & (F.col("tenure_months") >= min_tenure)
    )
    per_month = exact.rounded_ratio(
        F.col("total_transactions"), F.greatest(F.col("tenure_months"), F.lit(1)).cast("long"), 1
    )
    return eligible.select(
        "customer_id",
        "customer_name",
        "credit_score",
        "credit_tier",
        F.round(F.col("annual_income"), 0).cast("decimal(12,0)").alias("annual_income"),
        "segment",
        "tenure_months",
        per_month.cast("decimal(12,1)").alias("avg_monthly_transactions"),
        "status",
        labels.cross_sell_priority(F.col("credit_score"), F.col("annual_income")).alias("cross_sell_priority"),
    )


def credit_by_churn(churn: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean credit score per churn status: always four rows in risk order.

    A status no customer holds, or whose customers all lack a score, has a
    null mean.  The status list is a four-row literal, so the final join is
    bounded whatever the data size.
    """
    means = (
        churn.select("customer_id", "churn_status")
        .join(customers.select("customer_id", "credit_score"), "customer_id")
        .groupBy("churn_status")
        .agg(F.avg(F.col("credit_score").cast("double")).alias("mean_credit_score"))
    )
    statuses = literal_table(
        churn.sparkSession,
        [(s, i + 1) for i, s in enumerate(schemas.CHURN_STATUSES)],
        T.StructType([T.StructField("churn_status", T.StringType()), T.StructField("status_order", T.IntegerType())]),
    )
    return statuses.join(F.broadcast(means), "churn_status", "left").select(
        "churn_status", "status_order", "mean_credit_score"
    )
