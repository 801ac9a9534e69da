"""Recency / frequency / monetary (RFM) scoring and segments.

Only spending rows (amount below zero) count, so a customer who only
receives income is not scored.  Scores are equal-count quintiles over all
scored customers, computed with the distributed ranking in
:mod:`retailbank.operators.ranking` instead of a single-partition window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.functions import calendar, exact, labels
from retailbank.operators.ranking import ntile_by_group

# Segment shown for a customer with no spending row up to a reporting day.
UNSCORED = "Unscored"


def rfm_metrics(
    txns: DataFrame, customers: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF, key: str = "customer_id"
) -> DataFrame:
    """Per customer with a spending row: last spend date, days since, count, total.

    Income and zero rows are ignored, also for recency.  ``monetary`` is
    the exact sum of absolute amounts.
    """
    spending = txns.filter(F.col("amount") < 0).groupBy(key).agg(
        F.max("txn_date").alias("last_txn_date"),
        F.count(F.lit(1)).alias("frequency"),
        exact.to_money(exact.cents_sum(-F.col("amount"))).alias("monetary"),
    )
    return spending.join(customers.select(key), key, "left_semi").select(
        key,
        "last_txn_date",
        calendar.days_between(F.col("last_txn_date"), F.lit(as_of)).alias("days_since_last_txn"),
        "frequency",
        "monetary",
    )


def rfm_scores(metrics: DataFrame, key: str = "customer_id", buckets: int = 5) -> DataFrame:
    """Add R, F and M scores (1 to ``buckets``) and their total.

    F and M are the bucket by frequency and by monetary value ascending; R
    is ``buckets + 1`` minus the bucket by days since the last spend
    ascending, so the most recent customers score highest.  Every order
    breaks ties by the customer key ascending.  The three metrics are
    stacked into one column so a single range shuffle ranks all of them;
    each stacked row carries the customer's metric columns, so the scores
    are assembled without computing ``metrics`` a second time.
    """
    carried = list(metrics.columns)
    stacked = metrics.select(
        *carried,
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("metric"), F.col("days_since_last_txn").cast("decimal(22,2)").alias("value")),
                F.struct(F.lit("f").alias("metric"), F.col("frequency").cast("decimal(22,2)").alias("value")),
                F.struct(F.lit("m").alias("metric"), F.col("monetary").cast("decimal(22,2)").alias("value")),
            )
        ).alias("_m"),
    ).select(*carried, "_m.metric", "_m.value")
    bucketed = ntile_by_group(stacked, "metric", ["value", key], buckets, "bucket")
    # The three rows of a customer hold the same metric columns; max picks that value.
    scores = bucketed.groupBy(key).agg(
        *[F.max(c).alias(c) for c in carried if c != key],
        F.max(F.when(F.col("metric") == "r", buckets + 1 - F.col("bucket"))).cast("int").alias("r_score"),
        F.max(F.when(F.col("metric") == "f", F.col("bucket"))).cast("int").alias("f_score"),
        F.max(F.when(F.col("metric") == "m", F.col("bucket"))).cast("int").alias("m_score"),
    )
    return scores.select(
        *carried,
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
    )


def rfm_segments(scores: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Scored customers with name, income segment, credit tier and RFM label."""
    attrs = customers.select(key, *({"customer_id"} - {key}), "customer_name", "segment", "credit_tier")
    return scores.join(attrs, key).select(
        "customer_id",
        "customer_name",
        "segment",
        "credit_tier",
        "last_txn_date",
        "days_since_last_txn",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
        labels.rfm_segment(F.col("rfm_total"), F.col("r_score")).alias("rfm_segment"),
    )


def rfm_summary(scores: DataFrame) -> DataFrame:
    """Customers per RFM label and each label's share of all scored customers.

    The share is a percentage rounded half away from zero to one place.
    The grand total is a window over the grouped counts, which hold at most
    six rows.
    """
    counts = scores.groupBy(labels.rfm_segment(F.col("rfm_total"), F.col("r_score")).alias("rfm_segment")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "rfm_segment",
        "customers",
        exact.rounded_ratio(F.col("customers") * 100, total, 1).cast("decimal(4,1)").alias("pct"),
    )


def segments_at(
    txns: DataFrame, customers: DataFrame, as_of: _dt.date, key: str = "customer_id"
) -> DataFrame:
    """RFM segment of each customer scored over the rows dated up to ``as_of``.

    Only transactions known at the reporting day count, so the result is
    what :func:`rfm_scores` would have said on that day.
    """
    known = txns.filter(F.col("txn_date") <= F.lit(as_of))
    scores = rfm_scores(rfm_metrics(known, customers, as_of, key), key)
    return scores.select(key, labels.rfm_segment(F.col("rfm_total"), F.col("r_score")).alias("rfm_segment"))


def rfm_segment_migration(
    txns: DataFrame,
    customers: DataFrame,
    earlier: _dt.date,
    later: _dt.date,
    key: str = "customer_id",
) -> DataFrame:
    """Customers per pair of RFM segments at two reporting days.

    Each day is scored separately over its own known rows (equal-count
    quintiles among the customers scored that day).  A customer scored on
    only one of the days has ``Unscored`` on the other; customers scored on
    neither are absent.  Both sides are one row per customer, so the outer
    join between them is customer-sized.
    """
    before = segments_at(txns, customers, earlier, key).withColumnRenamed("rfm_segment", "_from")
    after = segments_at(txns, customers, later, key).withColumnRenamed("rfm_segment", "_to")
    return (
        before.join(after, key, "full_outer")
        .groupBy(
            F.coalesce(F.col("_from"), F.lit(UNSCORED)).alias("from_segment"),
            F.coalesce(F.col("_to"), F.lit(UNSCORED)).alias("to_segment"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )
