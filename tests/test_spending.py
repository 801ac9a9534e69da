"""Spending reports on hand-built rows: sign rule, nulls, exact means, estimates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailbank.operators import cohorts, lifecycle, rfm, spending, warehouse

CUSTOMERS = "customer_id long, segment string"


def _txns(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, txn_date date, category string, amount decimal(12,2)")


def test_month_with_only_a_zero_amount(spark):
    txns = _txns(spark, [(1, dt.date(2024, 5, 5), "Fees", Decimal("0.00"))])
    customers = spark.createDataFrame([(1, "Affluent")], CUSTOMERS)
    r = spending.monthly_trends(txns, customers).first()
    assert (r["total_transactions"], r["spending_transactions"], r["income_transactions"]) == (1, 0, 0)
    assert r["total_spend"] is None and r["avg_transaction_size"] is None and r["total_income_received"] is None


def test_mean_spend_rounds_exactly(spark):
    rows = [(1, dt.date(2024, 5, 5), "Fees", Decimal("-1.01"))] * 10000 + [(2, dt.date(2024, 5, 6), "Fees", Decimal("-1.00"))] * 10001
    txns = _txns(spark, rows)
    customers = spark.createDataFrame([(1, "A"), (2, "B")], CUSTOMERS)
    assert spending.monthly_trends(txns, customers).first()["avg_transaction_size"] == Decimal("1.00")
    cats = warehouse.dim_category(spark)
    r = spending.category_spend(txns, customers, cats).first()
    assert (r["category_name"], r["category_group"], r["transactions"], r["avg_spend"]) == ("Fees", "Spending", 20001, Decimal("1.00"))


def test_income_only_customer_is_in_churn_but_not_rfm(spark):
    txns = _txns(spark, [(1, dt.date(2026, 6, 1), "Payroll", Decimal("100.00")), (2, dt.date(2026, 6, 2), "Dining", Decimal("-3.00"))])
    customers = spark.createDataFrame(
        [(1, "x", "A", "Good", Decimal("1")), (2, "y", "B", "Good", Decimal("1")), (3, "z", "C", "Good", Decimal("1"))],
        "customer_id long, customer_name string, segment string, credit_tier string, annual_income decimal(12,2)",
    )
    churn = {r["customer_id"]: r for r in lifecycle.churn_flags(lifecycle.customer_activity(txns, customers), customers).collect()}
    assert sorted(churn) == [1, 2] and churn[1]["total_spend"] is None
    assert [r["customer_id"] for r in rfm.rfm_metrics(txns, customers).collect()] == [2]


def test_strict_retention_counts_only_busy_months(spark):
    rows = [(1, dt.date(2023, 1, 10), "Fees", Decimal("-1.00"))] + [(1, dt.date(2023, 3, d), "Fees", Decimal("-1.00")) for d in (1, 2, 3)]
    months = cohorts.customer_months(_txns(spark, rows), spark.createDataFrame([(1, "A")], CUSTOMERS))
    plain = sorted(r["month_number"] for r in cohorts.cohort_retention(months).collect())
    strict = sorted(r["month_number"] for r in cohorts.cohort_retention(months, min_txns=3).collect())
    assert plain == [0, 2] and strict == [2]


def test_cohorts_before_the_window_never_move_into_it(spark):
    rows = [(1, dt.date(2022, 1, 5), "Fees", Decimal("-1")), (1, dt.date(2022, 7, 5), "Fees", Decimal("-1")), (2, dt.date(2022, 7, 9), "Fees", Decimal("-1"))]
    months = cohorts.customer_months(_txns(spark, rows), spark.createDataFrame([(1, "A"), (2, "B")], CUSTOMERS))
    got = [(r["cohort_month"], r["month_number"], r["total_customers"]) for r in cohorts.cohort_retention(months).collect()]
    assert got == [(dt.date(2022, 7, 1), 0, 1)]


def test_segment_spend_bounds_are_inclusive(spark):
    rows = [
        (1, dt.date(2024, 12, 31), "Fees", Decimal("-1.00")),
        (1, dt.date(2025, 1, 1), "Fees", Decimal("-2.00")),
        (1, dt.date(2025, 12, 31), "Fees", Decimal("-3.00")),
        (1, dt.date(2025, 6, 1), "Payroll", Decimal("50.00")),
        (2, dt.date(2026, 1, 1), "Fees", Decimal("-7.00")),
    ]
    got = [tuple(r) for r in spending.segment_spend(_txns(spark, rows), spark.createDataFrame([(1, "A"), (2, "B")], CUSTOMERS)).collect()]
    assert got == [("A", 2, Decimal("5.00"))]


def test_approx_active_customers_within_five_percent(spark):
    df = spark.range(0, 60000).select(
        (F.col("id") % 20000).alias("customer_id"),
        F.when(F.col("id") % 2 == 0, F.lit(dt.date(2024, 1, 5))).otherwise(F.lit(dt.date(2024, 2, 5))).alias("txn_date"),
        F.lit("Fees").alias("category"),
        F.lit(Decimal("-1.00")).cast("decimal(12,2)").alias("amount"),
    )
    customers = spark.range(0, 20000).select(F.col("id").alias("customer_id"))
    got = {r["month"]: r for r in spending.approx_monthly_active_customers(df, customers).collect()}
    exact = {r["m"]: r["n"] for r in df.groupBy(F.trunc("txn_date", "month").alias("m")).agg(F.countDistinct("customer_id").alias("n")).collect()}
    for month, r in got.items():
        assert r["total_transactions"] == 30000
        assert abs(r["active_customers"] - exact[month]) <= 0.05 * exact[month]


def test_monthly_segment_spend_adds_up_to_segment_spend(spark):
    rows = [
        (1, dt.date(2025, 1, 1), "Fees", Decimal("-2.50")),
        (1, dt.date(2025, 1, 31), "Dining", Decimal("-1.25")),
        (1, dt.date(2025, 2, 1), "Dining", Decimal("-4.00")),
        (2, dt.date(2025, 2, 14), "Travel", Decimal("-10.00")),
        (2, dt.date(2025, 2, 15), "Payroll", Decimal("500.00")),
        (2, dt.date(2024, 12, 31), "Travel", Decimal("-99.00")),
        (3, dt.date(2025, 3, 3), "Fees", Decimal("-1.00")),
    ]
    txns = _txns(spark, rows)
    customers = spark.createDataFrame([(1, "Affluent"), (2, "Mass Market")], CUSTOMERS)
    monthly = spending.segment_spend_monthly(txns, customers)
    got = {(r["month"], r["segment"]): (r["transactions"], r["total_spend"]) for r in monthly.collect()}
    assert got == {
        (dt.date(2025, 1, 1), "Affluent"): (2, Decimal("3.75")),
        (dt.date(2025, 2, 1), "Affluent"): (1, Decimal("4.00")),
        (dt.date(2025, 2, 1), "Mass Market"): (1, Decimal("10.00")),
    }
    rolled = monthly.groupBy("segment").agg(F.sum("transactions").alias("t"), F.sum("total_spend").alias("s"))
    whole = spending.segment_spend(txns, customers)
    assert sorted(tuple(r) for r in rolled.collect()) == sorted(tuple(r) for r in whole.collect())


def test_churn_by_cohort_splits_the_status_counts(spark):
    rows = [
        (1, dt.date(2026, 1, 5), "Fees", Decimal("-1.00")),
        (1, dt.date(2026, 6, 29), "Payroll", Decimal("9.00")),
        (2, dt.date(2026, 1, 20), "Fees", Decimal("0.00")),
        (3, dt.date(2025, 11, 2), "Dining", Decimal("-3.00")),
        (3, dt.date(2026, 4, 30), "Dining", Decimal("-3.00")),
        (4, dt.date(2026, 5, 20), "Dining", Decimal("-3.00")),
    ]
    txns = _txns(spark, rows)
    customers = spark.createDataFrame(
        [(i, "n", "A", "Good", Decimal("1")) for i in (1, 2, 3, 4)],
        "customer_id long, customer_name string, segment string, credit_tier string, annual_income decimal(12,2)",
    )
    activity = lifecycle.customer_activity(txns, customers)
    got = sorted(tuple(r) for r in lifecycle.churn_by_cohort(activity, dt.date(2026, 6, 30)).collect())
    assert got == [
        (dt.date(2025, 11, 1), "At Risk", 3, 1),
        (dt.date(2026, 1, 1), "Active", 1, 1),
        (dt.date(2026, 1, 1), "Churned", 4, 1),
        (dt.date(2026, 5, 1), "Slipping", 2, 1),
    ]
    counts = lifecycle.churn_status_counts(lifecycle.churn_flags(activity, customers, dt.date(2026, 6, 30)))
    rolled = lifecycle.churn_by_cohort(activity, dt.date(2026, 6, 30)).groupBy("churn_status").agg(
        F.sum("customers").alias("customers")
    )
    assert sorted(tuple(r) for r in rolled.collect()) == sorted(tuple(r) for r in counts.collect())


def test_segment_migration_marks_customers_unscored_before_their_first_spend(spark):
    rows = [
        (1, dt.date(2026, 5, 30), "Dining", Decimal("-5.00")),
        (1, dt.date(2026, 6, 29), "Dining", Decimal("-5.00")),
        (2, dt.date(2026, 6, 10), "Travel", Decimal("-50.00")),
        (3, dt.date(2026, 5, 1), "Payroll", Decimal("100.00")),
        (4, dt.date(2026, 7, 2), "Fees", Decimal("-1.00")),
    ]
    txns = _txns(spark, rows)
    customers = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "customer_id long")
    got = sorted(
        tuple(r) for r in rfm.rfm_segment_migration(txns, customers, dt.date(2026, 5, 31), dt.date(2026, 6, 30)).collect()
    )
    # Day one scores customer 1 alone (bucket 1 of 5 everywhere: R 5, F 1, M 1, total 7).
    # Day two ranks customers 1 and 2: 1 is more recent and more frequent, 2 spent more.
    assert got == [("Potential Loyalists", "Potential Loyalists", 1), ("Unscored", "Potential Loyalists", 1)]
