"""Column rules on hand-computed edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailbank.functions import calendar, exact, labels


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_credit_tier_cut_points(spark):
    scores = [579, 580, 669, 670, 739, 740, 799, 800, None, 120, 900]
    got = values(spark, [(s,) for s in scores], "s int", labels.credit_tier(F.col("s")))
    assert got == ["Poor", "Fair", "Fair", "Good", "Good", "Very Good", "Very Good", "Exceptional", None, "Poor", "Exceptional"]


def test_income_segment_is_exact_and_null_is_high_net_worth(spark):
    incomes = [Decimal("29999.99"), Decimal("30000.00"), Decimal("75000.00"), Decimal("150000.00"), None]
    got = values(spark, [(i,) for i in incomes], "i decimal(12,2)", labels.income_segment(F.col("i")))
    assert got == ["Mass Market", "Mass Affluent", "Affluent", "High Net Worth", "High Net Worth"]




def test_churn_status(spark):
    days = [-1, 29, 30, 59, 60, 89, 90]
    got = values(spark, [(d,) for d in days], "d int", labels.churn_status(F.col("d")))
    assert got == ["Active", "Active", "Slipping", "Slipping", "At Risk", "At Risk", "Churned"]


def test_completed_months(spark):
    as_of = dt.date(2026, 6, 30)
    rows = [(dt.date(2025, 12, 30),), (dt.date(2025, 12, 31),), (dt.date(2026, 6, 30),), (None,), (dt.date(2026, 7, 31),)]
    got = values(spark, rows, "d date", calendar.completed_months(F.col("d"), F.lit(as_of)))
    assert got == [6, 5, 0, None, -2]


def test_completed_months_matches_day_by_day_rule(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 900, 7)]
    ends = [dt.date(2025, 2, 28), dt.date(2026, 6, 30), dt.date(2024, 3, 31)]
    rows = [(d, e) for d in days for e in ends]
    got = values(spark, rows, "d date, e date", calendar.completed_months(F.col("d"), F.col("e")))
    want = [(e.year - d.year) * 12 + e.month - d.month - (1 if e.day < d.day else 0) for d, e in rows]
    assert got == want


def test_week_and_weekday(spark):
    rows = [(dt.date(2022, 1, 1),), (dt.date(2022, 1, 3),), (dt.date(2024, 12, 31),)]
    df = spark.createDataFrame(rows, "d date")
    got = df.select(calendar.week_of_year_monday(F.col("d")), calendar.day_of_week_monday(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(0, 6), (1, 1), (53, 2)]


def test_week_matches_strftime_over_five_years(spark):
    from retailbank.operators.warehouse import dim_date

    got = {r["full_date"]: (r["week"], r["day_of_week"], r["is_weekend"], r["month_name"], r["day_name"]) for r in dim_date(spark).collect()}
    assert len(got) == 1826
    for d, (week, dow, weekend, month_name, day_name) in got.items():
        assert week == int(d.strftime("%W"))
        assert dow == d.isoweekday()
        assert weekend == (d.isoweekday() >= 6)
        assert month_name == d.strftime("%B") and day_name == d.strftime("%A")


def test_rounded_ratio_avoids_double_rounding(spark):
    # 10,000 spends of 1.01 and 10,001 of 1.00 average 1.004999..., which is 1.00.
    cents = 10000 * 101 + 10001 * 100
    got = values(spark, [(cents, 20001)], "a long, b long", exact.to_money(exact.rounded_ratio(F.col("a"), F.col("b"), 0), 12))
    assert got == [Decimal("1.00")]


def test_rounded_ratio_half_away_from_zero(spark):
    rows = [(100, 16), (1, 2), (3, 2), (-3, 2), (5, 0), (2, 3)]
    got = values(spark, rows, "a long, b long", exact.rounded_ratio(F.col("a"), F.col("b"), 1))
    assert got == [Decimal("6.3"), Decimal("0.5"), Decimal("1.5"), Decimal("-1.5"), None, Decimal("0.7")]


def test_rfm_labels_over_all_score_triples(spark):
    rows = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "r int, f int, m int")
    label = labels.rfm_segment(F.col("r") + F.col("f") + F.col("m"), F.col("r"))
    counts = {row[0]: row[1] for row in df.groupBy(label).count().collect()}
    assert counts == {
        "Champions": 10,
        "Loyal Customers": 43,
        "Potential Loyalists": 52,
        "New Customers": 1,
        "Lost": 16,
        "Needs Attention": 3,
    }


def test_cross_sell_priority_uses_exact_income(spark):
    rows = [(750, Decimal("74999.60")), (750, Decimal("75000.00")), (700, Decimal("50000")), (650, Decimal("30000"))]
    got = values(spark, rows, "s int, i decimal(12,2)", labels.cross_sell_priority(F.col("s"), F.col("i")))
    assert got == [labels.PRIORITY_2, labels.PRIORITY_1, labels.PRIORITY_2, labels.PRIORITY_3]
