"""Profiles equal pandas and NumPy on small inputs that include odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd

from retailbank.operators import lifecycle, profiling


def test_numeric_summary_matches_pandas(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, rng.randint(0, 120)]), Decimal(rng.randint(-5000, 900000)) / 100, None) for _ in range(501)]
    df = spark.createDataFrame(rows, "age int, income decimal(12,2), empty int")
    got = {r["column_name"]: r for r in profiling.numeric_summary(df, ["age", "income", "empty"]).collect()}
    pdf = pd.DataFrame([(a, float(i) if i is not None else None) for a, i, _ in rows], columns=["age", "income"], dtype="float64")
    for col in ["age", "income"]:
        s = pdf[col].dropna()
        r = got[col]
        assert r["count"] == len(s)
        for name, want in [("mean", s.mean()), ("std", s.std()), ("min", s.min()), ("max", s.max()),
                           ("p25", s.quantile(0.25)), ("p50", s.quantile(0.5)), ("p75", s.quantile(0.75))]:
            assert math.isclose(r[name], want, rel_tol=1e-9, abs_tol=1e-9), (col, name, r[name], want)
    assert got["empty"]["count"] == 0 and got["empty"]["mean"] is None and got["empty"]["p50"] is None


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    r = profiling.numeric_summary(df, ["v"]).first()
    assert (r["count"], r["mean"], round(r["std"], 2), r["p25"], r["p50"], r["p75"]) == (4, 2.5, 1.29, 1.75, 2.5, 3.25)


def test_quartiles_where_most_rows_share_a_value(spark):
    values = [50_000] * 300 + list(range(1, 80)) + list(range(60_000, 60_040))
    df = spark.createDataFrame([(v,) for v in values], "income long")
    plan = profiling.value_positions(df.selectExpr("'income' AS name", "income"), "name", "income")
    assert plan.count() == len(set(values))
    row = profiling.numeric_summary(df, ["income"]).first()
    s = pd.Series(values)
    assert (row["p25"], row["p50"], row["p75"]) == tuple(s.quantile([0.25, 0.5, 0.75]))


def test_approx_quartiles_are_values_within_rank_bounds(spark):
    values = list(range(0, 20000, 3))
    df = spark.createDataFrame([(v,) for v in values], "v int")
    r = profiling.approx_numeric_summary(df, ["v"]).first()
    n = len(values)
    for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        assert r[name] in set(float(v) for v in values)
        assert abs(values.index(int(r[name])) - p * (n - 1)) <= 0.01 * n


def test_histogram_matches_numpy(spark):
    rng = random.Random(5)
    ages = [rng.randint(18, 85) for _ in range(400)] + [18, 85]
    df = spark.createDataFrame([(a,) for a in ages] + [(None,)], "age int")
    got = profiling.histogram(df, ["age"]).orderBy("bin").collect()
    counts, edges = np.histogram(ages, bins=20)
    assert [r["count"] for r in got] == list(counts)
    assert all(math.isclose(r["lower"], e) for r, e in zip(got, edges[:-1]))
    assert math.isclose(got[-1]["upper"], edges[-1])


def test_histogram_two_values_and_constant_column(spark):
    df = spark.createDataFrame([(18, 50), (85, 50)], "age int, c int")
    rows = profiling.histogram(df, ["age", "c"]).collect()
    age = sorted((r["bin"], r["count"]) for r in rows if r["column_name"] == "age")
    assert len(age) == 20 and age[0] == (0, 1) and age[19] == (19, 1) and sum(c for _, c in age) == 2
    const = {r["bin"]: r for r in rows if r["column_name"] == "c"}
    assert const[10]["count"] == 2 and sum(r["count"] for r in const.values()) == 2
    assert math.isclose(const[0]["lower"], 49.5) and math.isclose(const[19]["upper"], 50.5)


def test_missing_values_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([("", None, 1), ("  ", None, None), ("x", None, 3)], "a string, b int, c int")
    got = sorted(tuple(r) for r in profiling.missing_values(df).collect())
    assert got == [("b", 3), ("c", 1)]
    assert profiling.missing_values(spark.createDataFrame([(1,)], "a int")).count() == 0


def test_value_counts_compare_exactly(spark):
    df = spark.createDataFrame([("Checking",), ("checking",), ("Checking ",), ("Checking",), (None,)], "t string")
    got = sorted(tuple(r) for r in profiling.value_counts(df, ["t"]).collect())
    assert got == [("t", "Checking", 2), ("t", "Checking ", 1), ("t", "checking", 1)]


def test_distribution_markers_median_of_even_count(spark):
    df = spark.createDataFrame(
        [(20, 600, Decimal("10")), (40, None, Decimal("30")), (None, 700, None), (30, 800, Decimal("20")), (50, 500, Decimal("40"))],
        "age int, credit_score int, annual_income decimal(12,2)",
    )
    r = profiling.distribution_markers(df).first()
    assert (r["mean_age"], r["mean_credit_score"], r["median_income"]) == (35.0, 650.0, 25.0)


def test_credit_by_churn_always_four_rows(spark):
    churn = spark.createDataFrame([(1, "Active"), (2, "Active"), (3, "Churned")], "customer_id long, churn_status string")
    customers = spark.createDataFrame([(1, 700), (2, None), (3, 500)], "customer_id long, credit_score int")
    got = [tuple(r) for r in lifecycle.credit_by_churn(churn, customers).orderBy("status_order").collect()]
    assert got == [("Active", 1, 700.0), ("Slipping", 2, None), ("At Risk", 3, None), ("Churned", 4, 500.0)]


def test_table_profile_lists_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1))] * 3, "k int, s string, d date")
    got = [tuple(r) for r in profiling.table_profile([("t", df)]).orderBy("column_position").collect()]
    assert got == [("t", 1, "k", "int", 3, 3), ("t", 2, "s", "string", 3, 3), ("t", 3, "d", "date", 3, 3)]
