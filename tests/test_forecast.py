"""Forecasts: who is in them, that they ignore later transactions, and how well they do."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailbank.operators import forecast
from retailbank.plans import expected, reports
from tests.conftest import assert_same_rows

_JOBS = {"churn": (reports.run_churn_forecast, forecast.churn_forecast, "churn_probability"), "spend": (reports.run_spend_forecast, forecast.spend_forecast, "expected_spend")}


@pytest.mark.parametrize("name", _JOBS)
@pytest.mark.parametrize("copy", ["small_dir", "odd_dir"])
def test_customers_and_outcomes_equal_sql(spark, request, name, copy):
    job, _, guess = _JOBS[name]
    folder = request.getfixturevalue(copy)
    found = job(spark, folder)
    assert_same_rows(found.drop(guess), folder, expected.statement(f"{name}_outcomes"))
    assert found.where(F.col(guess).isNull() | (F.col(guess) < 0)).isEmpty()


@pytest.mark.parametrize("name", _JOBS)
def test_later_transactions_change_nothing(spark, small_dir, name):
    _, make, guess = _JOBS[name]
    day = dt.date(2026, 3, 31)
    txns, customers = reports.report_inputs(spark, small_dir)
    changed = txns.where((F.col("txn_date") <= F.lit(day)) | (F.col("customer_id") % 2 == 0)).withColumn("amount", F.when(F.col("txn_date") > F.lit(day), F.col("amount") * 3).otherwise(F.col("amount")).cast("decimal(12,2)"))
    one, other = ({r.customer_id: r[guess] for r in make(t, customers, day, day).collect()} for t in (txns, changed))
    assert one.keys() == other.keys() and all(abs(one[c] - other[c]) <= 1e-6 * (1 + abs(one[c])) for c in one)


def _ranked_apart(score, truth):
    """Area under the ROC curve."""
    ranks, hits = score.rank(), truth.sum()
    return (ranks[truth].sum() - hits * (hits + 1) / 2) / (hits * (~truth).sum())


def test_churn_is_told_better_than_by_idle_days(spark, medium_dir):
    found = reports.run_churn_forecast(spark, medium_dir).where("churned IS NOT NULL").toPandas()
    truth = found["churned"].astype(bool)
    assert _ranked_apart(found["churn_probability"], truth) > _ranked_apart(found["days_since_last_txn"], truth)
    assert abs(found["churn_probability"].mean() - truth.mean()) < 0.03


def test_spending_is_told_better_than_by_the_last_quarter(spark, medium_dir):
    found = reports.run_spend_forecast(spark, medium_dir).where("actual_spend IS NOT NULL").drop("as_of").toPandas().apply(pd.to_numeric)
    actual = found["actual_spend"]
    assert (found["expected_spend"] - actual).abs().sum() <= 0.9 * (found["recent_spend"] - actual).abs().sum()
    assert 0.85 <= found["expected_spend"].sum() / actual.sum() <= 1.15


@pytest.mark.parametrize("name", _JOBS)
def test_nothing_to_learn_from(spark, small_dir, name):
    _, make, guess = _JOBS[name]
    txns, customers = reports.report_inputs(spark, small_dir)
    first = txns.agg(F.min("txn_date")).first()[0]
    assert make(txns.where("false"), customers, first, first).isEmpty()
    assert make(txns, customers, first, first).where(F.col(guess).isNull()).isEmpty()
