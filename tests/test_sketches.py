"""Answers from stored monthly sketches against exact ones over the transactions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from retailbank.operators import sketches
from retailbank.plans import reports


def _months(day, count):
    return day.year * 12 + day.month - 1 - count


@pytest.mark.parametrize("copy", ["medium_dir", "odd_dir"])
def test_trailing_years_are_close_to_exact(spark, request, copy):
    folder = request.getfixturevalue(copy)
    txns, customers = reports.report_inputs(spark, folder)
    rows = txns.join(customers, "customer_id", "left_semi").select("customer_id", "txn_date", "amount").toPandas()
    rows["amount"] = pd.to_numeric(rows["amount"])
    place = rows["txn_date"].map(lambda d: _months(d, 0))
    found = {r.month: r for r in reports.run_trailing_year_activity(spark, folder).collect()}
    assert found.keys() == {d.replace(day=1) for d in rows["txn_date"]}
    for month, row in found.items():
        year = rows[(place <= _months(month, 0)) & (place > _months(month, 12))]
        assert row.total_transactions == len(year)
        assert abs(row.active_customers - year["customer_id"].nunique()) <= 0.05 * year["customer_id"].nunique()
        spent = -year["amount"][year["amount"] < 0]
        for name, share in sketches.SHARES.items():
            value = row[name]
            assert (value is None) == spent.empty
            if value is not None:
                value = float(value)
                assert (spent.sub(value).abs() < 1e-9).any()
                assert (spent < value - 1e-9).mean() <= share + 0.02 and (spent <= value + 1e-9).mean() >= share - 0.02


def test_any_period_and_none(spark, small_dir):
    txns, customers = reports.report_inputs(spark, small_dir)
    stored = sketches.month_sketches(txns, customers)
    asked = [("a", dt.date(2023, 2, 1), dt.date(2023, 4, 1)), ("b", dt.date(1999, 1, 1), dt.date(1999, 5, 1))]
    periods = spark.createDataFrame(asked, "period string, first_month date, last_month date")
    (row,) = sketches.activity_in_periods(stored, periods).collect()
    known = txns.join(customers, "customer_id", "left_semi")
    assert (row.period, row.total_transactions) == ("a", known.where("txn_date BETWEEN '2023-02-01' AND '2023-04-30'").count())
    income = sketches.month_sketches(txns.where("amount > 0"), customers)
    assert sketches.activity_in_periods(income, periods).first().p50 is None
    assert sketches.activity_in_periods(sketches.month_sketches(txns.where("false"), customers), periods).isEmpty()
