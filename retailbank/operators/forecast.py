"""Forecasts per customer, learned from how customers went on after earlier days.

For a reporting day, each customer is described by their transactions up to it.
The same description as of some earlier days, with what happened in the days that
followed, is what the models learn from.  Those following days all lie before
the reporting day, so a forecast never rests on anything later.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailbank.functions import exact
from retailbank.session import pin

#: Days that a forecast looks ahead.
HORIZON = 90
#: Earlier days to learn from, and the days between them.
PAST_DAYS, APART = 6, 30
_WINDOWS = (30, 90, 180, 365)


def _described(day: _dt.date) -> dict[str, Column]:
    """Aggregates of a customer's transactions up to ``day``, and in the days after it."""
    age = F.datediff(F.lit(day), "txn_date")
    spent = -F.col("amount")
    found = {
        "idle": F.min(F.when(age >= 0, age)),
        "known": F.max(age),
        "later_rows": F.count_if(age.between(-HORIZON, -1)),
        "later_spend": exact.cents_sum(F.when(age.between(-HORIZON, -1) & (spent > 0), spent)),
    }
    for days in _WINDOWS:
        recent = age.between(0, days - 1)
        found[f"rows_{days}"] = F.count_if(recent)
        found[f"spend_{days}"] = exact.cents_sum(F.when(recent & (spent > 0), spent))
        found[f"spendings_{days}"] = F.count_if(recent & (spent > 0))
    return found


def customer_snapshots(txns: DataFrame, customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Customers as they were on ``as_of`` and on ``PAST_DAYS`` earlier days: one row per ``day`` and ``customer_id``.

    ``idle`` is the days since the last transaction, null before the first;
    ``rows_90`` and the like count the last days' transactions, in whole cents
    where they are sums.  ``later_`` columns tell of the ``HORIZON`` days after
    the day.  All come from one pass over the transactions, which are summed per
    customer before anything is joined.
    """
    days = [as_of] + [as_of - _dt.timedelta(HORIZON + APART * i) for i in range(PAST_DAYS)]
    columns = {f"{name}_at{i}": value for i, day in enumerate(days) for name, value in _described(day).items()}
    wide = txns.groupBy("customer_id").agg(*(value.alias(name) for name, value in columns.items()))
    rows = [F.struct(F.lit(day).alias("day"), *(F.col(f"{name}_at{i}").alias(name) for name in _described(day))) for i, day in enumerate(days)]
    known = wide.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.select("customer_id", F.explode(F.array(*rows)).alias("_at")).select("customer_id", "_at.*")


def _features() -> dict[str, Column]:
    """What the models see of a snapshot, on scales where a straight line fits."""
    seen = F.least(F.col("known") + 1, F.lit(365))
    rate = (F.col("rows_365") + 0.5) / seen
    found = {
        "f_idle": F.log1p("idle"),
        "f_known": F.log1p("known"),
        "f_rate": F.log(rate),
        "f_missed": F.sqrt(F.col("idle") * rate),
        "f_none": F.exp(-rate * HORIZON),
    }
    return found | {f"f_rows_{days}": F.log1p(f"rows_{days}") for days in _WINDOWS}


def churn_forecast(txns: DataFrame, customers: DataFrame, as_of: _dt.date, known_through: _dt.date) -> DataFrame:
    """Chance that each customer active on ``as_of`` has no transaction in the ``HORIZON`` days after it.

    One row per customer whose last transaction up to ``as_of`` is less than
    ``HORIZON`` days old: ``as_of``, ``customer_id``, ``days_since_last_txn``,
    ``churn_probability`` and ``churned``, what really happened, which is null if
    those days end after ``known_through``.  With no earlier active customers to
    learn from, the chance is a half.
    """
    features = _features()
    active = customer_snapshots(txns, customers, as_of).where(F.col("idle") < HORIZON)
    rows = pin(active.select("day", "customer_id", "idle", (F.col("later_rows") == 0).cast("double").alias("churned"), *(v.alias(n) for n, v in features.items())))
    past, now = rows.where(F.col("day") < F.lit(as_of)), rows.where(F.col("day") == F.lit(as_of))
    if past.isEmpty():
        chance = F.lit(0.5)
    else:
        seen = VectorAssembler(inputCols=list(features), outputCol="_seen").transform(past)
        fit = LogisticRegression(featuresCol="_seen", labelCol="churned", regParam=1e-4, maxIter=100).fit(seen)
        odds = sum((F.col(n) * weight for n, weight in zip(features, fit.coefficients.toArray().tolist())), F.lit(fit.intercept))
        chance = 1 / (1 + F.exp(-odds))
    happened = F.col("churned") == 1 if as_of + _dt.timedelta(HORIZON) <= known_through else F.lit(None).cast("boolean")
    return now.select(F.lit(as_of).alias("as_of"), "customer_id", F.col("idle").alias("days_since_last_txn"), chance.alias("churn_probability"), happened.alias("churned"))


def spend_forecast(txns: DataFrame, customers: DataFrame, as_of: _dt.date, known_through: _dt.date) -> DataFrame:
    """What each customer will spend in the ``HORIZON`` days after ``as_of``.

    One row per customer with spending in the 365 days up to ``as_of``:
    ``as_of``, ``customer_id``, ``recent_spend`` of the last ``HORIZON`` days,
    ``expected_spend`` and ``actual_spend``, which is null if those days end after
    ``known_through``.

    The forecast is a mix of the customer's usual spending over several periods.
    The mix is fitted to earlier days by a loss that single large amounts hardly
    move, and then scaled to their total.  Without earlier days to learn from, it
    is the last year's average.
    """
    usual = {f"f_{days}": F.coalesce(f"spend_{days}", F.lit(0)) * (HORIZON / 100 / days) for days in _WINDOWS}
    usual |= {"f_young": F.coalesce("spend_365", F.lit(0)) * (HORIZON / 100) / F.greatest(F.least(F.col("known") + 1, F.lit(365)), F.lit(HORIZON))}
    silent = F.col("idle") * F.col("rows_365") / F.greatest(F.least(F.col("known") + 1, F.lit(365)), F.lit(HORIZON))
    usual |= {"f_silent": usual["f_365"] * F.least(F.log1p(silent), F.lit(4.0)), "f_gone": F.when(silent > 5, usual["f_365"]).otherwise(0.0)}
    spending = customer_snapshots(txns, customers, as_of).where("spendings_365 > 0")
    rows = pin(spending.select("day", "customer_id", "spend_90", "later_spend", (F.coalesce("later_spend", F.lit(0)) / 100).alias("actual"), *(v.alias(n) for n, v in usual.items())))
    past, now = rows.where(F.col("day") < F.lit(as_of)), rows.where(F.col("day") == F.lit(as_of))
    expected = F.col("f_365")
    if not past.isEmpty():
        # Relative to a customer's own scale, so that the largest spenders do not decide the mix alone.
        scale = F.greatest("f_365", F.lit(1.0))
        shares = VectorAssembler(inputCols=list(usual), outputCol="_seen").transform(past.withColumns({n: F.col(n) / scale for n in usual} | {"_share": F.col("actual") / scale}))
        fit = LinearRegression(featuresCol="_seen", labelCol="_share", loss="huber", regParam=1e-3, maxIter=100).fit(shares)
        mix = sum((F.col(n) * weight for n, weight in zip(usual, fit.coefficients.toArray().tolist())), scale * fit.intercept)
        mix = F.greatest(mix, F.lit(0.0))
        totals = past.agg(F.sum("actual").alias("actual"), F.sum(mix).alias("mixed")).first()
        expected = mix * (totals["actual"] / totals["mixed"] if totals["mixed"] else 1.0)
    cents = lambda c: exact.to_money(F.coalesce(c, F.lit(0)))
    happened = cents("later_spend") if as_of + _dt.timedelta(HORIZON) <= known_through else F.lit(None).cast("decimal(22,2)")
    return now.select(F.lit(as_of).alias("as_of"), "customer_id", cents("spend_90").alias("recent_spend"), expected.alias("expected_spend"), happened.alias("actual_spend"))
