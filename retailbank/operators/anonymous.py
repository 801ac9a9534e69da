"""Groups of similar customers, large enough to be shown without personal data.

All customers start in one group.  A group is cut in two at a value of age, credit
score or income as long as both sides keep enough customers.  Customers with equal
values are one point with a weight.  Groups too large for one task are cut near the
middle by the whole cluster; each of the others is then cut to the end by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.functions import exact
from retailbank.session import pin

_VALUES = ["age", "credit_score", "income"]
_COUNTS = ["customers", "with_loan", "churned"]


def best_cut(points: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray | None:
    """Which points lie below the most even cut that leaves ``least`` on either side; None without any."""
    best, chosen = least - 1, None
    for values in points.T:
        order = np.argsort(values, kind="stable")
        below = np.cumsum(weights[order])[:-1][values[order][1:] > values[order][:-1]]
        smaller = np.minimum(below, weights.sum() - below)
        if len(smaller) and smaller.max() > best:
            best = smaller.max()
            chosen = values <= np.unique(values)[smaller.argmax()]
    return chosen


def _halved(points: DataFrame, least: int) -> DataFrame:
    """``points`` with each group cut at a median that leaves enough customers on either side."""
    middles = points.groupBy("group").agg(*(F.percentile_approx(c, 0.5).alias(f"_{c}") for c in _VALUES))
    sides = [F.col(c) <= F.col(f"_{c}") for c in _VALUES] + [F.col(c) < F.col(f"_{c}") for c in _VALUES]
    placed = points.join(F.broadcast(middles), "group")  # one row per group of many thousand points
    below = placed.groupBy("group").agg(F.sum("customers").alias("_all"), *(F.coalesce(F.sum(F.when(side, F.col("customers"))), F.lit(0)).alias(f"_{i}") for i, side in enumerate(sides)))
    even = F.array_max(F.array(*(F.struct(F.least(F.col(f"_{i}"), F.col("_all") - F.col(f"_{i}")).alias("smaller"), F.lit(i).alias("side")) for i in range(len(sides)))))
    chosen = placed.join(F.broadcast(below.select("group", even.alias("_cut"))), "group")
    side = F.coalesce(*(F.when(F.col("_cut.side") == i, condition) for i, condition in enumerate(sides)))
    half = F.when(F.col("_cut.smaller") >= least, side.cast("string")).otherwise("")
    return chosen.select(F.concat("group", F.substring(half, 1, 1)).alias("group"), *_VALUES, *_COUNTS)


def anonymous_groups(customers: DataFrame, least: int = 10, task_points: int = 200_000) -> DataFrame:
    """One row per group of at least ``least`` of ``customers``, none of which could be cut further.

    ``customers`` holds ``age``, ``credit_score``, ``annual_income``,
    ``has_active_loan`` and ``churned``.  A row has the lowest and highest value of
    the first three among its members, which no other group's ranges all hold,
    and how many customers it has, with a loan, and churned.  Customers lacking one
    of the three values are left out; fewer than ``least`` others give no group.
    """
    whole = customers.where("age IS NOT NULL AND credit_score IS NOT NULL AND annual_income IS NOT NULL")
    points = whole.groupBy(F.col("age").cast("long").alias("age"), F.col("credit_score").cast("long").alias("credit_score"), exact.cents(F.col("annual_income")).alias("income")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("has_active_loan").alias("with_loan"), F.count_if("churned").alias("churned")
    )
    points = pin(points.select(F.lit("g").alias("group"), *_VALUES, *_COUNTS))
    while (points.groupBy("group").count().agg(F.max("count")).first()[0] or 0) > task_points:
        points = pin(_halved(points, least))

    names = [f"{c}_{end}" for c in _VALUES for end in ("from", "to")]

    def cut(group: pa.Table) -> pa.Table:
        places, counts = (np.column_stack([group[c].to_numpy() for c in columns]) for columns in (_VALUES, _COUNTS))
        left, rows = [np.arange(len(places))] if counts[:, 0].sum() >= least else [], []
        while left:
            some = left.pop()
            below = best_cut(places[some], counts[some, 0], least)
            if below is None:
                ends = np.column_stack([places[some].min(axis=0), places[some].max(axis=0)]).ravel()
                rows.append([*ends.tolist(), *counts[some].sum(axis=0).tolist()])
            else:
                left += [some[below], some[~below]]
        return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate([*names, *_COUNTS])})

    groups = points.groupBy("group").applyInArrow(cut, ", ".join(f"{name} long" for name in [*names, *_COUNTS]))
    return groups.select(
        *(F.col(f"{c}_{end}").cast("int").alias(f"{c}_{end}") for c in ("age", "credit_score") for end in ("from", "to")),
        *(exact.to_money(F.col(f"income_{end}"), 12).alias(f"annual_income_{end}") for end in ("from", "to")),
        *_COUNTS,
    )
