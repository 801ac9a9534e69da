"""Small monthly summaries that answer questions about any run of months.

Distinct customers and quantiles cannot be added up, but sketches of them can be
merged: a HyperLogLog sketch of the customers and a quantile sketch of the
amounts spent.  Both have a fixed greatest size, however many rows a month has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.functions import calendar, exact

#: Precision of the sketches: a standard error of 0.8% of customers, and ranks within about 0.7%.
_CUSTOMER_BITS, _AMOUNTS = 14, 400
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def month_sketches(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per month with transactions of known customers.

    ``transactions`` and ``spendings`` are exact counts, ``customers`` and
    ``amounts`` the sketches.
    """
    known = txns.join(customers.select("customer_id"), "customer_id", "left_semi")
    spent = F.when(F.col("amount") < 0, exact.cents(-F.col("amount")))
    return known.groupBy(calendar.month_start(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(spent).alias("spendings"),
        F.hll_sketch_agg("customer_id", _CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_bigint(spent, _AMOUNTS).alias("amounts"),
    )


def activity_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Activity in each of ``periods`` (``period``, ``first_month``, ``last_month``), answered from the sketches.

    ``total_transactions`` is exact, ``active_customers`` an estimate, and ``p25``,
    ``p50`` and ``p75`` are amounts spent close to these quartiles, null without
    spending.  Periods without any transaction are absent.
    """
    within = F.col("month").between(F.col("first_month"), F.col("last_month"))
    merged = F.broadcast(periods).join(sketches, within).groupBy("period").agg(  # one row per period asked for
        F.sum("transactions").alias("total_transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
        F.sum("spendings").alias("_spendings"),
        F.kll_merge_agg_bigint("amounts").alias("_amounts"),
    )
    quartiles = {
        name: exact.to_money(F.when(F.col("_spendings") > 0, F.kll_sketch_get_quantile_bigint("_amounts", F.lit(share))), 12)
        for name, share in SHARES.items()
    }
    return merged.withColumns(quartiles).drop("_spendings", "_amounts")
