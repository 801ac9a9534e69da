"""Spending far above what a customer usually spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbank.functions import exact


def unusual_spending(txns: DataFrame, customers: DataFrame, days: int = 90, least: int = 10, times: int = 10) -> DataFrame:
    """Spending rows of more than ``times`` the customer's mean over the ``days`` before.

    ``txns`` holds transactions with a known category; those of customers
    absent from ``customers`` are left out.  The day itself is not part of the
    mean, which needs at least ``least`` transactions and is compared exactly.

    Transactions are summed to customer-days first, so the window over earlier
    days never holds more rows of a customer than there are days, however many
    transactions they made.  Only days whose largest amount is unusual are
    joined back to the transactions.
    """
    spent = txns.where("amount < 0")
    daily = spent.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        exact.cents_sum(-F.col("amount")).alias("_cents"),
        F.min("amount").alias("_largest"),
    )
    known = daily.join(customers.select("customer_id"), "customer_id", "left_semi")
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    base = known.select(
        "customer_id",
        "txn_date",
        "_largest",
        F.sum("_rows").over(before).alias("base_transactions"),
        F.sum("_cents").over(before).alias("_base_cents"),
    )

    def unusual(amount: str):
        # Decimals, as a product of cents and a count can pass 64 bits.
        cents, rows, total = (
            c.cast("decimal(18,0)") for c in (exact.cents(-F.col(amount)), F.col("base_transactions"), F.col("_base_cents"))
        )
        return (F.col("base_transactions") >= least) & (cents * rows > total * F.lit(times).cast("decimal(18,0)"))

    return (
        spent.join(base.where(unusual("_largest")).drop("_largest"), ["customer_id", "txn_date"])
        .where(unusual("amount"))
        .select(
            "transaction_id",
            "customer_id",
            "txn_date",
            "category",
            "amount",
            "base_transactions",
            exact.to_money(F.col("_base_cents")).alias("base_spend"),
        )
    )
