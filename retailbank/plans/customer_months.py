"""A customer-month summary on disk, kept current from each batch of transactions alone.

Every batch is reduced to its own sums per customer and month and stored as one
part.  A late posting is just a sum for an old month.  Readers add the parts up.
When a level holds ``FAN_OUT`` parts, they are added up into one part of the
next level, so the number of parts to read grows with the logarithm of the
number of batches, and a row is rewritten as often as there are levels.

With each batch the monthly trends are brought up to date as well: only months
that the batch touches are computed again.  One commit record publishes a batch's
part and its month rows together, and a repeated batch is recognised by its id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank.functions import exact
from retailbank.operators import spending, summary
from retailbank.plans import runs
from retailbank.session import scratch_path
from retailbank.sources import warehouse_store as store

#: Parts of one level that are merged into one of the next.
FAN_OUT = 8

_PARTS, _TRENDS = "customer_months", "monthly_trends"
_SUMS = (
    "customer_id bigint, month date, txn_count bigint, first_txn_date date, last_txn_date date, spend_rows bigint, "
    "spend_cents bigint, last_spend_date date, income_rows bigint, income_cents bigint"
)
_MONTHS = (
    "month date, total_transactions bigint, active_customers bigint, total_spend decimal(22,2), avg_transaction_size decimal(12,2), "
    "total_income_received decimal(22,2), spending_transactions bigint, income_transactions bigint"
)


def _read(spark: SparkSession, root: str, table: str, loads: list[str], schema: str) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root.rstrip('/')}/{table}/load_id={load}" for load in loads))


def _parts(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """Ids of the parts that hold the summary, by level."""
    found: dict[int, list[str]] = {}
    for load in store.visible_loads(spark, root).get(_PARTS, {}):
        level = int(load.split("-")[1]) if load.startswith("level-") else 0
        found.setdefault(level, []).append(load)
    return found


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary of all merged batches, as :func:`retailbank.operators.summary.month_sums` of their transactions."""
    parts = [load for level in _parts(spark, root).values() for load in level]
    return summary.combined_sums(_read(spark, root, _PARTS, parts, _SUMS))


def read_trends(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trends of all merged batches; a few columns and one row a month."""
    return _read(spark, root, _TRENDS, list(store.visible_loads(spark, root).get(_TRENDS, {})), _MONTHS)


def merge_batch(spark: SparkSession, txns: DataFrame, customers: DataFrame, root: str, batch_id: str) -> None:
    """Add a batch of categorised transactions to the summary under ``root``.

    Earlier transactions are not read.  A batch that stopped midway counts for
    nothing and can be repeated; one that is published is left alone.  The
    summary holds every customer; month rows count those in ``customers``.
    """
    if batch_id in store.committed_load_ids(spark, root):
        return
    sums = summary.month_sums(txns).repartitionByRange("month", "customer_id").sortWithinPartitions("month", "customer_id")
    rows = store.write_observed(sums, root, _PARTS, batch_id)["rows"]
    parts = [load for level in _parts(spark, root).values() for load in level]
    stored = _read(spark, root, _PARTS, [*parts, batch_id], _SUMS)
    touched = [row["month"] for row in _read(spark, root, _PARTS, [batch_id], _SUMS).select("month").distinct().collect()]
    changed = summary.combined_sums(stored.where(F.col("month").isin(*touched))).join(customers.select("customer_id"), "customer_id", "left_semi")
    kept = read_trends(spark, root).where(~F.col("month").isin(*touched))
    months = store.write_observed(kept.unionByName(spending.monthly_trends_from_summary(changed)).coalesce(1), root, _TRENDS, batch_id)["rows"]
    earlier = [(load, None) for load in store.visible_loads(spark, root).get(_TRENDS, {})]
    store.commit_load(spark, root, batch_id, {_PARTS: rows, _TRENDS: months}, {_TRENDS: earlier})
    _compact(spark, root)


def _compact(spark: SparkSession, root: str) -> None:
    """Merge the parts of every full level into one part of the next, which takes their place at once."""
    level = 0
    while len(parts := _parts(spark, root).get(level, [])) >= FAN_OUT:
        merged = summary.combined_sums(_read(spark, root, _PARTS, parts, _SUMS)).repartitionByRange("month", "customer_id").sortWithinPartitions("month", "customer_id")
        level += 1
        name = f"level-{level}-{len(store.committed_load_ids(spark, root)):08d}"
        rows = store.write_observed(merged, root, _PARTS, name)["rows"]
        store.commit_load(spark, root, name, {_PARTS: rows}, {_PARTS: [(part, None) for part in parts]})


def write_reports(spark: SparkSession, root: str, customers: DataFrame, as_of: _dt.date, out: str) -> None:
    """Write the day's reports under ``out``, made from the stored summary and the customers alone."""
    known = read_summary(spark, root).join(customers.select("customer_id"), "customer_id", "left_semi")
    for name, report in runs.reports_from_summary(known, customers, as_of).items():
        report.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}/as_of={as_of.isoformat()}")


def customer_months(sums: DataFrame, customers: DataFrame) -> DataFrame:
    """The summary of known customers with amounts in place of cents."""
    return sums.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        "month",
        F.col("txn_count").alias("transactions"),
        "first_txn_date",
        "last_txn_date",
        F.col("spend_rows").alias("spending_transactions"),
        exact.to_money(F.col("spend_cents")).alias("total_spend"),
        "last_spend_date",
        F.col("income_rows").alias("income_transactions"),
        exact.to_money(F.col("income_cents")).alias("total_income"),
    )


def run_refresh_customer_months(
    spark: SparkSession, folder: str, root: str | None = None, split: _dt.datetime = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """Merge the feed rows posted before ``split``, then the later ones; write the reports and return the summary."""
    root = root or scratch_path(spark, "customer-months")
    txns, customers = runs.report_inputs(spark, folder)
    later = F.col("posted_at") >= F.timestamp_seconds(F.lit(int(split.timestamp())))
    for name, rows in (("before", ~later), ("after", later)):
        merge_batch(spark, txns.where(rows), customers, root, f"{name}-{split:%Y-%m-%d}")
    write_reports(spark, root, customers, runs.AS_OF, f"{root}/reports")
    return customer_months(read_summary(spark, root), customers)

