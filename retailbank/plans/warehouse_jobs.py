"""Warehouse jobs over the bank's raw tables: build, check, load, export.

Jobs that write take their output location from the caller; when run by
table folder alone they write into a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.operators import constraints, lifecycle, profiling, rfm, warehouse
from retailbank.plans import load
from retailbank.plans.reports import AS_OF, report_inputs
from retailbank.session import scratch_path
from retailbank.sources import csv_files, tables
from retailbank.sources import warehouse_store as store


def built_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four warehouse tables a load of ``folder`` would build."""
    extracts = tables.customer_extracts(spark, folder)
    feed = tables.transaction_feed(spark, folder)
    customers = warehouse.dim_customer(extracts)
    categories = warehouse.dim_category(spark)
    return {
        "dim_date": warehouse.dim_date(spark),
        "dim_category": categories,
        "dim_customer": customers,
        "fact_transaction": warehouse.fact_transaction(feed, customers, categories),
    }


def run_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: earliest extract per customer, keyed by id order."""
    return warehouse.dim_customer(tables.customer_extracts(spark, folder))


def run_fact_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact with surrogate keys."""
    return built_tables(spark, folder)["fact_transaction"]


def run_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows the fact load keeps and skips."""
    return warehouse.load_audit(tables.transaction_feed(spark, folder), tables.customer_extracts(spark, folder))


def run_skipped_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows the fact load skips, with the reason."""
    return warehouse.skipped_transactions(
        tables.transaction_feed(spark, folder), tables.customer_extracts(spark, folder)
    )


def run_dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """First posted feed row per transaction id."""
    return warehouse.dedupe_transactions(tables.transaction_feed(spark, folder))


def run_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the tables a load of ``folder`` would write."""
    return constraints.constraint_check(built_tables(spark, folder)).orderBy("table_name", "constraint_name")


def run_load_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load ``folder`` into an empty warehouse; rows built and written per table."""
    root = root or scratch_path(spark, "warehouse")
    return load.load_warehouse(
        spark,
        tables.customer_extracts(spark, folder),
        tables.transaction_feed(spark, folder),
        root,
    )


def run_warehouse_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows and columns of each declared warehouse table before and after a load."""
    root = root or scratch_path(spark, "warehouse")
    before = store.warehouse_tables(spark, root)
    summary = {name: (df.count(), len(df.columns)) for name, df in before.items()}
    run_load_warehouse(spark, folder, root).collect()
    after = store.warehouse_tables(spark, root)
    rows = [(name, cols, n, after[name].count()) for name, (n, cols) in summary.items()]
    return spark.createDataFrame(rows, "table_name string, columns int, rows_before bigint, rows_after bigint")


def run_write_fact_clustered(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by month and sorted by date and amount; read it back."""
    path = path or scratch_path(spark, "fact-clustered")
    store.write_fact_clustered(built_tables(spark, folder)["fact_transaction"], path)
    return store.read_fact_clustered(spark, path)


def run_incremental_customer_load(
    spark: SparkSession, folder: str, root: str | None = None, split: _dt.date = _dt.date(2025, 1, 1)
) -> DataFrame:
    """Customer dimension of extracts before ``split``, then merged with the later ones."""
    root = root or scratch_path(spark, "warehouse")
    extracts = tables.customer_extracts(spark, folder)
    for part in (extracts.filter(F.col("extract_date") < F.lit(split)), extracts.filter(F.col("extract_date") >= F.lit(split))):
        load.load_warehouse(spark, part, None, root, validate_rules=False, with_calendar=False).collect()
    return store.read_table(spark, root, "dim_customer")


def run_incremental_fact_append(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    split: _dt.datetime = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc),
) -> DataFrame:
    """Fact of rows posted before ``split``, then the later rows appended once."""
    root = root or scratch_path(spark, "warehouse")
    extracts = tables.customer_extracts(spark, folder)
    feed = tables.transaction_feed(spark, folder)
    cut = F.timestamp_seconds(F.lit(int(split.timestamp())))
    load.load_warehouse(
        spark, extracts, feed.filter(F.col("posted_at") < cut), root, validate_rules=False
    ).collect()
    load.load_warehouse(
        spark, None, feed.filter(F.col("posted_at") >= cut), root,
        validate_rules=False, with_calendar=False,
    ).collect()
    return store.read_table(spark, root, "fact_transaction").drop("txn_month")


def run_export_customer_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the customer extract as CSV and read it back as text."""
    path = path or scratch_path(spark, "customers-csv")
    extracts = tables.customer_extracts(spark, folder)
    csv_files.write_csv(extracts, path)
    return csv_files.read_csv_text(spark, path, extracts.columns)


def run_table_profile(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Row count, column count and column types of the customer and fact tables
    and the RFM and churn reports."""
    built = built_tables(spark, folder)
    txns, customers = report_inputs(spark, folder)
    metrics = rfm.rfm_metrics(txns, customers, as_of)
    unranked = rfm.rfm_scores(metrics.where("false"))  # the columns, without ranking anyone
    churn = lifecycle.churn_flags(lifecycle.activity_by_customer(txns), customers, as_of)
    return profiling.table_profile(
        [
            ("dim_customer", built["dim_customer"]),
            ("fact_transaction", built["fact_transaction"]),
            ("rfm_segments", rfm.rfm_segments(unranked, customers), metrics),
            ("churn_flags", churn),
        ]
    )


__all__ = [name for name in dir() if name.startswith("run_")] + ["built_tables", "schemas"]
