"""Load a delivery of CSV files that landed as lines.

The customer files add customers the warehouse has not seen (the first
line per customer id wins, by file name and then line number); the
transaction files append fact rows for known customers and categories.  A
re-sent file is loaded again like any other file.  Unreadable lines are
quarantined with their reason.  If the added rows break a warehouse rule,
nothing is published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank.plans import load
from retailbank.session import scratch_path
from retailbank.sources import csv_lines, tables
from retailbank.sources import warehouse_store as store

_SUMMARY = "table_name string, rows_parsed bigint, rows_quarantined bigint, rows_skipped bigint, rows_added bigint"


def load_delivery(spark: SparkSession, lines: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Parse landed CSV lines and load them into the warehouse at ``root``.

    Returns one row per table (``dim_customer``, ``fact_transaction``):
    lines parsed into rows, lines quarantined, parsed rows not added
    (known customers, or facts of unknown customers or categories) and
    rows added (0 for both when the delivery is rejected).  Quarantined
    lines are kept under ``<root>/_quarantine/load_id=<id>`` either way.
    Repeating a published ``load_id`` changes nothing and returns its
    recorded result; one that stopped midway is completed.
    """
    load_id = load_id or uuid.uuid4().hex
    recorded = f"{root.rstrip('/')}/_deliveries/load_id={load_id}"
    if load_id in store.committed_load_ids(spark, root):
        return spark.read.schema(_SUMMARY).parquet(recorded)
    customers = csv_lines.customer_lines(lines).pinned()
    txns = csv_lines.transaction_lines(lines).pinned()
    quarantine = customers.quarantine.withColumn("table_name", F.lit("dim_customer")).unionByName(
        txns.quarantine.withColumn("table_name", F.lit("fact_transaction"))
    )
    quarantine.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_quarantine/load_id={load_id}")
    current = store.warehouse_tables(spark, root)
    plan = load.plan_load(
        spark,
        current,
        customers.rows,
        txns.rows,
        with_calendar=False,
        customer_order=("file_name", "line_no"),
    )
    parsed = {"dim_customer": customers.rows.count(), "fact_transaction": txns.rows.count()}
    bad = {
        r["table_name"]: r["n"]
        for r in quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    built, violations = load.write_and_check(spark, root, plan, load_id)
    accepted = not violations
    rows = [
        (
            name,
            parsed[name],
            int(bad.get(name, 0)),
            parsed[name] - built.get(name, 0),
            built.get(name, 0) if accepted else 0,
        )
        for name in ("dim_customer", "fact_transaction")
    ]
    summary = spark.createDataFrame(rows, _SUMMARY)
    if accepted:
        summary.write.mode("overwrite").parquet(recorded)
        store.commit_load(spark, root, load_id, built)
    return summary


def run_ingest_customer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer rows of the landed customer files."""
    return csv_lines.customer_lines(tables.landing_lines(spark, folder)).rows


def run_ingest_transaction_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed rows of the landed transaction files."""
    return csv_lines.transaction_lines(tables.landing_lines(spark, folder)).rows


def run_read_customer_files(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed customer rows of whole delivered files, numbered by ``record_no``.

    Records that cannot be read are written to the ``quarantine`` folder with
    their file, number and reason; by default to a new scratch folder.
    """
    parsed = csv_lines.customer_files(tables.customer_files(spark, folder)).pinned()
    bad = parsed.quarantine.withColumnsRenamed({"line_no": "record_no", "line": "record"})
    bad.write.parquet(quarantine or scratch_path(spark, "quarantine"))
    return parsed.rows.withColumnRenamed("line_no", "record_no")


def run_load_csv_delivery(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the extract and feed, then the landed CSV delivery on top."""
    root = root or scratch_path(spark, "warehouse")
    load.load_warehouse(
        spark,
        tables.customer_extracts(spark, folder),
        tables.transaction_feed(spark, folder),
        root,
        validate_rules=False,
    ).collect()
    return load_delivery(spark, tables.landing_lines(spark, folder), root)
