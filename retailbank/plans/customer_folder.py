"""Add the customers of a folder of delivered CSV files to the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.operators import warehouse
from retailbank.operators.ranking import ordered_row_numbers
from retailbank.session import pin
from retailbank.sources import csv_records
from retailbank.sources import warehouse_store as store

_ADDED = f"file_name string, record_no bigint, {schemas.ddl(schemas.DIM_CUSTOMER)}"


def load_customer_folder(spark: SparkSession, path: str, root: str, load_id: str | None = None) -> DataFrame:
    """Add every customer in the files under ``path`` that the warehouse at ``root`` lacks.

    Returns one row per added customer: the file and record that the row was
    built from, and the dimension's columns.  That record is the customer's
    first good one, by file name and then record number.  Known customers never
    change.  Records that cannot be read, or hold longer text than the dimension
    allows, are kept under ``_quarantine`` with their file, number and reason.

    The rows appear in the warehouse all at once.  Repeating a published
    ``load_id`` returns its recorded result; one that stopped midway is
    completed.  A new load of the same files adds nothing.
    """
    load_id = load_id or uuid.uuid4().hex
    recorded = f"{root.rstrip('/')}/_added_customers/load_id={load_id}"
    if load_id in store.committed_load_ids(spark, root):
        return spark.read.schema(_ADDED).parquet(recorded)
    parsed = csv_records.customer_folder(spark, path)
    too_long = [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in schemas.LENGTH_LIMITS["dim_customer"].items() if c in parsed.columns]
    records = pin(parsed.checked.withColumnRenamed("line_no", "record_no").withColumn("reason", F.coalesce("reason", *too_long)))
    bad = records.where("reason IS NOT NULL").select("file_name", "record_no", "reason", F.col("line").alias("record"))
    store.write_load_part(bad, root, "_quarantine", load_id)

    existing = store.read_table(spark, root, "dim_customer")
    first = warehouse.first_extract(records.where("reason IS NULL").drop("reason", "line"), ("file_name", "record_no"))
    unseen = warehouse.dimension_attributes(first, "file_name", "record_no").join(existing.select("customer_id"), "customer_id", "left_anti")
    start = existing.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0] + 1
    keyed = ordered_row_numbers(unseen, ["customer_id"], name="customer_key", start=start)
    columns = schemas.DIM_CUSTOMER.fieldNames()
    keyed.withColumn("customer_key", F.col("customer_key").cast("int")).select("file_name", "record_no", *columns).write.mode("overwrite").parquet(recorded)
    added = spark.read.schema(_ADDED).parquet(recorded)
    written = store.write_observed(added.select(*columns), root, "dim_customer", load_id)["rows"]
    store.commit_load(spark, root, load_id, {"dim_customer": written})
    return added
