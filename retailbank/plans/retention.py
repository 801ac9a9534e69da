"""Archive and remove customers who have been idle for years, with all their facts."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.functions import calendar
from retailbank.plans import load
from retailbank.session import pin, scratch_path
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store

#: Three years before the default reporting day.
IDLE_SINCE = schemas.DEFAULT_AS_OF.replace(year=schemas.DEFAULT_AS_OF.year - 3)

_PURGED = "customer_id bigint, last_txn_date date, removed_transactions bigint"


def _part(root: str, table: str, purge_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/load_id={purge_id}"


def purge_dormant_customers(
    spark: SparkSession, root: str, idle_since: _dt.date = IDLE_SINCE, purge_id: str | None = None
) -> DataFrame:
    """Remove from the warehouse at ``root`` the customers whose last fact is dated ``idle_since`` or earlier.

    Returns one row per removed customer: ``customer_id``, ``last_txn_date``
    and ``removed_transactions``.  Customers without any fact stay.  The removed
    rows are kept in ``_archive_dim_customer`` and ``_archive_fact_transaction``
    under the root.  Only the months in which removed customers have facts are
    written anew, all other rows keep their files, and every row left keeps its
    keys.

    One commit record switches readers from the old rows to the new ones.  A
    purge that stops before it changes nothing that they see and is completed
    by repeating its ``purge_id``; one that is published returns its recorded
    result.
    """
    purge_id = purge_id or uuid.uuid4().hex
    recorded = _part(root, "_purged_customers", purge_id)
    if purge_id in store.committed_load_ids(spark, root):
        return spark.read.schema(_PURGED).parquet(recorded)
    visible = store.visible_loads(spark, root)
    customers, facts = (store.read_table(spark, root, name, visible) for name in ("dim_customer", "fact_transaction"))
    last = facts.groupBy("customer_key").agg(F.max("txn_date").alias("last_txn_date"), F.count(F.lit(1)).alias("removed_transactions"))
    dormant = pin(last.where(F.col("last_txn_date") <= F.lit(idle_since)).join(customers.select("customer_key", "customer_id"), "customer_key"))
    removed = dormant.select("customer_id", "last_txn_date", "removed_transactions")
    if dormant.isEmpty():
        return removed
    removed.write.mode("overwrite").parquet(recorded)

    keys = dormant.select("customer_key").hint("shuffle_hash")  # so that no task sorts its share of the facts
    old_facts = facts.where(F.col("txn_month") <= calendar.month_start(F.lit(idle_since)))  # no later month holds any
    customers.join(keys, "customer_key", "left_semi").write.mode("overwrite").parquet(_part(root, "_archive_dim_customer", purge_id))
    archive = _part(root, "_archive_fact_transaction", purge_id)
    old_facts.join(keys, "customer_key", "left_semi").write.mode("overwrite").partitionBy("txn_month").parquet(archive)
    touched = spark.read.schema("txn_month date").parquet(archive).distinct()
    months = [row["txn_month"] for row in touched.collect()]  # a few per year

    kept = old_facts.where(F.col("txn_month").isin(*months)).join(keys, "customer_key", "left_anti")
    rows = {
        "dim_customer": customers.join(keys, "customer_key", "left_anti"),
        "fact_transaction": store.clustered_fact(kept),
    }
    written = {name: store.write_observed(part, root, name, purge_id)["rows"] for name, part in rows.items()}
    replaced = {
        "dim_customer": [(load_id, None) for load_id in visible["dim_customer"]],
        "fact_transaction": [(load_id, month) for load_id in visible["fact_transaction"] for month in months],
    }
    store.commit_load(spark, root, purge_id, written, replaced)
    return spark.read.schema(_PURGED).parquet(recorded)


def run_purge_dormant_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the extract and feed into a warehouse and purge it; one row per removed customer."""
    root = root or scratch_path(spark, "warehouse")
    extracts, feed = tables.customer_extracts(spark, folder), tables.transaction_feed(spark, folder)
    load.load_warehouse(spark, extracts, feed, root, validate_rules=False).collect()
    return purge_dormant_customers(spark, root)
