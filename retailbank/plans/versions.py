"""Keep the customer history on disk and merge later extracts into it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank.operators import history, warehouse
from retailbank.session import pin, scratch_path
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store

_CLOSED = "customer_history"
_CURRENT = "customer_current"
_EXTRACTS = "customer_extracts"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """What the merges wrote for ``table``, without what later ones replaced."""
    merges = store.visible_loads(spark, root)[table]
    return spark.read.parquet(*(f"{root.rstrip('/')}/{table}/load_id={merge}" for merge in sorted(merges)))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history published under ``root``."""
    return _read(spark, root, _CLOSED).unionByName(_read(spark, root, _CURRENT))


def merge_extracts(spark: SparkSession, extracts: DataFrame, root: str) -> None:
    """Merge ``extracts`` into the history published under ``root``, in whatever order they arrive.

    The extract rows are kept, one per customer and day.  Normally they are newer
    than all earlier ones of their customers: then the versions that they end are
    added to the closed ones, which stay as they are, and only the current
    versions are written anew.  If any is not, as with a second file of a day or
    a late one, its merge writes the whole history, with the customers it names
    built from all of their extracts.  A stopped merge publishes nothing and can
    be repeated; extracts merged before change nothing.
    """
    done = store.visible_loads(spark, root)
    rows, replaced = pin(history.daily_rows(extracts)), []
    if done:
        kept = _read(spark, root, _EXTRACTS).select(*rows.columns)
        days = rows.agg(F.min("extract_date").alias("first"), F.max("extract_date").alias("last")).first()
        rows = pin(rows.subtract(kept.where(F.col("extract_date").between(F.lit(days["first"]), F.lit(days["last"])))))
        if rows.isEmpty():
            return
        replaced = [_CURRENT]
        named = rows.groupBy("customer_id").agg(F.min("extract_date").alias("_first"))
        if kept.join(named, "customer_id").where("extract_date >= _first").isEmpty():
            versions = history.continued_history(_read(spark, root, _CURRENT), rows)
        else:
            replaced.append(_CLOSED)
            earlier = kept.join(named, "customer_id", "left_semi").select(*rows.columns)
            versions = history.rebuilt_history(read_history(spark, root), earlier.unionByName(rows))
    else:
        versions = history.customer_history(rows)
    versions = pin(versions)
    merge = f"{len(store.committed_load_ids(spark, root)) + 1:08d}"
    parts = {_EXTRACTS: rows, _CLOSED: versions.where("not is_current"), _CURRENT: versions.where("is_current")}
    written = {table: store.write_observed(part, root, table, merge)["rows"] for table, part in parts.items()}
    store.commit_load(spark, root, merge, written, {table: [(old, None) for old in done[table]] for table in replaced})


def run_customer_history(
    spark: SparkSession, folder: str, root: str | None = None, split: _dt.date = _dt.date(2025, 1, 1)
) -> DataFrame:
    """History of the extracts before ``split``, with the later ones merged into it."""
    root = root or scratch_path(spark, "history")
    extracts = tables.customer_extracts(spark, folder)
    merge_extracts(spark, extracts.where(F.col("extract_date") < F.lit(split)), root)
    merge_extracts(spark, extracts, root)
    return read_history(spark, root)


def run_transactions_at_their_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its customer's segment, tier and income of that day."""
    txns = warehouse.categorised(tables.transaction_feed(spark, folder))
    return history.at_their_time(txns, history.customer_history(tables.customer_extracts(spark, folder)))
