"""Bring the loaded facts back in line with the feed, month by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.functions import calendar
from retailbank.operators import warehouse
from retailbank.operators.ranking import sequential_ids
from retailbank.session import pin
from retailbank.sources import warehouse_store as store

_RESULT = "month date, rows_before bigint, rows_missing bigint, rows_surplus bigint, rows_after bigint"
_SAME = ["transaction_id", "date_key", "customer_key", "category_key", "amount", "channel", "txn_date"]


def _compared(facts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows per month before and after a repair, and how many are missing or too many.

    Both sides are counted per distinct row in one aggregate, so a row repeated
    very often is one entry.
    """
    both = facts.select(*_SAME, F.lit(1).alias("_has"), F.lit(0).alias("_wants")).unionByName(
        wanted.select(*_SAME, F.lit(0).alias("_has"), F.lit(1).alias("_wants"))
    )
    rows = both.groupBy(*_SAME).agg(F.sum("_has").alias("has"), F.sum("_wants").alias("wants"))
    return rows.groupBy(calendar.month_start(F.col("txn_date")).alias("month")).agg(
        F.sum("has").alias("rows_before"),
        F.sum(F.greatest(F.col("wants") - F.col("has"), F.lit(0))).alias("rows_missing"),
        F.sum(F.greatest(F.col("has") - F.col("wants"), F.lit(0))).alias("rows_surplus"),
        F.sum("wants").alias("rows_after"),
    )


def repair_fact_months(spark: SparkSession, feed: DataFrame, root: str, repair_id: str | None = None) -> DataFrame:
    """Make the facts at ``root`` hold every row of ``feed`` that a load keeps, as often as the feed does.

    Returns one row per month with facts before or after: ``rows_before``,
    ``rows_missing``, ``rows_surplus`` and ``rows_after``.  Only months with
    missing or surplus rows are written anew.  Their right rows keep their keys,
    the earliest of several equal ones first, and missing rows get keys after the
    greatest.  Readers see all repaired months at once.  A repair that stopped
    midway is completed by repeating its ``repair_id``; one that is published
    returns its recorded result.
    """
    repair_id = repair_id or uuid.uuid4().hex
    recorded = f"{root.rstrip('/')}/_repaired_months/load_id={repair_id}"
    if repair_id in store.committed_load_ids(spark, root):
        return spark.read.schema(_RESULT).parquet(recorded)
    visible = store.visible_loads(spark, root)
    facts = store.read_table(spark, root, "fact_transaction", visible)
    customers, categories = (store.read_table(spark, root, name, visible) for name in ("dim_customer", "dim_category"))
    _compared(facts, warehouse.resolve_transactions(feed, customers, categories)).write.mode("overwrite").parquet(recorded)
    result = spark.read.schema(_RESULT).parquet(recorded)
    months = [row["month"] for row in result.where("rows_missing + rows_surplus > 0").select("month").collect()]
    if not months:
        return result

    wrong = calendar.month_start(F.col("txn_date")).isin(*months)
    wanted = warehouse.resolve_transactions(feed.where(wrong), customers, categories).withColumn("transaction_key", F.lit(None).cast("long"))
    both = facts.where(F.col("txn_month").isin(*months)).select("transaction_key", *_SAME).unionByName(wanted.select("transaction_key", *_SAME))
    stored, equal = F.col("transaction_key").isNotNull(), Window.partitionBy(*_SAME)
    counted = both.withColumns(
        {
            "_has": F.count_if(stored).over(equal),
            "_wants": F.count_if(~stored).over(equal),
            "_nth": F.row_number().over(Window.partitionBy(*_SAME, stored).orderBy("transaction_key")),
        }
    )
    needed = F.when(stored, F.col("_nth") <= F.col("_wants")).otherwise(F.col("_nth") > F.col("_has"))
    counted = pin(counted.where(needed))  # numbering, dividing and writing the rows each read them again
    right = counted.where(stored)
    start = facts.agg(F.max("transaction_key")).first()[0] or 0
    missing = sequential_ids(counted.where(~stored).select(*_SAME), "transaction_key", start=start + 1)
    columns = schemas.FACT_TRANSACTION.fieldNames()
    repaired = store.clustered_fact(right.select(*columns).unionByName(missing.select(*columns)))
    rows = store.write_observed(repaired, root, "fact_transaction", repair_id)["rows"]
    replaced = [(load_id, month) for load_id in visible.get("fact_transaction", {}) for month in months]
    store.commit_load(spark, root, repair_id, {"fact_transaction": rows}, {"fact_transaction": replaced})
    return result
