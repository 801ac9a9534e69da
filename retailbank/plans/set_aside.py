"""A warehouse load that sets rule-breaking rows aside and publishes the rest.

The plain load publishes nothing if any row breaks a rule.  Here each such row
is kept under the warehouse root with all its columns and the first rule that
it breaks, and the other rows are loaded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.operators import warehouse
from retailbank.plans import load
from retailbank.session import scratch_path
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store

_OUTCOMES = "table_name string, outcome string, row_count bigint"


def _first_broken(rules: dict[str, Column]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])


def _too_long(table: str, df: DataFrame) -> dict[str, Column]:
    limits = schemas.LENGTH_LIMITS[table]
    return {f"length:{c}": F.length(c) > n for c, n in limits.items() if c in df.columns}


def load_valid_rows(
    spark: SparkSession, extracts: DataFrame, feed: DataFrame, root: str, load_id: str | None = None
) -> DataFrame:
    """Load the valid rows into the warehouse at ``root``, and keep the others with their ``rule``.

    Returns ``table_name``, ``outcome`` and ``row_count``: per table the rows
    published, and per broken rule the input rows set aside.  A feed row of a
    customer whose extracts were all set aside is itself set aside.  Repeating
    a published ``load_id`` changes nothing; one that stopped midway is
    completed.
    """
    load_id = load_id or uuid.uuid4().hex
    checked = extracts.withColumn("rule", _first_broken(_too_long("dim_customer", extracts)))
    customers = checked.filter(F.col("rule").isNull()).drop("rule")
    on_calendar = F.coalesce(F.col("txn_date").between(schemas.CALENDAR_START, schemas.CALENDAR_END), F.lit(False))
    row_rules = {"fk:date_key": ~on_calendar, **_too_long("fact_transaction", feed)}
    if load_id not in store.committed_load_ids(spark, root):
        known = store.read_table(spark, root, "dim_customer").select("customer_id").union(customers.select("customer_id"))
        # Customers are looked up in hash tables, so that no task sorts its share of the feed.
        known = known.distinct().withColumn("_known", F.lit(True)).hint("shuffle_hash")
        rules = {
            "fk:customer_key": F.col("_known").isNull(),
            "fk:category_key": ~F.coalesce(warehouse.known_category(), F.lit(False)),
            **row_rules,
        }
        skipped = feed.join(known, "customer_id", "left").withColumn("rule", _first_broken(rules))
        broken = {"dim_customer": checked, "fact_transaction": skipped.select(*feed.columns, "rule")}
        for name, rows in broken.items():
            store.write_load_part(rows.filter(F.col("rule").isNotNull()), root, f"_set_aside_{name}", load_id)
    # Rows of unknown customers and categories drop out when the load looks up their keys.
    valid = feed.filter(_first_broken(row_rules).isNull())
    published = load.load_warehouse(spark, customers, valid, root, load_id=load_id)
    outcomes = published.select("table_name", F.lit("published").alias("outcome"), F.col("rows_written").alias("row_count"))
    for name in ("dim_customer", "fact_transaction"):
        counts = set_aside(spark, root, name, load_id).groupBy("rule").count()
        outcomes = outcomes.unionByName(counts.select(F.lit(name).alias("table_name"), F.col("rule").alias("outcome"), F.col("count").alias("row_count")))
    return outcomes.to(spark.createDataFrame([], _OUTCOMES).schema)


def set_aside(spark: SparkSession, root: str, name: str, load_id: str) -> DataFrame:
    """Input rows that a load kept out of table ``name``, each with its ``rule``."""
    return spark.read.parquet(f"{root.rstrip('/')}/_set_aside_{name}/load_id={load_id}")


def run_load_valid_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the valid rows of ``folder`` into an empty warehouse; rows published and set aside."""
    return load_valid_rows(
        spark,
        tables.customer_extracts(spark, folder),
        tables.transaction_feed(spark, folder),
        root or scratch_path(spark, "warehouse"),
    )
