"""The warehouse on disk: four Parquet tables under one root, published by load.

Layout under ``root``::

    dim_date/load_id=<id>/part-*.parquet
    dim_category/load_id=<id>/part-*.parquet
    dim_customer/load_id=<id>/part-*.parquet
    fact_transaction/load_id=<id>/txn_month=<yyyy-mm-01>/part-*.parquet
    _loads/load_id=<id>/part-*.parquet          (one commit record per load)

A load writes its rows into its own ``load_id`` folders and then writes
its commit record.  Readers see only loads with a commit record, so a load
that stops midway publishes nothing, and restarting it under the same id
overwrites its unpublished folders and completes it.  Spark's file commit
protocol makes each single write atomic; the commit record makes the four
tables atomic together.  A commit record can also name earlier loads, or single
months of their facts, that the load replaces.  Their files stay where they are,
but no reader sees them any more.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.session import parts_needed

TABLES = ["dim_date", "dim_category", "dim_customer", "fact_transaction"]
_LOADS = "_loads"
_LOAD_RECORD = (
    "load_id string, table_name string, rows_written bigint, committed_at timestamp, "
    "replaced array<struct<load_id:string,month:date>>"
)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing lies; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_loads(spark: SparkSession, root: str) -> DataFrame:
    """Commit records of the loads published under ``root`` (empty before any)."""
    found = _read_if_present(spark, _path(root, _LOADS), _LOAD_RECORD)
    return spark.createDataFrame([], _LOAD_RECORD) if found is None else found


def committed_load_ids(spark: SparkSession, root: str) -> list[str]:
    """Ids of the published loads; one per load, so the list stays small."""
    return [r["load_id"] for r in committed_loads(spark, root).select("load_id").distinct().collect()]


def visible_loads(spark: SparkSession, root: str) -> dict[str, dict[str, set[_dt.date]]]:
    """Per table, the loads whose rows it shows, each with the months of it that later loads replaced.

    There is one commit record per load and table, so this stays small.
    """
    records = committed_loads(spark, root).select("load_id", "table_name", "replaced").collect()
    found: dict[str, dict[str, set[_dt.date]]] = {}
    for record in records:
        found.setdefault(record["table_name"], {})[record["load_id"]] = set()
    for record in records:
        for old in record["replaced"] or ():
            loads = found[record["table_name"]]
            if old["month"] is None:
                loads.pop(old["load_id"], None)
            elif old["load_id"] in loads:
                loads[old["load_id"]].add(old["month"])
    return found


def read_table(
    spark: SparkSession, root: str, name: str, visible: dict[str, dict[str, set[_dt.date]]] | None = None
) -> DataFrame:
    """Scan one warehouse table, published rows only, with its declared schema.

    Empty (with the declared schema) until a load has published it; a
    published table whose files are gone is an error.  The filters on
    ``load_id`` and month prune whole folders of unpublished and replaced rows.
    """
    schema = schemas.WAREHOUSE_SCHEMAS[name]
    extra = ", load_id string" + (", txn_month date" if name == "fact_transaction" else "")
    loads = (visible_loads(spark, root) if visible is None else visible).get(name, {})
    columns = schema.fieldNames() + (["txn_month"] if name == "fact_transaction" else [])
    if not loads:
        return spark.createDataFrame([], schemas.ddl(schema) + extra).select(*columns)
    shown = F.col("load_id").isin(*loads)
    for load_id, months in loads.items():
        if months:
            shown &= ~((F.col("load_id") == load_id) & F.col("txn_month").isin(*months))
    return spark.read.schema(schemas.ddl(schema) + extra).parquet(_path(root, name)).filter(shown).select(*columns)


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Declared, typed scans of the four warehouse tables under ``root``.

    Each is empty until loaded.  The fact carries its ``txn_month``
    partition column, so month filters skip whole folders.
    """
    visible = visible_loads(spark, root)
    return {name: read_table(spark, root, name, visible) for name in TABLES}


def write_load_part(df: DataFrame, root: str, name: str, load_id: str) -> None:
    """Write one table's rows of a load into that load's (unpublished) folder."""
    target = f"{_path(root, name)}/load_id={load_id}"
    writer = df.write.mode("overwrite")
    if name == "fact_transaction":
        writer = writer.partitionBy("txn_month")
    writer.parquet(target)


def read_load_part(spark: SparkSession, root: str, name: str, load_id: str) -> DataFrame:
    """The rows that a load wrote for one table, published or not."""
    extra = ", txn_month date" if name == "fact_transaction" else ""
    return spark.read.schema(schemas.ddl(schemas.WAREHOUSE_SCHEMAS[name]) + extra).parquet(f"{_path(root, name)}/load_id={load_id}")


def write_observed(df: DataFrame, root: str, name: str, load_id: str, broken: dict[str, Column] | None = None) -> dict[str, int]:
    """As :func:`write_load_part`; returns ``rows``, their number, and how many rows meet each condition in ``broken``.

    Both are counted while the rows are written, without another pass.
    """
    counts = Observation()
    conditions = [F.count_if(condition).alias(rule) for rule, condition in (broken or {}).items()]
    write_load_part(df.observe(counts, F.count(F.lit(1)).alias("rows"), *conditions), root, name, load_id)
    return {"rows": 0} | counts.get


def commit_load(
    spark: SparkSession,
    root: str,
    load_id: str,
    rows_written: dict[str, int],
    replaced: dict[str, list[tuple[str, _dt.date | None]]] | None = None,
) -> None:
    """Publish a load by writing its commit record: one row per table it wrote.

    ``replaced`` lists, per table, the earlier loads that this one takes the
    place of, each with one month of facts or None for all of its rows.  They
    disappear for readers in the same moment as the new rows appear.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame(
        [(load_id, name, int(n), now, (replaced or {}).get(name)) for name, n in rows_written.items()], _LOAD_RECORD
    )
    record.coalesce(1).write.mode("overwrite").parquet(f"{_path(root, _LOADS)}/load_id={load_id}")


def clustered_fact(fact: DataFrame) -> DataFrame:
    """Fact rows laid out for date and amount pruning.

    Adds ``txn_month`` and range-partitions on month, date, amount and key,
    then sorts within partitions, so every file covers one narrow, ordered
    slice of dates and amounts and Parquet min/max statistics let date and
    amount filters skip row groups.  The key in the range makes every row
    distinct, so even a single very busy day is split across tasks.  There are
    more slices for more rows, so that no task has to sort ever larger ones.
    """
    with_month = fact.withColumn("txn_month", F.trunc("txn_date", "month"))
    order = ["txn_month", "txn_date", "amount", "transaction_key"]
    parts, usual = parts_needed(fact), int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_month.repartitionByRange(parts, *order) if parts > usual else with_month.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def write_fact_clustered(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact as Parquet under ``path``, one folder per ``txn_month``,
    rows ordered by date and then amount within each."""
    clustered_fact(fact).write.mode(mode).partitionBy("txn_month").parquet(path)


def read_fact_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact written by :func:`write_fact_clustered`, with ``txn_month``."""
    return spark.read.schema(schemas.ddl(schemas.FACT_TRANSACTION) + ", txn_month date").parquet(path)
