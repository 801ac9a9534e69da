"""Load jobs: build, validate and publish the warehouse, and add to it later.

All loads go through :mod:`retailbank.sources.warehouse_store`: new rows
are written into the load's own folders and published together by one
commit record, so a rejected or interrupted load publishes nothing.

Dimension loads are idempotent: only unseen natural keys are added, with
surrogate keys after the existing ones, and existing rows never change.
Fact loads append: loading the same feed rows twice stores them twice, as
the bank's original loader did; :func:`retailbank.operators.warehouse.dedupe_transactions`
is available when a caller wants one row per transaction id instead.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank.operators import constraints, warehouse
from retailbank.operators.ranking import ordered_row_numbers
from retailbank.sources import warehouse_store as store

_SUMMARY = "table_name string, rows_built bigint, rows_written bigint"


@dataclass
class LoadPlan:
    """The rows one load would add, before anything is written."""

    new_rows: dict[str, DataFrame]
    after: dict[str, DataFrame]


def _max_key(df: DataFrame, column: str) -> int:
    return int(df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first()["m"])


def new_customers(
    existing: DataFrame, extracts: DataFrame, order_by: tuple[str, ...] = ("extract_date",)
) -> DataFrame:
    """Dimension rows for customer ids not yet in ``existing``, keyed after it.

    Each new customer's row is its first one in ``order_by`` order.
    """
    profile = warehouse.customer_profile(extracts, order_by)
    unseen = profile.join(existing.select("customer_id"), "customer_id", "left_anti")
    keyed = ordered_row_numbers(unseen, ["customer_id"], name="customer_key", start=_max_key(existing, "customer_key") + 1)
    return keyed.select(F.col("customer_key").cast("int").alias("customer_key"), *profile.columns)


def plan_load(
    spark: SparkSession,
    current: dict[str, DataFrame],
    extracts: DataFrame | None,
    feed: DataFrame | None,
    dedupe: bool = False,
    with_calendar: bool = True,
    customer_order: tuple[str, ...] = ("extract_date",),
) -> LoadPlan:
    """Work out the rows a load adds to the ``current`` tables."""
    new: dict[str, DataFrame] = {}
    after = dict(current)
    if with_calendar:
        new["dim_date"] = warehouse.dim_date(spark).join(current["dim_date"].select("date_key"), "date_key", "left_anti")
        new["dim_category"] = warehouse.dim_category(spark).join(
            current["dim_category"].select("category_name"), "category_name", "left_anti"
        ).select("category_key", "category_name", "category_group")
    if extracts is not None:
        new["dim_customer"] = new_customers(current["dim_customer"], extracts, customer_order)
    for name, rows in new.items():
        after[name] = current[name].unionByName(rows)
    if feed is not None:
        if dedupe:
            feed = warehouse.dedupe_transactions(feed)
        start = _max_key(current["fact_transaction"], "transaction_key") + 1
        facts = warehouse.fact_transaction(
            feed,
            after["dim_customer"],
            after["dim_category"],
            key_start=start,
        )
        new["fact_transaction"] = facts
    return LoadPlan(new, after)


def write_and_check(spark: SparkSession, root: str, plan: LoadPlan, load_id: str) -> tuple[dict[str, int], dict[str, int]]:
    """Write the new rows of every table into the load's folders, which no reader sees yet.

    Returns the rows written per table and the violations per ``table.rule``.
    Not-null and length rules are counted while the rows are written.  Keys are
    unique by construction: surrogate keys are row numbers behind the greatest
    stored one, and new natural keys are grouped and unseen.  Only the foreign
    keys are read back, one column of the written facts each.
    """
    written, violations = {}, {}
    for name in (n for n in store.TABLES if n in plan.new_rows):
        rows = store.clustered_fact(plan.new_rows[name]) if name == "fact_transaction" else plan.new_rows[name]
        counts = store.write_observed(rows, root, name, load_id, constraints.row_rules(name))
        written[name] = counts.pop("rows")
        violations |= {f"{name}.{rule}": broken for rule, broken in counts.items() if broken}
    if written.get("fact_transaction"):
        facts = store.read_load_part(spark, root, "fact_transaction", load_id)
        refs = {name: plan.after[name] for name in ("dim_date", "dim_category", "dim_customer")}
        for row in constraints.unmatched_keys(facts, refs).collect():  # one row per foreign key at most
            violations[f"fact_transaction.{row['constraint_name']}"] = row["violations"]
    return written, violations


def _summary(spark: SparkSession, built: dict[str, int], written: dict[str, int]) -> DataFrame:
    rows = [(name, built.get(name, 0), written.get(name, 0)) for name in store.TABLES if name in built]
    return spark.createDataFrame(rows, _SUMMARY)


def load_warehouse(
    spark: SparkSession,
    extracts: DataFrame | None,
    feed: DataFrame | None,
    root: str,
    load_id: str | None = None,
    dedupe: bool = False,
    validate_rules: bool = True,
    with_calendar: bool = True,
    customer_order: tuple[str, ...] = ("extract_date",),
) -> DataFrame:
    """Load customer extracts and feed rows into the warehouse at ``root``.

    Builds the calendar, categories, customers and facts and writes them into
    folders of this load, counting what breaks a rule on the way.  With any
    violation nothing is published; otherwise the rows of all tables are
    published together.  Re-running a load id that is already published
    changes nothing; re-running one that stopped midway completes it.
    A new load of the same inputs adds no dimension rows and appends all
    facts again.

    Returns one row per table: ``rows_built`` and ``rows_written`` (0 for
    every table when the load is rejected).
    """
    load_id = load_id or uuid.uuid4().hex
    done = store.committed_loads(spark, root).filter(F.col("load_id") == load_id).collect()
    if done:
        written = {r["table_name"]: r["rows_written"] for r in done}
        return _summary(spark, written, written)
    current = store.warehouse_tables(spark, root)
    plan = plan_load(spark, current, extracts, feed, dedupe, with_calendar, customer_order)
    built, violations = write_and_check(spark, root, plan, load_id)
    if validate_rules and violations:
        return _summary(spark, built, {})
    store.commit_load(spark, root, load_id, built)
    return _summary(spark, built, built)
