"""Warehouse loads: publish all or nothing, idempotent dimensions, appended facts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from retailbank import schemas, session
from retailbank.plans import delivery, load
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store


def _extracts(spark, rows):
    full = [
        (cid, f"A{cid}", name, None, None, 40, "Employed", "Checking", Decimal("10.00"), 700, "Good",
         Decimal("50000"), False, Decimal("0"), True, True, Decimal("1.00"), Decimal("0.10"), dt.date(2020, 1, 15), extract)
        for cid, name, extract in rows
    ]
    return spark.createDataFrame(full, schemas.CUSTOMER_EXTRACT)


def _feed(spark, rows):
    ts = dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(tid, cid, d, cat, Decimal(a), ch, ts) for tid, cid, d, cat, a, ch in rows], schemas.TRANSACTION_FEED
    )


def _counts(spark, root):
    return {name: df.count() for name, df in store.warehouse_tables(spark, root).items()}


def test_empty_until_loaded_then_rerun_appends_facts_only(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    assert _counts(spark, root) == {"dim_date": 0, "dim_category": 0, "dim_customer": 0, "fact_transaction": 0}
    extracts = _extracts(spark, [(5, "Eve", dt.date(2023, 1, 1)), (2, "Bo", dt.date(2023, 1, 1))])
    feed = _feed(
        spark,
        [
            (1, 5, dt.date(2024, 1, 3), "Dining", "-4.50", "Online"),
            (1, 5, dt.date(2024, 1, 3), "Dining", "-4.50", "Online"),
            (2, 2, dt.date(2024, 2, 9), "Payroll", "900.00", "Branch"),
            (3, 9, dt.date(2024, 2, 9), "Payroll", "900.00", "Branch"),
        ],
    )
    first = {r["table_name"]: (r["rows_built"], r["rows_written"]) for r in load.load_warehouse(spark, extracts, feed, root).collect()}
    assert first == {"dim_date": (1826, 1826), "dim_category": (10, 10), "dim_customer": (2, 2), "fact_transaction": (3, 3)}
    again = {r["table_name"]: r["rows_written"] for r in load.load_warehouse(spark, extracts, feed, root).collect()}
    assert again == {"dim_date": 0, "dim_category": 0, "dim_customer": 0, "fact_transaction": 3}
    tables = store.warehouse_tables(spark, root)
    assert _counts(spark, root) == {"dim_date": 1826, "dim_category": 10, "dim_customer": 2, "fact_transaction": 6}
    keys = sorted(r[0] for r in tables["fact_transaction"].select("transaction_key").collect())
    assert keys == [1, 2, 3, 4, 5, 6]
    assert sorted(r[0] for r in tables["dim_customer"].select("customer_key").collect()) == [1, 2]
    months = {r[0] for r in tables["fact_transaction"].select("txn_month").collect()}
    assert months == {dt.date(2024, 1, 1), dt.date(2024, 2, 1)}


def test_violation_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    extracts = _extracts(spark, [(5, "N" * 101, dt.date(2023, 1, 1))])
    feed = _feed(spark, [(1, 5, dt.date(2024, 1, 3), "Dining", "-4.50", "Online")])
    result = {r["table_name"]: (r["rows_built"], r["rows_written"]) for r in load.load_warehouse(spark, extracts, feed, root).collect()}
    assert result["dim_customer"] == (1, 0) and result["fact_transaction"] == (1, 0)
    assert _counts(spark, root) == {"dim_date": 0, "dim_category": 0, "dim_customer": 0, "fact_transaction": 0}


def test_date_outside_calendar_rejects_the_whole_load(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    extracts = _extracts(spark, [(5, "Eve", dt.date(2023, 1, 1))])
    feed = _feed(
        spark,
        [(1, 5, dt.date(2024, 1, 3), "Dining", "-4.50", "Online"), (2, 5, dt.date(2027, 1, 1), "Dining", "-1.00", "Online")],
    )
    load.load_warehouse(spark, extracts, feed, root).collect()
    assert _counts(spark, root)["fact_transaction"] == 0


def test_restart_of_a_stopped_load_completes_it_once(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    extracts = _extracts(spark, [(5, "Eve", dt.date(2023, 1, 1))])
    feed = _feed(spark, [(1, 5, dt.date(2024, 1, 3), "Dining", "-4.50", "Online")])
    plan = load.plan_load(spark, store.warehouse_tables(spark, root), extracts, feed)
    # A load that stopped after writing some of its tables: nothing is visible.
    store.write_load_part(plan.new_rows["dim_customer"], root, "dim_customer", "run-1")
    store.write_load_part(store.clustered_fact(plan.new_rows["fact_transaction"]), root, "fact_transaction", "run-1")
    assert _counts(spark, root)["dim_customer"] == 0
    load.load_warehouse(spark, extracts, feed, root, load_id="run-1").collect()
    load.load_warehouse(spark, extracts, feed, root, load_id="run-1").collect()
    assert _counts(spark, root) == {"dim_date": 1826, "dim_category": 10, "dim_customer": 1, "fact_transaction": 1}


def test_incremental_customers_keep_existing_rows_and_keys(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    old = _extracts(spark, [(5, "Eve", dt.date(2023, 1, 1)), (9, "Ian", dt.date(2023, 1, 1))])
    new = _extracts(spark, [(9, "Ian Renamed", dt.date(2024, 1, 1)), (1, "Al", dt.date(2024, 1, 1)), (7, "Cy", dt.date(2024, 2, 1))])
    load.load_warehouse(spark, old, None, root, with_calendar=False).collect()
    load.load_warehouse(spark, new, None, root, with_calendar=False).collect()
    load.load_warehouse(spark, new, None, root, with_calendar=False).collect()
    dim = store.read_table(spark, root, "dim_customer").orderBy("customer_key").collect()
    assert [(r["customer_key"], r["customer_id"], r["customer_name"]) for r in dim] == [
        (1, 5, "Eve"), (2, 9, "Ian"), (3, 1, "Al"), (4, 7, "Cy")
    ]


def test_fact_append_continues_keys(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    extracts = _extracts(spark, [(5, "Eve", dt.date(2023, 1, 1))])
    part1 = _feed(spark, [(1, 5, dt.date(2024, 1, 3), "Dining", "-4.50", "Online"), (2, 5, dt.date(2024, 1, 4), "Fees", "-1.00", "Online")])
    part2 = _feed(spark, [(3, 5, dt.date(2024, 3, 3), "Travel", "-99.00", "Online")])
    load.load_warehouse(spark, extracts, part1, root).collect()
    load.load_warehouse(spark, None, part2, root, with_calendar=False).collect()
    load.load_warehouse(spark, None, part2, root, with_calendar=False).collect()
    fact = store.read_table(spark, root, "fact_transaction")
    got = sorted((r["transaction_key"], r["transaction_id"]) for r in fact.collect())
    assert [k for k, _ in got] == [1, 2, 3, 4] and sorted(i for _, i in got) == [1, 2, 3, 3]
    assert {r["transaction_id"] for r in fact.filter(F.col("transaction_key") <= 2).collect()} == {1, 2}


def test_repeated_delivery_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    load.load_warehouse(spark, _extracts(spark, [(5, "Eve", dt.date(2023, 1, 1))]), None, root).collect()
    customer = ["customer_id,account_number,customer_name,email,phone,age,employment_status,account_type,current_balance,credit_score,credit_tier,annual_income,has_active_loan,mortgage_balance,overdraft_protection,is_online_banking_active,last_transaction_amount,risk_score,account_created_date",
                "9,A9,Kim,k@x.test,555,44,Employed,Savings,1,700,Good,1,True,0,False,True,1,0.1,2024-06-01"]
    feed = ["transaction_id,customer_id,txn_date,category,amount,channel", "1,9,2024-07-01,Dining,-1.00,ATM", "2,5,2024-07-02,Fees,-2.00,ATM", "3,5,2024-07-02,Fees,oops,ATM"]
    lines = [(name, i + 1, line) for name, part in (("customers_a.csv", customer), ("transactions_a.csv", feed)) for i, line in enumerate(part)]
    landed = spark.createDataFrame(lines, schemas.LANDING_LINES)
    first = sorted(delivery.load_delivery(spark, landed, root, load_id="july").collect())
    assert [tuple(row) for row in first] == [("dim_customer", 1, 0, 0, 1), ("fact_transaction", 2, 1, 0, 2)]
    stored = {name: sorted(df.collect()) for name, df in store.warehouse_tables(spark, root).items() if name != "dim_date"}
    assert sorted(delivery.load_delivery(spark, landed, root, load_id="july").collect()) == first
    assert {name: sorted(df.collect()) for name, df in store.warehouse_tables(spark, root).items() if name != "dim_date"} == stored
    assert {row["customer_id"] for row in stored["dim_customer"]} == {5, 9}


def test_more_facts_are_sorted_in_more_parts(spark, small_dir, monkeypatch):
    feed = tables.transaction_feed(spark, small_dir).withColumn("transaction_key", F.col("transaction_id"))
    monkeypatch.setattr(session, "ROWS_PER_PART", 200)
    parts = store.clustered_fact(feed).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > feed.count() // 250 and max(row["count"] for row in parts) < 600
