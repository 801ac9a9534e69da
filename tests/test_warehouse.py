"""Warehouse build: dimensions, fact resolution, audit, skipped rows, constraints."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.operators import constraints, warehouse
from retailbank.plans import expected, warehouse_jobs
from retailbank.sources import tables
from retailbank.sources.literal import literal_table
from tests.conftest import assert_same_rows, duckdb_rows, rows_of

T_SQL = """
SELECT f.transaction_id, CAST(year(f.txn_date) * 10000 + month(f.txn_date) * 100 + day(f.txn_date) AS INTEGER) AS date_key,
       d.customer_key, c.category_key, f.amount, f.channel, f.txn_date
FROM bank_transactions f
JOIN ({dim}) d USING (customer_id)
JOIN (VALUES ('Groceries', 1), ('Dining', 2), ('Utilities', 3), ('Travel', 4), ('Healthcare', 5),
             ('Entertainment', 6), ('Transfer', 7), ('ATM Withdrawal', 8), ('Payroll', 9), ('Fees', 10))
     c(category, category_key) USING (category)
"""


@pytest.mark.parametrize("name", ["dim_customer", "load_audit", "skipped_transactions", "dedupe_transactions"])
@pytest.mark.parametrize("copy", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, name, copy):
    folder = request.getfixturevalue(copy)
    job = getattr(warehouse_jobs, f"run_{name}")
    assert_same_rows(job(spark, folder), folder, expected.statement(name))


@pytest.mark.parametrize("copy", ["small_dir", "odd_dir"])
def test_fact_rows_and_dense_keys(spark, request, copy):
    folder = request.getfixturevalue(copy)
    fact = warehouse_jobs.run_fact_transaction(spark, folder)
    keys = sorted(r[0] for r in fact.select("transaction_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    dim_sql = expected.statement("dim_customer").split("\n", 1)[1]
    _, want = duckdb_rows(folder, T_SQL.format(dim=dim_sql))
    assert rows_of(fact.drop("transaction_key").collect()) == rows_of(want)


def test_audit_adds_up(spark, odd_dir):
    audit = warehouse_jobs.run_load_audit(spark, odd_dir).first()
    fact = warehouse_jobs.run_fact_transaction(spark, odd_dir).count()
    skipped = warehouse_jobs.run_skipped_transactions(spark, odd_dir).count()
    total = spark.read.parquet(f"{odd_dir}/bank_transactions.parquet").count()
    assert audit["loaded"] == fact and audit["skipped"] == skipped and fact + skipped == total


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTION_FEED)


def _extract(spark, rows):
    full = []
    for cid, name, income, extract in rows:
        full.append(
            (cid, f"A{cid}", name, None, None, 40, "Employed", "Checking", Decimal("10.00"), 700, "Good",
             income, False, None, True, True, Decimal("1.00"), Decimal("0.10"), dt.date(2020, 1, 15), extract)
        )
    return spark.createDataFrame(full, schemas.CUSTOMER_EXTRACT)


def test_first_extract_wins_and_mortgage_defaults_to_zero(spark):
    extracts = _extract(
        spark,
        [
            (7, "Later Name", Decimal("90000"), dt.date(2024, 1, 1)),
            (7, "First Name", Decimal("20000"), dt.date(2023, 1, 1)),
            (3, "Only", None, dt.date(2023, 5, 1)),
        ],
    )
    dim = warehouse.dim_customer(extracts).orderBy("customer_key").collect()
    assert [(r["customer_key"], r["customer_id"], r["customer_name"], r["segment"]) for r in dim] == [
        (1, 3, "Only", "High Net Worth"),
        (2, 7, "First Name", "Mass Market"),
    ]
    assert all(r["mortgage_balance"] == Decimal("0.00") for r in dim)


def test_fact_skips_unknown_customer_and_inexact_category(spark):
    extracts = _extract(spark, [(1, "A", Decimal("1"), dt.date(2023, 1, 1))])
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    feed = _feed(
        spark,
        [
            (10, 1, dt.date(2024, 1, 1), "Dining", Decimal("-5.00"), "Online", ts),
            (10, 1, dt.date(2024, 1, 1), "Dining", Decimal("-5.00"), "Online", ts),
            (11, 2, dt.date(2024, 1, 1), "Dining", Decimal("-5.00"), "Online", ts),
            (12, 1, dt.date(2024, 1, 1), "dining", Decimal("-5.00"), "Online", ts),
            (13, 1, dt.date(2024, 1, 1), "Payroll\t", Decimal("5.00"), "Online", ts),
            (14, 1, dt.date(2024, 1, 1), None, Decimal("5.00"), "Online", ts),
        ],
    )
    fact = warehouse.fact_transaction(feed, warehouse.dim_customer(extracts), warehouse.dim_category(spark))
    assert sorted((r["transaction_id"], r["transaction_key"], r["date_key"]) for r in fact.collect()) == [
        (10, 1, 20240101),
        (10, 2, 20240101),
    ]
    reasons = sorted(
        (r["transaction_id"], r["reason"]) for r in warehouse.skipped_transactions(feed, extracts).collect()
    )
    assert reasons == [(11, "unknown_customer"), (12, "unknown_category"), (13, "unknown_category"), (14, "unknown_category")]
    audit = warehouse.load_audit(feed, extracts).first()
    assert (audit["loaded"], audit["skipped"]) == (2, 4)


def test_dedupe_keeps_first_posted(spark):
    feed = _feed(
        spark,
        [
            (1, 1, dt.date(2024, 1, 1), "Dining", Decimal("-1.00"), "A", dt.datetime(2024, 1, 3)),
            (1, 2, dt.date(2024, 1, 1), "Dining", Decimal("-2.00"), "B", dt.datetime(2024, 1, 2)),
            (2, 1, dt.date(2024, 1, 1), "Dining", Decimal("-3.00"), "C", dt.datetime(2024, 1, 2)),
            (2, 1, dt.date(2024, 1, 1), "Dining", Decimal("-3.00"), "C", dt.datetime(2024, 1, 2)),
        ],
    )
    got = sorted((r["transaction_id"], r["channel"]) for r in warehouse.dedupe_transactions(feed).collect())
    assert got == [(1, "B"), (2, "C")]


def test_constraint_check_counts_each_rule(spark):
    cats = warehouse.dim_category(spark)
    dates = warehouse.dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    cust_rows = [
        (1, 10, "A" * 31, "x" * 101, 30, "Employed", "Mass Market", 700, "Good", Decimal("1"), False, Decimal("0"), True, True, Decimal("0.1"), "Checking", dt.date(2020, 1, 1), Decimal("1")),
        (1, 11, "B", "y", 30, "Employed", "Mass Market", 700, "Good", Decimal("1"), False, Decimal("0"), True, True, Decimal("0.1"), "Checking", dt.date(2020, 1, 1), Decimal("1")),
        (3, 11, "C", "z", 30, "Employed", "Mass Market", 700, "Good", Decimal("1"), False, Decimal("0"), True, True, Decimal("0.1"), "Checking", dt.date(2020, 1, 1), Decimal("1")),
    ]
    customers = spark.createDataFrame(cust_rows, schemas.ddl(schemas.DIM_CUSTOMER))
    fact_rows = [
        (1, 100, 20240105, 1, 1, Decimal("-1.00"), "Online", dt.date(2024, 1, 5)),
        (1, 101, 20211231, 9, 1, Decimal("-1.00"), "a channel longer than twenty", dt.date(2021, 12, 31)),
        (2, 102, 20240105, 3, 42, Decimal("-1.00"), None, dt.date(2024, 1, 5)),
    ]
    fact = spark.createDataFrame(fact_rows, schemas.ddl(schemas.FACT_TRANSACTION))
    got = {
        (r["table_name"], r["constraint_name"]): r["violations"]
        for r in constraints.constraint_check(
            {"dim_date": dates, "dim_category": cats, "dim_customer": customers, "fact_transaction": fact}
        ).collect()
    }
    assert got == {
        ("dim_customer", "pk:customer_key"): 2,
        ("dim_customer", "unique:customer_id"): 2,
        ("dim_customer", "length:account_number"): 1,
        ("dim_customer", "length:customer_name"): 1,
        ("fact_transaction", "pk:transaction_key"): 2,
        ("fact_transaction", "fk:date_key"): 1,
        ("fact_transaction", "fk:customer_key"): 1,
        ("fact_transaction", "fk:category_key"): 1,
        ("fact_transaction", "length:channel"): 1,
    }


def test_clean_tables_have_no_violations(spark, small_dir):
    built = warehouse_jobs.built_tables(spark, small_dir)
    built["fact_transaction"] = built["fact_transaction"].withColumn("channel", F.substring("channel", 1, 20))
    built["dim_customer"] = built["dim_customer"].withColumn("customer_name", F.substring("customer_name", 1, 100))
    assert constraints.constraint_check(built).count() == 0


def test_category_table_is_a_jvm_literal_with_the_declared_schema(spark):
    cats = warehouse.dim_category(spark)
    assert cats.schema == schemas.DIM_CATEGORY
    assert [tuple(r) for r in cats.orderBy("category_key").collect()][:2] == [
        (1, "Groceries", "Spending"),
        (2, "Dining", "Spending"),
    ]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cats.explain()
    assert "ExistingRDD" not in buf.getvalue() and "Python" not in buf.getvalue()
    empty = literal_table(spark, [], schemas.DIM_CATEGORY)
    assert empty.schema == schemas.DIM_CATEGORY and empty.count() == 0


def test_transactions_are_not_sorted_to_find_their_customer(spark, small_dir):
    feed, extracts = tables.transaction_feed(spark, small_dir), tables.customer_extracts(spark, small_dir)
    customers = extracts.select("customer_id", F.lit(1).alias("customer_key"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.resolve_transactions(feed, customers, warehouse.dim_category(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
