"""Versions of customer attributes, built at once and by merging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retailbank.operators import history, warehouse
from retailbank.plans import versions
from retailbank.sources import tables
from retailbank.sources import warehouse_store as store


def _expected(extracts):
    """Versions by a plain loop over each customer's extracts."""
    found = {}
    for row in sorted(extracts.distinct().collect(), key=lambda r: (r["customer_id"], r["extract_date"])):
        kept = found.setdefault(row["customer_id"], [])
        ignored = ("customer_id", "extract_date", "email", "phone", "last_transaction_amount")
        state = {c: v or 0 if c == "mortgage_balance" else v for c, v in row.asDict().items() if c not in ignored}
        if not kept or kept[-1][1] != state:
            kept.append((row["extract_date"], state))
    return {
        (customer, n + 1): (day, kept[n + 1][0] - dt.timedelta(1) if n + 1 < len(kept) else None, state["customer_name"], state["annual_income"])
        for customer, kept in found.items()
        for n, (day, state) in enumerate(kept)
    }


def test_history_matches_a_plain_loop_and_merging_changes_nothing(spark, small_dir, tmp_path):
    extracts = tables.customer_extracts(spark, small_dir)
    ties = extracts.distinct().groupBy("customer_id", "extract_date").count().where("count > 1")
    extracts = extracts.join(ties, "customer_id", "left_anti").select(*extracts.columns)
    whole = history.customer_history(extracts)
    got = {(r["customer_id"], r["version"]): (r["valid_from"], r["valid_to"], r["customer_name"], r["annual_income"]) for r in whole.collect()}
    assert got == _expected(extracts) and max(version for _, version in got) > 1
    root = str(tmp_path / "history")
    days = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    for day in (days[0], days[len(days) // 2], days[-1], days[-1]):
        versions.merge_extracts(spark, extracts.where(F.col("extract_date") <= F.lit(day)), root)
    merged = versions.read_history(spark, root)
    assert merged.columns == whole.columns
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_second_files_of_a_day_and_late_files_count(spark, small_dir, tmp_path):
    extracts = tables.customer_extracts(spark, small_dir)
    day, half = F.dayofyear("extract_date") % 3, F.col("customer_id") % 2 == 0
    root = str(tmp_path / "history")
    for part in (day == 1, (day == 2) & half, (day == 2) & ~half, day == 0, day == 1):
        versions.merge_extracts(spark, extracts.where(part), root)
    merged, whole = versions.read_history(spark, root), history.customer_history(extracts)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    assert len(store.committed_load_ids(spark, root)) == 4  # the repeated part publishes nothing


def test_newer_extracts_leave_closed_versions_in_place(spark, small_dir, tmp_path):
    extracts = tables.customer_extracts(spark, small_dir)
    root, years = str(tmp_path / "history"), F.year("extract_date")
    last = extracts.agg(F.max(years)).first()[0]
    for part in (years < last - 1, years == last - 1, years == last):
        versions.merge_extracts(spark, extracts.where(part), root)
    merged, whole = versions.read_history(spark, root), history.customer_history(extracts)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))
    closed = store.committed_loads(spark, root).where("table_name = 'customer_history'")
    assert closed.agg(F.sum("rows_written")).first()[0] == whole.where("not is_current").count()
    assert {row["replaced"] for row in closed.collect()} == {None}


def test_a_value_that_returns_starts_a_new_version_and_nulls_are_equal(spark, small_dir):
    one = tables.customer_extracts(spark, small_dir).limit(1).drop("extract_date", "age")
    steps = [("2024-01-01", None), ("2024-02-01", None), ("2024-03-01", 40), ("2024-04-01", None)]
    extracts = one.crossJoin(spark.createDataFrame(steps, "day string, age int")).withColumn("extract_date", F.to_date("day")).drop("day")
    rows = history.customer_history(extracts).orderBy("version").collect()
    assert [(str(r["valid_from"]), str(r["valid_to"]), r["age"], r["is_current"]) for r in rows] == [
        ("2024-01-01", "2024-02-29", None, False),
        ("2024-03-01", "2024-03-31", 40, False),
        ("2024-04-01", "None", None, True),
    ]


def test_transactions_take_the_version_of_their_day(spark, small_dir):
    found = versions.run_transactions_at_their_time(spark, small_dir).collect()
    spans = {}
    for r in history.customer_history(tables.customer_extracts(spark, small_dir)).orderBy("version").collect():
        spans.setdefault(r.customer_id, []).append(r)
    known = warehouse.categorised(tables.transaction_feed(spark, small_dir)).collect()
    want = []
    for t in known:
        if t.customer_id in spans:
            own = [v for v in spans[t.customer_id] if v.valid_from <= t.txn_date][-1:] or spans[t.customer_id][:1]
            want += [(t.transaction_id, t.customer_id, t.txn_date, t.category, t.amount, v.version, v.segment, v.credit_tier, v.annual_income) for v in own]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert {r.version for r in found} > {1}


def test_transactions_are_not_sorted_to_find_their_version(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = versions.run_transactions_at_their_time(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
