"""Distributed row numbers and buckets equal the native single-partition window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailbank.operators.ranking import ntile_by_group, ordered_row_numbers, sequential_ids


def test_row_numbers_are_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 30)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(13)
    got = ordered_row_numbers(df, ["v", "id"], "n", start=5).orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(5, 2005))
    assert [(r["v"], r["id"]) for r in got] == sorted((v, i) for i, v in rows)


def test_buckets_equal_native_ntile_with_ties(spark):
    rng = random.Random(11)
    rows = [(i, g, rng.randint(0, 9)) for i in range(1, 1500) for g in ("a", "b") if rng.random() < 0.7]
    df = spark.createDataFrame(rows, "id long, g string, v int").repartition(9)
    ours = ntile_by_group(df, "g", ["v", "id"], 5, "bucket")
    native = df.withColumn("native", F.ntile(5).over(Window.partitionBy("g").orderBy("v", "id")))
    joined = ours.join(native, ["id", "g", "v"])
    assert joined.count() == df.count()
    assert joined.filter(F.col("bucket") != F.col("native")).count() == 0
    sizes = [r["count"] for r in ours.groupBy("g", "bucket").count().collect()]
    by_group = {}
    for r in ours.groupBy("g", "bucket").count().collect():
        by_group.setdefault(r["g"], []).append(r["count"])
    assert all(max(c) - min(c) <= 1 for c in by_group.values()) and sizes


def test_hot_group_spread_over_many_partitions(spark):
    rng = random.Random(5)
    # One group holds most rows; the others are small, one of them a single row.
    rows = [(i, "hot", rng.randint(0, 40)) for i in range(1, 3001)]
    rows += [(i, "warm", rng.randint(0, 3)) for i in range(3001, 3101)]
    rows += [(3101, "lone", 7)]
    df = spark.createDataFrame(rows, "id long, g string, v int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = df.repartitionByRange("g", "v", "id")
        assert ranged.rdd.getNumPartitions() > 4
        ours = ntile_by_group(df, "g", ["v", "id"], 7, "bucket").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    native = {
        r["id"]: r["native"]
        for r in df.withColumn("native", F.ntile(7).over(Window.partitionBy("g").orderBy("v", "id"))).collect()
    }
    assert len(ours) == len(rows)
    assert all(r["bucket"] == native[r["id"]] for r in ours)


def test_seven_equal_values_split_in_key_order(spark):
    df = spark.createDataFrame([(i, "f", 3) for i in range(1, 8)], "id long, g string, v int")
    got = ntile_by_group(df, "g", ["v", "id"], 5, "b").orderBy("id").collect()
    assert [r["b"] for r in got] == [1, 1, 2, 2, 3, 4, 5]


def test_small_groups_fewer_rows_than_buckets(spark):
    df = spark.createDataFrame([(1, "g", 5), (2, "g", 1), (3, "g", 9)], "id long, g string, v int")
    got = ntile_by_group(df, "g", ["v", "id"], 5, "b").orderBy("v").collect()
    assert [r["b"] for r in got] == [1, 2, 3]


def test_sequential_ids_cover_range_once(spark):
    df = spark.range(0, 3000, numPartitions=7).withColumn("x", F.col("id") % 5)
    keyed = sequential_ids(df.filter(F.col("x") != 2), "k", start=101)
    keys = sorted(r["k"] for r in keyed.collect())
    assert keys == list(range(101, 101 + 2400))
