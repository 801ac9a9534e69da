"""Clusters of customers by behaviour."""

from __future__ import annotations

from decimal import Decimal

import numpy as np

from retailbank.operators.clusters import customer_clusters

_METRICS = "customer_id long, days_since_last_txn int, frequency long, monetary decimal(22,2)"


def test_clear_groups_are_found_and_numbered_by_spend(spark):
    random = np.random.default_rng(5)
    centres = [(300, 3, 50), (4, 8, 900), (90, 60, 9_000), (2, 400, 80_000), (30, 3_000, 2_000_000)]
    rows = [
        (group * 100 + i, int(days * random.uniform(0.9, 1.1)), int(count * random.uniform(0.95, 1.05)) or 1, Decimal(int(spend * random.uniform(0.9, 1.1))))
        for group, (days, count, spend) in enumerate(centres)
        for i in range(40)
    ]
    found = {r["customer_id"]: r["cluster"] for r in customer_clusters(spark.createDataFrame(rows, _METRICS)).collect()}
    assert found == {row[0]: row[0] // 100 + 1 for row in rows}


def test_few_equal_and_no_customers(spark):
    rows = [(1, -3, 2, Decimal(10)), (2, 0, 2, Decimal(10)), (3, 0, 2, Decimal(500))]
    found = {r["customer_id"]: r["cluster"] for r in customer_clusters(spark.createDataFrame(rows, _METRICS), starts=1).collect()}
    assert found == {1: 1, 2: 1, 3: 2}
    assert customer_clusters(spark.createDataFrame([], _METRICS)).collect() == []
