"""Streaming jobs end equal to their batch reports, across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from retailbank import schemas
from retailbank.operators import lifecycle, spending, warehouse
from retailbank.streaming import feed as streams
from tests.conftest import rows_of


def _extracts(spark):
    rows = [
        (cid, f"A{cid}", f"Name {cid}", None, None, 40, "Employed", "Checking", Decimal("10.00"), 700, "Good",
         Decimal(str(20000 * cid)), False, Decimal("0"), True, True, Decimal("1.00"), Decimal("0.10"), dt.date(2020, 1, 15), dt.date(2023, 1, 1))
        for cid in (1, 2, 3)
    ]
    return spark.createDataFrame(rows, schemas.CUSTOMER_EXTRACT)


def _batches():
    """Feed rows in posting order, in three deliveries; the last holds a late posting."""
    t = dt.datetime
    return [
        [
            (1, 1, dt.date(2026, 3, 2), "Dining", Decimal("-10.00"), "Online", t(2026, 3, 2, 9)),
            (2, 2, dt.date(2026, 3, 3), "Payroll", Decimal("900.00"), "Branch", t(2026, 3, 3, 9)),
            (2, 2, dt.date(2026, 3, 3), "Payroll", Decimal("900.00"), "Branch", t(2026, 3, 3, 9)),
        ],
        [
            (3, 1, dt.date(2026, 4, 1), "Fees", Decimal("0.00"), "ATM", t(2026, 4, 1, 9)),
            (4, 9, dt.date(2026, 4, 1), "Fees", Decimal("-1.00"), "ATM", t(2026, 4, 1, 9)),
            (5, 3, dt.date(2026, 4, 2), "Gift Cards", Decimal("-1.00"), "ATM", t(2026, 4, 2, 9)),
        ],
        [
            (6, 3, dt.date(2026, 3, 20), "Travel", Decimal("-250.55"), "Mobile", t(2026, 6, 25, 9)),
            (7, 1, dt.date(2026, 6, 29), "Dining", Decimal("-0.01"), "Online", t(2026, 6, 29, 9)),
        ],
    ]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, schemas.TRANSACTION_FEED).coalesce(1).write.mode("append").parquet(landing)


def _all_rows(spark):
    return spark.createDataFrame([r for b in _batches() for r in b], schemas.TRANSACTION_FEED)


def test_monthly_trends_stream_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(base, n) for n in ("landing", "state", "ckpt"))
    extracts = _extracts(spark)
    taken = []
    for rows in _batches():
        _land(spark, landing, rows)
        streams.customer_month_stream(streams.read_feed_stream(spark, landing, 1), extracts, out, ckpt)
        taken += rows  # between two batches a reader sees the months of all rows taken in so far
        so_far = spending.monthly_trends(warehouse.categorised(spark.createDataFrame(taken, schemas.TRANSACTION_FEED)), warehouse.customer_profile(extracts))
        assert rows_of(streams.monthly_trends_from_stream(spark, out).collect()) == rows_of(so_far.collect())
    got = streams.monthly_trends_from_stream(spark, out)
    want = spending.monthly_trends(warehouse.categorised(_all_rows(spark)), warehouse.customer_profile(extracts))
    assert rows_of(got.collect()) == rows_of(want.collect())
    march = [r for r in got.collect() if r["month"] == dt.date(2026, 3, 1)][0]
    assert (march["total_transactions"], march["active_customers"], march["spending_transactions"]) == (4, 3, 2)


def test_churn_stream_equals_batch_and_replay_counts_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(base, n) for n in ("landing", "state", "ckpt"))
    extracts = _extracts(spark)
    profile = warehouse.customer_profile(extracts)
    for rows in _batches():
        _land(spark, landing, rows)
        streams.customer_month_stream(streams.read_feed_stream(spark, landing), extracts, out, ckpt)
    # A restart with nothing new changes nothing.
    streams.customer_month_stream(streams.read_feed_stream(spark, landing), extracts, out, ckpt)
    got = streams.churn_flags_from_stream(spark, out, profile)
    txns = warehouse.categorised(_all_rows(spark))
    want = lifecycle.churn_flags(lifecycle.customer_activity(txns, profile), profile)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_fact_stream_equals_batch_fact(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, fact, ckpt = (os.path.join(base, n) for n in ("landing", "fact", "ckpt"))
    extracts = _extracts(spark)
    dim = warehouse.dim_customer(extracts)
    cats = warehouse.dim_category(spark)
    for rows in _batches():
        _land(spark, landing, rows)
        streams.load_fact_stream(streams.read_feed_stream(spark, landing, 1), dim, cats, fact, ckpt)
    got = streams.read_streamed_fact(spark, fact)
    want = warehouse.fact_transaction(_all_rows(spark), dim, cats).drop("transaction_key")
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert got.count() == 6
