"""Streaming versions of the fact load, the monthly trends and churn status.

The feed arrives as Parquet files in a landing folder; the file source
reads them oldest first, a bounded number per micro-batch.  Progress lives
in each query's checkpoint folder, so a stopped query resumes after the
last committed micro-batch: nothing is lost and nothing is counted twice.

* The fact load is a stateless stream-static join written by the
  exactly-once Parquet file sink, partitioned by transaction month.
* Monthly trends and churn status come from a customer-month summary, to which
  each micro-batch adds its own sums under its batch id, so a replayed batch
  counts once.  No watermark and no streaming state is needed: postings arrive
  up to months after their value day, and each is just a sum for an old month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailbank import schemas
from retailbank.functions import calendar
from retailbank.operators import lifecycle, summary, warehouse
from retailbank.plans import customer_months
from retailbank.session import pin


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files landing in ``source`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schemas.TRANSACTION_FEED).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def load_fact_stream(
    stream: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    fact_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append resolved fact rows of every available feed file, then stop.

    Rows of unknown customers or categories are skipped.  Output rows are
    the fact's columns without ``transaction_key`` (a dense key needs a
    global count, which a stream does not have) plus ``txn_month``, the
    partition column.  Run it again to pick up files that landed since.
    The customer key lookup is pinned once, so micro-batches join against
    a fixed copy instead of recomputing the dimension each time.
    """
    lookup = pin(customers.select("customer_id", "customer_key"))
    cats = F.broadcast(categories.select(F.col("category_name").alias("category"), "category_key"))
    rows = (
        warehouse.categorised(stream)
        .join(cats, "category")
        .join(lookup, "customer_id")
        .select(
            "transaction_id",
            calendar.date_key(F.col("txn_date")).alias("date_key"),
            "customer_key",
            "category_key",
            "amount",
            "channel",
            "txn_date",
            calendar.month_start(F.col("txn_date")).alias("txn_month"),
        )
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("txn_month")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def read_streamed_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact rows written by :func:`load_fact_stream`, committed batches only."""
    return spark.read.parquet(fact_path).select(
        "transaction_id", "date_key", "customer_key", "category_key", "amount", "channel", "txn_date"
    )


def customer_month_stream(
    stream: DataFrame,
    customers: DataFrame,
    out: str,
    checkpoint: str,
) -> StreamingQuery:
    """Keep the customer-month summary and the monthly trends under ``out`` up to date from every available file.

    Rows count in the month of their value day however late they are posted.
    Each micro-batch adds its own sums and publishes the months that it changed,
    so a reader between two batches sees exactly the rows taken in so far.
    """
    spark, known = stream.sparkSession, pin(customers.select("customer_id").distinct())

    def merge(batch: DataFrame, batch_id: int) -> None:
        customer_months.merge_batch(spark, batch, known, out, f"batch-{batch_id:012d}")

    query = (
        warehouse.categorised(stream)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def monthly_trends_from_stream(spark: SparkSession, out: str) -> DataFrame:
    """The monthly trend report of the batches taken in so far, as published with the last one."""
    return customer_months.read_trends(spark, out)


def churn_flags_from_stream(
    spark: SparkSession, out: str, customers: DataFrame, as_of: _dt.date = schemas.DEFAULT_AS_OF
) -> DataFrame:
    """The churn report at ``as_of`` from the customer-month summary written so far."""
    activity = summary.activity_from_summary(customer_months.read_summary(spark, out))
    return lifecycle.churn_flags(activity, customers, as_of)
