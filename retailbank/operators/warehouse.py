"""Build the star schema: calendar, categories, customers and facts.

The fact load resolves natural keys (customer id, category name) to
surrogate keys.  Rows whose customer is in no extract, or whose category is
not exactly one of the ten names, are skipped rather than loaded; the audit
and skipped-row operators account for them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.functions import calendar, labels
from retailbank.operators.ranking import ordered_row_numbers, sequential_ids
from retailbank.sources.literal import literal_table

# Customer extract columns carried into the customer dimension, in output order.
_PROFILE_COLUMNS = [
    "customer_id",
    "account_number",
    "customer_name",
    "age",
    "employment_status",
    "segment",
    "credit_score",
    "credit_tier",
    "annual_income",
    "has_active_loan",
    "mortgage_balance",
    "overdraft_protection",
    "is_online_banking",
    "risk_score",
    "account_type",
    "account_created_date",
    "current_balance",
]


def dim_date(
    spark: SparkSession, start: _dt.date = schemas.CALENDAR_START, end: _dt.date = schemas.CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``week`` counts Monday-started weeks with days before the first Monday
    in week 0; ``day_of_week`` runs Monday 1 to Sunday 7; weekends are
    days 6 and 7.
    """
    days = (end - start).days + 1
    d = F.col("full_date")
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    ).select(
        calendar.date_key(d).alias("date_key"),
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        calendar.week_of_year_monday(d).alias("week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        calendar.day_of_week_monday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (calendar.day_of_week_monday(d) >= 6).alias("is_weekend"),
    )


def dim_category(spark: SparkSession) -> DataFrame:
    """The ten transaction categories, keyed 1 to 10 in their listed order."""
    rows = [(i + 1, name, group) for i, (name, group) in enumerate(schemas.CATEGORIES)]
    return literal_table(spark, rows, schemas.DIM_CATEGORY)


def first_extract(extracts: DataFrame, order_by: tuple[str, ...] = ("extract_date",)) -> DataFrame:
    """One row per ``customer_id``: its first row in ``order_by`` order.

    By default that is the row from the earliest extract, so later
    deliveries of a known customer change nothing.  When differing rows
    tie on ``order_by``, the smallest row (comparing the remaining columns
    in order) is kept, so the choice is reproducible.  The aggregate keeps
    one candidate per customer on each executor before shuffling, so a
    customer that repeats in many extracts costs no more than a distinct one.
    """
    rest = [c for c in extracts.columns if c != "customer_id" and c not in order_by]
    return extracts.groupBy("customer_id").agg(
        F.min(F.struct(*order_by, *rest)).alias("_first")
    ).select("customer_id", "_first.*")


def customer_profile(extracts: DataFrame, order_by: tuple[str, ...] = ("extract_date",)) -> DataFrame:
    """Customer dimension rows without the surrogate key.

    Columns keep their delivered values (no trimming or case changes);
    ``is_online_banking_active`` is renamed ``is_online_banking``, a null
    mortgage balance becomes 0, the income segment is added and the
    delivered credit tier is kept as delivered.  Email, phone, the last
    transaction amount and the extract date are dropped.
    """
    return dimension_attributes(first_extract(extracts, order_by))


def dimension_attributes(rows: DataFrame, *keep: str) -> DataFrame:
    """Extract rows with the columns of the customer dimension, after those in ``keep``."""
    return rows.select(
        *keep,
        "customer_id",
        "account_number",
        "customer_name",
        "age",
        "employment_status",
        labels.income_segment(F.col("annual_income")).alias("segment"),
        "credit_score",
        "credit_tier",
        "annual_income",
        "has_active_loan",
        F.coalesce(F.col("mortgage_balance"), F.lit(0).cast("decimal(12,2)")).alias("mortgage_balance"),
        "overdraft_protection",
        F.col("is_online_banking_active").alias("is_online_banking"),
        "risk_score",
        "account_type",
        "account_created_date",
        "current_balance",
    )


def with_customer_keys(profile: DataFrame, start: int = 1) -> DataFrame:
    """Number customers ``start``, ``start + 1``, ... by ``customer_id`` ascending."""
    keyed = ordered_row_numbers(profile, ["customer_id"], name="customer_key", start=start)
    return keyed.select(F.col("customer_key").cast("int").alias("customer_key"), *_PROFILE_COLUMNS)


def dim_customer(extracts: DataFrame, start: int = 1) -> DataFrame:
    """The customer dimension: first delivery per customer, keyed 1 to n by id."""
    return with_customer_keys(customer_profile(extracts), start)


def known_category(category: str = "category"):
    """Condition: the category is exactly one of the ten names (case and spaces matter)."""
    return F.col(category).isin(*schemas.CATEGORY_NAMES)


def categorised(feed: DataFrame) -> DataFrame:
    """Feed rows whose category is one of the ten names.

    The condition is a plain ``IN`` list, which reaches the Parquet scan as
    a pushed filter.  The customer condition is left to the caller, who can
    apply it after aggregating to customer grain.
    """
    return feed.filter(known_category())


def resolve_transactions(
    feed: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Fact rows without ``transaction_key``.

    Natural keys are swapped for surrogate keys by inner joins, so rows of
    an unknown customer or category drop out.  The category lookup (ten
    rows) is always broadcast.  The customers' keys are looked up in hash
    tables, one per task, so the transactions need no sorting; adaptive
    execution splits a hot customer.
    """
    lookup = customers.select("customer_id", "customer_key").hint("shuffle_hash")
    cats = F.broadcast(categories.select(F.col("category_name").alias("category"), "category_key"))
    return (
        categorised(feed)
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
        )
    )


def fact_transaction(
    feed: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    key_start: int = 1,
) -> DataFrame:
    """The transaction fact: resolved feed rows with a dense ``transaction_key``.

    Keys run from ``key_start`` up, one per row; which row gets which is
    unspecified.  ``transaction_id`` is not made unique: repeated feed rows
    stay repeated.  The resolved rows are pinned before they are numbered,
    so whatever reads the fact later does not resolve the feed again.
    """
    keyed = sequential_ids(resolve_transactions(feed, customers, categories), "transaction_key", start=key_start)
    return keyed.select(*schemas.FACT_TRANSACTION.fieldNames())


def load_audit(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: ``loaded`` feed rows the fact load keeps, ``skipped`` the rest.

    Feed rows are first counted per customer id and category validity (a
    map-side partial aggregate), so the customer check joins customer-grain
    rows rather than every transaction.
    """
    per_customer = feed.groupBy("customer_id", known_category().alias("_known_category")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    ids = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    flagged = per_customer.join(ids, "customer_id", "left")
    kept = F.coalesce(F.col("_known_customer"), F.lit(False)) & F.coalesce(F.col("_known_category"), F.lit(False))
    return flagged.agg(
        F.coalesce(F.sum(F.when(kept, F.col("_rows"))), F.lit(0)).cast("long").alias("loaded"),
        F.coalesce(F.sum(F.when(~kept, F.col("_rows"))), F.lit(0)).cast("long").alias("skipped"),
    )


def skipped_transactions(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Feed rows the fact load skips, unchanged, with a ``reason``.

    ``unknown_customer`` when the customer id is in no extract, otherwise
    ``unknown_category`` when the category is null or not exactly one of
    the ten names.  Together with the loaded rows they make up the feed.
    """
    ids = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    reason = F.when(F.col("_known_customer").isNull(), "unknown_customer").when(
        ~F.coalesce(known_category(), F.lit(False)), "unknown_category"
    )
    return (
        feed.join(ids, "customer_id", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*schemas.TRANSACTION_FEED.fieldNames(), "reason")
    )


def dedupe_transactions(feed: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the one posted first.

    Exact repeats collapse to one row.  Differing rows sharing an id and
    the earliest posting time are settled by comparing the remaining
    columns, so the choice is reproducible.  Nothing else is filtered.
    Off by default in the load: the warehouse keeps re-delivered rows
    unless a caller asks for this step.
    """
    rest = [c for c in feed.columns if c not in ("transaction_id", "posted_at")]
    return (
        feed.groupBy("transaction_id")
        .agg(F.min(F.struct("posted_at", *rest)).alias("_first"))
        .select("transaction_id", "_first.*")
        .select(*feed.columns)
    )
