"""Every version of a customer's attributes, with the days each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbank.operators import warehouse

_VALIDITY = ["customer_id", "version", "valid_from", "valid_to", "is_current"]


def daily_rows(extracts: DataFrame) -> DataFrame:
    """One row per customer and extract day.

    Differing rows of one day are settled as in the customer dimension, so the
    choice is reproducible and does not depend on which came first.
    """
    rest = [c for c in extracts.columns if c not in ("customer_id", "extract_date")]
    daily = extracts.groupBy("customer_id", "extract_date").agg(F.min(F.struct(*rest)).alias("_row"))
    return daily.select("customer_id", "extract_date", "_row.*").select(*extracts.columns)


def _dated_attributes(extracts: DataFrame) -> DataFrame:
    """The dimension's attributes of every customer and extract day, which is in ``valid_from``."""
    return warehouse.dimension_attributes(daily_rows(extracts).withColumnRenamed("extract_date", "valid_from"), "valid_from")


def _versions(dated: DataFrame) -> DataFrame:
    """Number the runs of equal attributes of each customer."""
    attributes = [c for c in dated.columns if c not in ("customer_id", "valid_from")]
    by_day = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct(*attributes)
    starts = dated.select(
        "*",
        F.row_number().over(by_day).alias("_position"),
        state.eqNullSafe(F.lag(state).over(by_day)).alias("_same"),
    ).where("_position = 1 OR NOT _same")
    following = F.lead("valid_from").over(by_day)
    return starts.select(
        "customer_id",
        F.row_number().over(by_day).cast("int").alias("version"),
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
        *attributes,
    )


def customer_history(extracts: DataFrame) -> DataFrame:
    """One row per version of each customer in ``extracts``.

    A version starts on the day of the first extract whose attributes differ
    from the extract before (nulls equal each other; text compares exactly)
    and ends the day before the next version.  ``valid_to`` is null and
    ``is_current`` true for the last one.
    """
    return _versions(_dated_attributes(extracts))


def rebuilt_history(history: DataFrame, extracts: DataFrame) -> DataFrame:
    """``history`` with the customers in ``extracts``, which holds all of their extracts, built anew."""
    untouched = history.join(extracts.select("customer_id").distinct(), "customer_id", "left_anti")
    return untouched.select(*history.columns).unionByName(customer_history(extracts))


def continued_history(current: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each customer's versions from the ``current`` one on, with newer ``extracts`` added.

    Customers without a current version start with their first.
    """
    begun = current.drop("version", "valid_to", "is_current")
    before = current.select("customer_id", (F.col("version") - 1).alias("_before"))
    found = _versions(begun.unionByName(_dated_attributes(extracts))).join(before, "customer_id", "left")
    return found.withColumn("version", F.col("version") + F.coalesce("_before", F.lit(0))).select(*current.columns)


def at_their_time(txns: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction of a known customer with the attributes that were valid on its day.

    That is the customer's latest version from that day or before; earlier
    transactions take the first.  ``version``, ``segment``, ``credit_tier`` and
    ``annual_income`` follow the transaction's own columns.  A customer's versions
    travel as one array, at most one entry per extract, so no row is multiplied.
    The arrays are looked up in hash tables, one per task, so the transactions need
    no sorting.
    """
    attributes = ["version", "segment", "credit_tier", "annual_income"]
    versions = history.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", *attributes))).alias("_versions"))
    begun = F.filter("_versions", lambda v: v["valid_from"] <= F.col("txn_date"))
    valid = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.col("_versions")[0])
    own = ["transaction_id", "customer_id", "txn_date", "category", "amount"]
    return txns.join(versions.hint("shuffle_hash"), "customer_id").withColumn("_valid", valid).select(*own, *(F.col(f"_valid.{a}").alias(a) for a in attributes))
