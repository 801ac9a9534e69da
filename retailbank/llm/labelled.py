"""Labelled documents for fitting: held-out folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, target, part) of at most ``max_rows`` labelled documents that are not held out.

    The rows with the smallest id hashes are taken, so the choice is random
    and stable.  ``part`` (0 to 9) deals them out for steps that must not
    learn from the same rows.  Only the chosen ids are broadcast.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id"))).where(F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)).cast("int"))
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
