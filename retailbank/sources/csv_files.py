"""CSV export of tables, readable back to the same values.

Files are UTF-8 with one header line; fields holding commas, quotes or
line breaks are double-quoted with inner quotes doubled; nulls are empty
fields while empty strings are written as ``""``; dates are ISO; decimals
keep their places; booleans are written ``True`` / ``False``.  White space
inside values is kept as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailbank import schemas

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Booleans as True / False; every other type keeps Spark's own text form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "True").when(~c, "False")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header-first CSV files under the folder ``path``."""
    _as_text(df).write.mode(mode).options(**_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``(file_name, line_no, line)``.

    Files may be split across tasks and several splits may share a task.
    Each line's number is the count of lines before it in earlier splits of
    its file (prefix sums over a table with one row per split) plus its
    position inside its own split, so no file is ever read by one task as
    a whole.  ``file_name`` is the file's base name.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file split: bounded by the number of splits, not lines.
    before = F.sum("_n").over(
        Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("file_name", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return raw.join(F.broadcast(offsets), ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_customers_csv(spark: SparkSession, path: str):
    """Customer rows of the customer CSV files under ``path``, bound by header name.

    Quoted fields may hold line breaks.  Returns the parse result: typed rows
    and quarantined records, both numbered from 1 behind the header.
    """
    from retailbank.sources import csv_records

    return csv_records.customer_folder(spark, path)


def read_transactions_csv(spark: SparkSession, path: str):
    """Feed rows of the transaction CSV files under ``path``, bound by header name."""
    from retailbank.sources import csv_lines

    return csv_lines.parse_lines(
        read_lines(spark, path),
        schemas.TRANSACTION_CSV,
        required=["transaction_id", "customer_id", "txn_date", "amount"],
        plain_amount=True,
    )
