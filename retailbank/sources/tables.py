"""Readers for the bank's raw input tables, stored as Parquet.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Readers declare the schema instead of trusting the files, so
a file with a drifted type fails at the scan rather than deep in a report.
Column pruning and filter pushdown still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailbank import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def customer_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer extract rows (``bank_customers``): one per customer per delivery."""
    return spark.read.schema(schemas.CUSTOMER_EXTRACT).parquet(table_path(folder, "bank_customers"))


def transaction_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction feed rows (``bank_transactions``), repeats and all."""
    return spark.read.schema(schemas.TRANSACTION_FEED).parquet(table_path(folder, "bank_transactions"))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered CSV files (``landing_lines``)."""
    return spark.read.schema(schemas.LANDING_LINES).parquet(table_path(folder, "landing_lines"))


def customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole delivered customer CSV files (``customer_files``), one row each."""
    return spark.read.schema("file_name string, content string").parquet(table_path(folder, "customer_files"))
