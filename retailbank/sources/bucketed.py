"""Tables stored in buckets of one key, so that joining and grouping by it needs no shuffle.

Every row of a bucket has the same hash of the key.  Two tables with equally many
buckets are joined bucket by bucket, straight from their files.  The number of
buckets stays with the table, so choose it for the size it will grow to: a task
reads a whole bucket, and all rows of one key share one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` under ``path`` in ``buckets`` sorted by ``key``; the session names the table only for the write."""
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # an external table, whose files stay


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The table that :func:`write_bucketed` wrote under ``path`` with the same ``key`` and ``buckets``."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    place = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)
