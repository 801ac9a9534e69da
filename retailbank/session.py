"""Session-level helpers: the shared checkpoint folder and scratch paths.

Jobs that must pin an intermediate result (global ranks, surrogate keys)
cut its lineage with a reliable ``checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage so the pinned data survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task should sort or store at most, about 150 MB of transactions in memory.
ROWS_PER_PART = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  Raises when neither is configured,
    since a machine-local fallback would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs that pin data"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    After this, partitions and row order within them are fixed: any
    recomputation reads the checkpoint files instead of re-running the plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parts_needed(df: DataFrame) -> int:
    """Into how many parts ``df`` must be divided for :data:`ROWS_PER_PART` rows each; counts its rows."""
    return df.count() // ROWS_PER_PART + 1


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder.

    Used by whole jobs that are asked to run without an explicit output
    location; each call names a new folder, so nothing is overwritten.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
