"""Intermediate tables in the cluster's shared folder, and sums of count vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in a new shared folder and read it back.

    Later steps read the files, so a lost executor never makes them repeat
    the work behind the table.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


_SLICE = 1 << 16


def summed_counts(df: DataFrame, size: int, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Add up one fixed-size count vector per task of ``df``.

    ``count`` turns a task's batches into ``size`` counts.  The vectors are
    cut into slices that are added on the executors in two steps, so only
    ``size`` numbers, however large the input, reach the driver.
    """

    def of_task(batches):
        counts = count(batches)
        if counts.any():
            salt = int(np.random.default_rng().integers(64))
            for at in range(0, size, _SLICE):
                piece = counts[at : at + _SLICE]
                kind = np.min_scalar_type(int(piece.max()))
                yield pa.RecordBatch.from_pydict({"slice": [at // _SLICE], "salt": [salt], "width": [kind.itemsize], "counts": [piece.astype(kind).tobytes()]})

    def added(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for width, counts in zip(batch["width"].to_pylist(), batch["counts"], strict=True):
                total = total + np.frombuffer(counts.as_buffer(), f"u{width}").astype(np.uint64)
        kind = np.min_scalar_type(int(total.max()))
        yield pa.RecordBatch.from_pydict({"slice": [key[0].as_py()], "salt": [0], "width": [kind.itemsize], "counts": [total.astype(kind).tobytes()]})

    schema = "slice long, salt long, width long, counts binary"
    slices = df.mapInArrow(of_task, schema).groupBy("slice", "salt").applyInArrow(added, schema).groupBy("slice").applyInArrow(added, schema)
    total = np.zeros(size, np.uint64)
    for row in slices.select("slice", "width", "counts").toLocalIterator():
        part = np.frombuffer(row["counts"], f"u{row['width']}")
        total[row["slice"] * _SLICE :][: len(part)] = part
    return total


def stable_hash(column: str):
    """The CRC-32 of a column's value as text."""
    return F.crc32(F.col(column).cast("string"))
