"""Exact global row numbers and equal-count buckets without a single partition.

``Window.orderBy`` with no partition moves every row into one task.  Here
the rows are range-partitioned on the full sort key, sorted within each
partition and pinned with a reliable checkpoint, so the partition each row
lands in and its position inside it are fixed.  The small table of
per-partition row counts (one row per partition) gives each partition its
starting offset, and a row's global number is that offset plus its
position.  The only driver-side data is the offsets table, whose size is
the partition count, never the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailbank.session import pin

_POSITION_MASK = (1 << 33) - 1


def _tag_positions(pinned: DataFrame) -> DataFrame:
    """Add each row's partition (``_part``) and position inside it (``_pos``)."""
    return pinned.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
    )


def _with_partition_offsets(pinned: DataFrame, name: str, start: int) -> DataFrame:
    """Number the rows of a pinned frame in partition order, then row order."""
    tagged = _tag_positions(pinned)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a global window here is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def ordered_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "row_number", start: int = 1
) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in the order of ``order_by``.

    The order must be total (end it with a unique column) for the numbers
    to be reproducible; ties otherwise go in an unspecified order.
    """
    cols = list(order_by)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    return _with_partition_offsets(pin(ranged), name, start)


def sequential_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` taking each value from ``start`` to ``start + count - 1`` once.

    Which row gets which number is left open.  The rows are pinned first,
    so the numbering cannot change if a partition is recomputed.
    """
    return _with_partition_offsets(pin(df), name, start)


def equal_count_bucket(rank0: Column, n: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a zero-based rank among ``n`` ordered rows.

    Consecutive rows fill the buckets; the first ``n mod buckets`` buckets
    hold one row more than the rest, the same split as SQL ``NTILE``.
    """
    q = F.call_function("div", n, F.lit(buckets))
    r = n % buckets
    big = r * (q + 1)
    return (
        F.when(rank0 < big, F.call_function("div", rank0, q + 1) + 1)
        .otherwise(r + F.call_function("div", rank0 - big, q) + 1)
        .cast("int")
    )


def ranks_within_groups(
    df: DataFrame, group: str, order_by: Sequence[str | Column], rank: str = "_rank", size: str = "_size"
) -> DataFrame:
    """Add each row's zero-based rank within its ``group`` and the group's size.

    Equivalent to ``row_number() - 1`` and ``count(*)`` over ``partition by
    group order by ...`` but distributed: the rows are range-partitioned
    and sorted on ``(group, *order_by)`` and pinned, so each group occupies
    a run of consecutive rows across one or more partitions, and a group
    holding most of the rows is spread over many tasks.  One pass counts
    the rows and finds the first position of every group in every
    partition; that table has at most one row per partition plus one per
    group, and places every row.  ``group`` must not be null and should
    have few values, since the table is broadcast.  End ``order_by`` with
    a unique column for reproducible ranks among ties.
    """
    cols = [group, *order_by]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = _tag_positions(pin(ranged))
    cells = tagged.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_start")
    )
    # Windows over the per-partition-and-group table, never over the rows.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.select(
        "_part",
        group,
        "_start",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias(size),
    )
    return (
        tagged.join(F.broadcast(placed), ["_part", group])
        .withColumn(rank, F.col("_before") + F.col("_pos") - F.col("_start"))
        .drop("_part", "_pos", "_start", "_before")
    )


def value_positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """Where each distinct ``value`` lies among the sorted rows of its ``group``.

    Returns ``group``, ``value``, ``_first`` and ``_last`` (zero-based
    positions) and ``_n`` (rows of the group).  Rows are counted per value
    before anything is sorted, so a value that very many rows share is one
    row here.  ``group`` must not be null and should have few values.
    """
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    pinned = pin(counted.repartitionByRange(group, value)).withColumn("_part", F.spark_partition_id())
    # Windows over one row per partition and group, then within single partitions.
    cells = pinned.groupBy("_part", group).agg(F.sum("_rows").alias("_cell"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.select(
        "_part",
        group,
        F.coalesce(F.sum("_cell").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cell").over(Window.partitionBy(group)).alias("_n"),
    )
    up_to = F.sum("_rows").over(Window.partitionBy("_part", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return (
        pinned.withColumn("_up_to", up_to)
        .join(F.broadcast(placed), ["_part", group])
        .select(
            group,
            value,
            (F.col("_before") + F.col("_up_to") - F.col("_rows")).alias("_first"),
            (F.col("_before") + F.col("_up_to") - 1).alias("_last"),
            "_n",
        )
    )


def ntile_by_group(
    df: DataFrame, group: str, order_by: Sequence[str | Column], buckets: int, name: str
) -> DataFrame:
    """Equal-count buckets of rows within each value of ``group``.

    Equivalent to ``ntile(buckets) over (partition by group order by ...)``,
    computed from :func:`ranks_within_groups`.
    """
    ranked = ranks_within_groups(df, group, order_by, "_rank0", "_n")
    return ranked.withColumn(name, equal_count_bucket(F.col("_rank0"), F.col("_n"), buckets)).drop(
        "_rank0", "_n"
    )
