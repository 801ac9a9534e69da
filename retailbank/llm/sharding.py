"""Training shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled and
ranked, and a row's place is its rank as a share of its source.  Sorted by
place, the sources are interleaved in proportion to their sizes, so any stretch
of that order holds nearly the mixture of the whole table.  Shards are
consecutive stretches of equally many rows.

Ranks come from windows over narrow slices of the shuffled order, so a source
that holds most rows is ranked by many tasks.  Slices are cut by hash and by
place, which are spread evenly, whatever the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailbank.llm.stored import stored

#: Slices that each source, and then the interleaved order, is ranked in.
SLICES = 4096


def _ranked(rows: DataFrame, group: list[str], order: list[str], rank: str, size: str) -> DataFrame:
    """``rows`` with their ``rank`` from 0 within ``group``, and the group's ``size``.

    The rows' ``slice`` must rise with their order.  Only counts per slice are
    summed over a whole group.
    """
    counts = rows.groupBy(*group, "slice").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.select(*group, "slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_rows").over(whole).alias(size))
    within = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(*order)) - 1
    return rows.withColumn("_within", within).join(placed, [*group, "slice"]).withColumn(rank, F.col("_earlier") + F.col("_within")).drop("_earlier", "_within", "slice")


def interleaved(docs: DataFrame, shards: int = 16, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with their ``shard`` from 0 and their ``slot``, gapless from 0 within it.

    Shard sizes differ by one row at most, and each holds its share of every
    source.  Rows without a source form one of their own.  ``seed`` and ``key``
    decide the shuffle; rows with equal keys are ordered by their other
    columns, so a repeated run gives the same shards.  Columns named ``shard``
    or ``slot`` are replaced; an empty table gives none.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.select(F.struct(*kept).alias("row"), named.alias("stratum"), F.xxhash64(F.lit(seed), key).alias("shuffled"))
    rows = stored(rows.withColumn("slice", F.floor((F.col("shuffled") / 2.0**64 + 0.5) * SLICES)), "sharding-rows")
    ranked = _ranked(rows, ["stratum"], ["shuffled", "row"], "rank", "size")
    place = (F.col("rank") + 0.5) / F.col("size")
    mixed = ranked.select("row", "stratum", "shuffled", place.alias("place"), F.floor(place * SLICES).alias("slice"))
    ordered = _ranked(stored(mixed.withColumn("all", F.lit(0)), "sharding-places"), ["all"], ["place", "stratum", "shuffled", "row"], "rank", "size")
    shard = F.call_function("div", F.col("rank") * shards, F.col("size"))
    start = F.call_function("div", shard * F.col("size") + shards - 1, F.lit(shards))
    return ordered.select("row.*", shard.cast("int").alias("shard"), (F.col("rank") - start).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the result of :func:`interleaved` as one folder per shard, its rows in the order of their slots."""
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark, folder: str) -> DataFrame:
    """The shard and slot of every row of ``documents``, of equally many rows a shard (the law ``rows``).

    ``size`` is the text's length in UTF-8 bytes plus 1; a null text counts as
    empty.  ``grown_shard`` is null, since adding a shard moves any row.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleaved(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
