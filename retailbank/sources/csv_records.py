"""Records of delivered CSV files in a folder, each file read by many tasks.

A quoted field may hold line breaks, so whether a line starts a record depends
on every quote before it in its file.  Each line therefore tells only what it
does to the state: whether a field is still open behind it, if none was open
before it and if one was.  These answers are combined, first within the part of
a file that one task reads and then over the parts, a table with one row each.
That gives the true state before every line, wherever the file was divided.
Only lines of records that span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailbank import schemas
from retailbank.session import pin
from retailbank.sources import csv_lines

# The inside of a quoted field, quotes doubled; then a whole field, quoted or not.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_WHOLE = rf'(?:"{_INSIDE}"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
# Text that starts outside quotes, or inside, and ends inside a quoted field.
_OPENS = rf'(?:{_WHOLE}[,\r])*+"{_INSIDE}\z'
_FROM_OUTSIDE = rf"\A{_OPENS}"
_FROM_INSIDE = rf'\A{_INSIDE}(?:\z|"[^,\r]*+[,\r]{_OPENS})'


def _combined(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """``outside`` and ``inside`` of each row, combined with those of all rows before it in its group.

    They tell whether a quoted field is open behind the row, if none or one was
    open before the group.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turned = rows.withColumn("_turns", F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(so_far))
    settled = F.when(F.col("outside") == F.col("inside"), F.struct("outside", "_turns"))
    known = turned.withColumn("_settled", F.last(settled, ignorenulls=True).over(so_far))
    odd = (F.col("_turns") - F.coalesce("_settled._turns", F.lit(0))) % 2 == 1
    return known.withColumns(
        {"outside": F.coalesce("_settled.outside", F.lit(False)) != odd, "inside": F.coalesce("_settled.outside", F.lit(True)) != odd}
    ).drop("_turns", "_settled")


def _placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with the state around it and the ``head``, the id of the line that starts its record."""
    meta = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        meta["file_name"].alias("file_name"),
        meta["file_block_start"].alias("part"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
        F.col("value").rlike(_FROM_OUTSIDE).alias("outside"),
        F.col("value").rlike(_FROM_INSIDE).alias("inside"),
    )
    in_part = Window.partitionBy("file_name", "part").orderBy("id")
    states = _combined(lines, ["file_name", "part"], "id").withColumns(
        {"_outside": F.lag("outside", 1, False).over(in_part), "_inside": F.lag("inside", 1, True).over(in_part)}
    )
    heads = {f"head{s}": F.last(F.when(~F.col(s), F.col("id")), ignorenulls=True).over(in_part) for s in ("_outside", "_inside")}
    lines = pin(states.withColumns(heads))

    last = F.max_by(F.struct("outside", "inside", "head_outside", "head_inside"), "id").alias("_last")
    parts = _combined(lines.groupBy("file_name", "part").agg(last).select("file_name", "part", "_last.*"), ["file_name"], "part")
    by_part = Window.partitionBy("file_name").orderBy("part")
    parts = parts.withColumn("starts_inside", F.lag("outside", 1, False).over(by_part))
    parts = parts.withColumn("_head", F.when(F.col("starts_inside"), F.col("head_inside")).otherwise(F.col("head_outside")))
    whole = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select(
        "file_name",
        "part",
        "starts_inside",
        F.last("_head", ignorenulls=True).over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.when(F.last("outside").over(whole), F.last("_head", ignorenulls=True).over(whole)).alias("never_closed"),
    )
    started_inside = F.col("starts_inside")
    return lines.join(F.broadcast(parts), ["file_name", "part"]).select(
        "file_name",
        "part",
        "id",
        "line",
        F.when(started_inside, F.col("_inside") | F.col("inside")).otherwise(F.col("_outside") | F.col("outside")).alias("spans"),
        F.coalesce(F.when(started_inside, F.col("head_inside")).otherwise(F.col("head_outside")), "_earlier").alias("head"),
        "never_closed",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files under ``path``: ``file_name``, ``record_no`` and ``record``.

    Records end at a line break outside quotes.  ``record_no`` counts from 0, the
    header, without records that hold only spaces and tabs.  Of a record whose
    quote is never closed only the first line is kept, since it takes up the
    rest of its file.
    """
    lines = _placed_lines(spark, path).where("never_closed IS NULL OR head <> never_closed OR id = head")
    parts = F.array_sort(F.collect_list(F.struct("part", "id", "line")))
    joined = lines.where("spans").groupBy("file_name", "head").agg(parts.alias("_lines")).select(
        "file_name", F.col("_lines")[0]["part"].alias("part"), F.col("head").alias("id"), F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text")
    )
    texts = lines.where("NOT spans").select("file_name", "part", "id", F.col("line").alias("text")).unionByName(joined)
    records = pin(texts.select("file_name", "part", "id", F.posexplode(csv_lines.split_records("text")).alias("nth", "record")))
    counts = records.groupBy("file_name", "part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("file_name", "part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file_name", "part").orderBy("id", "nth"))
    return records.withColumn("_place", place).join(F.broadcast(offsets), ["file_name", "part"]).select(
        "file_name", (F.col("_before") + F.col("_place") - 1).alias("record_no"), "record"
    )


def customer_folder(spark: SparkSession, path: str) -> csv_lines.Parsed:
    """Typed customer rows of the files under ``path``, as :func:`retailbank.sources.csv_lines.customer_files` gives them."""
    records = read_records(spark, path).withColumnsRenamed({"record_no": "line_no", "record": "line"})
    return csv_lines.parse_records(records, schemas.CUSTOMER_CSV, required=["customer_id"])
