"""Data profiles of tables and reports, returned as small DataFrames.

Each profile is one distributed pass (or a few) over its input; only the
profile itself, a handful of rows per column, is ever small enough to look
at on the driver.  Exact quartiles and medians are taken from a global
ranking of the values (range partitioning, not one task holding every
value); approximate ones use Spark's ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailbank.operators.ranking import value_positions
from retailbank.sources.literal import literal_table

QUARTILES = (0.25, 0.5, 0.75)


def table_profile(tables: Sequence[tuple[str, DataFrame] | tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per table and column: position, name, type, row and column counts.

    A table may come with another one that has as many rows and is cheaper to
    count; its own columns are then only described.

    The column list comes from each frame's schema; the row count is one
    aggregate per table.  Column descriptions are attached as a literal
    array exploded next to that one-row count, so no join is needed.
    """
    parts = []
    for name, df, *counted in tables:
        fields = df.schema.fields
        described = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("column_position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("column_type"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(
            (counted or [df])[0].agg(F.count(F.lit(1)).alias("table_rows")).select(
                F.lit(name).alias("table_name"),
                F.explode(described).alias("_c"),
                "table_rows",
                F.lit(len(fields)).alias("table_columns"),
            ).select(
                "table_name", "_c.column_position", "_c.column_name", "_c.column_type", "table_rows", "table_columns"
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def missing_values(df: DataFrame) -> DataFrame:
    """Null count per column, listing only columns with at least one null.

    One aggregate counts the nulls of every column in a single pass; empty
    strings and white space are values, not nulls.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns]
            )
        ).alias("_m")
    ).select("_m.column_name", "_m.missing")
    return stacked.filter(F.col("missing") > 0)


def _stack_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null values of ``cols`` as ``(column_name, value double)`` rows."""
    return (
        df.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
                )
            ).alias("_v")
        )
        .select("_v.column_name", "_v.value")
        .filter(F.col("value").isNotNull())
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles by linear interpolation, one row per column.

    With sorted values x0..x(n-1), quantile p sits at position (n - 1) * p
    between its two neighbours (the rule pandas and NumPy use by default).
    Rows are counted per distinct value before the values are ordered (see
    :func:`value_positions`), and only the values around each position
    are read back.  Output columns are
    ``column_name`` and ``q0``, ``q1``, ... in the order of
    ``probabilities``; a column without values has no row.
    """
    stacked = _stack_values(df, cols)
    ranked = value_positions(stacked, "column_name", "value")
    aggs = []
    for i, p in enumerate(probabilities):
        pos = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(_holds(lo), F.col("value"))).alias(f"_lo{i}"),
            F.max(F.when(_holds(hi), F.col("value"))).alias(f"_hi{i}"),
            F.first(pos - lo).alias(f"_frac{i}"),
        ]
    picked = ranked.filter(_near_any(probabilities)).groupBy("column_name").agg(*aggs)
    return picked.select(
        "column_name",
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_frac{i}")).alias(f"q{i}")
            for i in range(len(probabilities))
        ],
    )


def _holds(position):
    return position.between(F.col("_first"), F.col("_last"))


def _near_any(probabilities: Sequence[float]):
    cond = F.lit(False)
    for p in probabilities:
        pos = (F.col("_n") - 1) * F.lit(p)
        cond = cond | _holds(F.floor(pos)) | _holds(F.ceil(pos))
    return cond


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, in one pass."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__count").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__std").alias("std"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                    )
                    for c in cols
                ]
            )
        ).alias("_s")
    ).select("_s.*")


_SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation (n - 1), min, exact quartiles and max per column.

    Nulls are ignored; values are unrounded doubles.  A column without
    values has count 0 and nulls elsewhere; the deviation is null below two
    values.
    """
    quartiles = exact_quantiles(df, cols, QUARTILES).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    return _moments(df, cols).join(quartiles, "column_name", "left").select(*_SUMMARY_COLUMNS)


def approx_numeric_summary(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_summary`, with approximate quartiles for very large inputs.

    Quartiles come from ``percentile_approx`` with the given accuracy: each
    is a value of the column whose rank is within ``n / accuracy`` of the
    exact rank.  Count, mean, deviation, min and max stay exact.
    """
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c) for c in cols
    ]
    sketches = df.agg(*aggs).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_q")) for c in cols])
        ).alias("_s")
    ).select(
        "_s.column_name",
        F.col("_s._q")[0].alias("p25"),
        F.col("_s._q")[1].alias("p50"),
        F.col("_s._q")[2].alias("p75"),
    )
    return _moments(df, cols).join(sketches, "column_name", "left").select(*_SUMMARY_COLUMNS)


def _scale_of(dtype: T.DataType) -> int:
    if isinstance(dtype, T.DecimalType):
        return dtype.scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    raise TypeError(f"histogram needs integral or decimal columns, got {dtype.simpleString()}")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins from minimum to maximum per column, empty bins included.

    A value falls in bin ``min(bins - 1, floor((v - lo) * bins / (hi - lo)))``,
    so bins are half-open and the last one includes the maximum.  The bin
    is computed exactly, on whole units of the column's last decimal place
    doubled (so a constant column can span ``v - 0.5`` to ``v + 0.5``).
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    factors = {c: 10 ** _scale_of(types[c]) for c in cols}
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col(c) * factors[c]).cast("long").alias("units"),
                        F.lit(factors[c]).cast("long").alias("factor"),
                    )
                    for c in cols
                ]
            )
        ).alias("_v")
    ).select("_v.*").filter(F.col("units").isNotNull())
    stats = stacked.groupBy("column_name").agg(
        F.min("units").alias("_min"), F.max("units").alias("_max"), F.first("factor").alias("factor")
    )
    same = F.col("_min") == F.col("_max")
    bounds = stats.select(
        "column_name",
        "factor",
        (F.col("_min") * 2 - F.when(same, F.col("factor")).otherwise(0)).alias("_lo2"),
        (F.col("_max") * 2 + F.when(same, F.col("factor")).otherwise(0)).alias("_hi2"),
    )
    span = F.col("_hi2") - F.col("_lo2")
    counts = (
        stacked.drop("factor")
        .join(F.broadcast(bounds), "column_name")
        .withColumn(
            "bin",
            F.least(F.lit(bins - 1), F.call_function("div", (F.col("units") * 2 - F.col("_lo2")) * bins, span)).cast("int"),
        )
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = literal_table(
        spark,
        [(c, b) for c in cols for b in range(bins)],
        T.StructType([T.StructField("column_name", T.StringType()), T.StructField("bin", T.IntegerType())]),
    )
    width = (span.cast("double") / F.col("factor") / 2) / bins
    lower = F.col("_lo2").cast("double") / F.col("factor") / 2 + F.col("bin") * width
    return (
        grid.join(F.broadcast(bounds), "column_name")
        .join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            lower.alias("lower"),
            (lower + width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def distribution_markers(customers: DataFrame) -> DataFrame:
    """Mean age, mean credit score and exact median annual income, one row."""
    means = customers.agg(
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.avg(F.col("credit_score").cast("double")).alias("mean_credit_score"),
    )
    median = exact_quantiles(customers, ["annual_income"], (0.5,)).select(F.col("q0").alias("median_income"))
    # Both sides hold at most one row; a left join keeps the means when no income exists.
    return means.withColumn("_one", F.lit(1)).join(
        median.withColumn("_one", F.lit(1)), "_one", "left"
    ).select("mean_age", "mean_credit_score", "median_income")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column, compared exactly (case and spaces matter)."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_v")
    ).select("_v.*")
    return stacked.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
