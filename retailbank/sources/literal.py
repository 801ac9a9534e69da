"""Small fixed tables (categories, status lists, histogram grids) built on the JVM.

``spark.createDataFrame`` on a Python list ships the rows through Python
workers on every use; these tables are a handful of constants, so they
are written as literal expressions instead and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType) -> DataFrame:
    """A one-partition table of ``rows`` with exactly ``schema``.

    Meant for a few dozen rows of constants; each value becomes a literal
    in the plan.
    """
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields, strict=True)])
        for row in rows
    ]
    # Typing the array with ``schema`` gives the columns its nullability.
    typed = F.array(*structs).cast(T.ArrayType(schema, containsNull=False))
    return spark.range(0, 1, 1, 1).select(F.inline(typed)).to(schema)
