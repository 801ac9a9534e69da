"""Check warehouse tables against their key, not-null, foreign-key and length rules.

Parquet enforces no constraints, so a load runs these checks before it
publishes anything.  Rule names are ``pk:COLUMN``, ``unique:COLUMN``,
``not_null:COLUMN``, ``fk:COLUMN`` and ``length:COLUMN``; the result lists
only rules with at least one violating row.

Cost: the not-null and length rules of a table share one aggregate pass;
key rules group by the key (map-side partial counts first); foreign keys
are counted per distinct value before the anti-join, so the join is as
large as the number of distinct keys, not the number of facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailbank import schemas

# Primary and unique keys, by table.
PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_category": "category_key",
    "dim_customer": "customer_key",
    "fact_transaction": "transaction_key",
}
UNIQUE_KEYS = {"dim_customer": "customer_id", "dim_category": "category_name"}

# Columns that must never be null, by table.
NOT_NULL = {
    "dim_date": [f.name for f in schemas.DIM_DATE.fields],
    "dim_customer": ["customer_key", "customer_id"],
    "dim_category": ["category_key", "category_name"],
    "fact_transaction": ["transaction_key", "transaction_id", "amount", "txn_date"],
}

# Fact columns and the dimension key each must reference.
FOREIGN_KEYS = {
    "date_key": ("dim_date", "date_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "category_key": ("dim_category", "category_key"),
}


def row_rules(table: str) -> dict[str, Column]:
    """What breaks each not-null and length rule of a table: conditions on single rows."""
    rules = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL.get(table, [])}
    return rules | {f"length:{c}": F.length(c) > n for c, n in schemas.LENGTH_LIMITS.get(table, {}).items()}


def unmatched_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key violations of ``fact``: ``constraint_name`` and ``violations``.

    Each key's values are counted before they are looked up, so the lookup is as
    small as the dimension.
    """
    parts = []
    for column, (dim, key) in FOREIGN_KEYS.items():
        values = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        missing = values.join(dims[dim].select(F.col(key).alias(column)), column, "left_anti")
        parts.append(missing.groupBy(F.lit(f"fk:{column}").alias("constraint_name")).agg(F.sum("_n").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def _row_rules(table: str, df: DataFrame) -> DataFrame | None:
    """Not-null and length rules of one table, in a single aggregate."""
    rules = list(row_rules(table).items())
    if not rules:
        return None
    counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, cond) in enumerate(rules)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("constraint_name"), F.col(f"_{i}").alias("violations"))
                    for i, (name, _) in enumerate(rules)
                ]
            )
        ).alias("_r")
    ).select(F.lit(table).alias("table_name"), "_r.constraint_name", "_r.violations")


def _duplicate_rule(table: str, df: DataFrame, column: str, kind: str) -> DataFrame:
    """Rows whose ``column`` value occurs more than once (nulls grouped together)."""
    repeated = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"{kind}:{column}").alias("constraint_name"), "violations"
    )


def constraint_check(tables: dict[str, DataFrame], references: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations per rule over ``dim_date``, ``dim_category``, ``dim_customer`` and
    ``fact_transaction``; rules without violations are absent.

    Foreign keys are looked up in ``references`` (the dimensions as they
    will be after a load) when given, otherwise in ``tables`` itself.
    """
    parts: list[DataFrame] = []
    for table, df in tables.items():
        rows = _row_rules(table, df)
        if rows is not None:
            parts.append(rows)
        if table in PRIMARY_KEYS:
            parts.append(_duplicate_rule(table, df, PRIMARY_KEYS[table], "pk"))
        if table in UNIQUE_KEYS:
            parts.append(_duplicate_rule(table, df, UNIQUE_KEYS[table], "unique"))
        if table == "fact_transaction":
            missing = unmatched_keys(df, {**tables, **(references or {})})
            parts.append(missing.select(F.lit(table).alias("table_name"), "constraint_name", "violations"))
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)
