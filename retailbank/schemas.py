"""Declared schemas and the fixed reference values of the warehouse.

Parquet enforces no keys or constraints, so every schema is declared here
and the rules a load must satisfy are checked by
:func:`retailbank.operators.constraints.constraint_check`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The reporting day the bank's reports are computed for, unless a caller
# passes another one.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)

# Calendar covered by dim_date, both ends included.
CALENDAR_START = _dt.date(2022, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)

# Transaction categories in key order (category_key 1 to 10), each with its
# reporting group.  Feed rows whose category is not exactly one of these
# names are skipped by the fact load.
CATEGORIES: list[tuple[str, str]] = [
    ("Groceries", "Spending"),
    ("Dining", "Spending"),
    ("Utilities", "Spending"),
    ("Travel", "Spending"),
    ("Healthcare", "Spending"),
    ("Entertainment", "Spending"),
    ("Transfer", "Transfer"),
    ("ATM Withdrawal", "Transfer"),
    ("Payroll", "Income"),
    ("Fees", "Spending"),
]
CATEGORY_NAMES: list[str] = [name for name, _ in CATEGORIES]

# Churn statuses in risk order, as reported by credit_by_churn.
CHURN_STATUSES: list[str] = ["Active", "Slipping", "At Risk", "Churned"]

# Schema of the customer extract table (one row per customer per delivery).
CUSTOMER_EXTRACT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("employment_status", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("current_balance", T.DecimalType(12, 2)),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("credit_tier", T.StringType()),
        T.StructField("annual_income", T.DecimalType(12, 2)),
        T.StructField("has_active_loan", T.BooleanType()),
        T.StructField("mortgage_balance", T.DecimalType(12, 2)),
        T.StructField("overdraft_protection", T.BooleanType()),
        T.StructField("is_online_banking_active", T.BooleanType()),
        T.StructField("last_transaction_amount", T.DecimalType(12, 2)),
        T.StructField("risk_score", T.DecimalType(5, 2)),
        T.StructField("account_created_date", T.DateType()),
        T.StructField("extract_date", T.DateType()),
    ]
)

# The 19 customer fields of a delivered customer CSV file (no extract date).
CUSTOMER_CSV = T.StructType([f for f in CUSTOMER_EXTRACT.fields if f.name != "extract_date"])

# Schema of the transaction feed table.
TRANSACTION_FEED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("channel", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

# The six fields of a delivered transaction CSV file.
TRANSACTION_CSV = T.StructType([f for f in TRANSACTION_FEED.fields if f.name != "posted_at"])

# Schema of the landed CSV lines table.
LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("week", T.IntegerType(), False),
        T.StructField("day_of_month", T.IntegerType(), False),
        T.StructField("day_of_week", T.IntegerType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("is_weekend", T.BooleanType(), False),
    ]
)

DIM_CATEGORY = T.StructType(
    [
        T.StructField("category_key", T.IntegerType(), False),
        T.StructField("category_name", T.StringType(), False),
        T.StructField("category_group", T.StringType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.IntegerType(), False),
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("account_number", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("employment_status", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("credit_tier", T.StringType()),
        T.StructField("annual_income", T.DecimalType(12, 2)),
        T.StructField("has_active_loan", T.BooleanType()),
        T.StructField("mortgage_balance", T.DecimalType(12, 2)),
        T.StructField("overdraft_protection", T.BooleanType()),
        T.StructField("is_online_banking", T.BooleanType()),
        T.StructField("risk_score", T.DecimalType(5, 2)),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_created_date", T.DateType()),
        T.StructField("current_balance", T.DecimalType(12, 2)),
    ]
)

FACT_TRANSACTION = T.StructType(
    [
        T.StructField("transaction_key", T.LongType(), False),
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("customer_key", T.IntegerType()),
        T.StructField("category_key", T.IntegerType()),
        T.StructField("amount", T.DecimalType(12, 2), False),
        T.StructField("channel", T.StringType()),
        T.StructField("txn_date", T.DateType(), False),
    ]
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_category": DIM_CATEGORY,
    "dim_customer": DIM_CUSTOMER,
    "fact_transaction": FACT_TRANSACTION,
}

# Maximum text lengths of the warehouse's bounded text columns, by table.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "dim_date": {"month_name": 10, "day_name": 10},
    "dim_category": {"category_name": 50, "category_group": 30},
    "dim_customer": {
        "account_number": 30,
        "customer_name": 100,
        "employment_status": 30,
        "segment": 30,
        "credit_tier": 20,
        "account_type": 30,
    },
    "fact_transaction": {"channel": 20},
}


def ddl(schema: T.StructType) -> str:
    """Return a schema as a DDL string, for readers and empty frames."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
