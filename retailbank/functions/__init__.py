"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from retailbank.functions.calendar import (
    completed_months,
    date_key,
    day_of_week_monday,
    days_between,
    month_start,
    week_of_year_monday,
)
from retailbank.functions.exact import cents, div, rounded_ratio, to_money
from retailbank.functions.labels import (
    churn_status,
    credit_tier,
    cross_sell_priority,
    income_segment,
    rfm_segment,
)

__all__ = [
    "cents",
    "churn_status",
    "completed_months",
    "credit_tier",
    "cross_sell_priority",
    "date_key",
    "day_of_week_monday",
    "days_between",
    "div",
    "income_segment",
    "month_start",
    "rfm_segment",
    "rounded_ratio",
    "to_money",
    "week_of_year_monday",
]
