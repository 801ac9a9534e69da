"""Calendar arithmetic on ``DateType`` columns.

Several built-ins look right but differ from the bank's definitions:
``weekofyear`` is the ISO week, ``dayofweek`` starts on Sunday and
``months_between`` is fractional.  The expressions here state the intended
rule directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, still a date (not a timestamp)."""
    return F.trunc(d, "month")


def date_key(d: Column) -> Column:
    """The ``YYYYMMDD`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_monday(d: Column) -> Column:
    """Day of the week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def week_of_year_monday(d: Column) -> Column:
    """Week of the year with weeks starting on Monday.

    Days before the year's first Monday are week 0 (the ``%W`` rule of C's
    ``strftime``).
    """
    return F.call_function("div", F.dayofyear(d) + 6 - F.weekday(d), F.lit(7)).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end, start).cast("int")


def completed_months(start: Column, end: Column) -> Column:
    """Completed calendar months from ``start`` to ``end``.

    Twelve times the year difference plus the month difference, less one
    when ``end``'s day of month is below ``start``'s (so 2025-12-31 to
    2026-06-30 is 5 months while 2025-12-30 to 2026-06-30 is 6).  Null when
    either date is null; negative when ``start`` is after ``end``.
    """
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(F.dayofmonth(end) < F.dayofmonth(start), months - 1).otherwise(months).cast("int")
