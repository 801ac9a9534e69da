"""Exact money arithmetic and rounded ratios.

Money is summed exactly, as whole cents, and where a mean or a share has
to be rounded, the ratio is computed on integers so the rounding is exactly half
away from zero.  Spark's decimal ``avg`` and ``/`` round to six places
first, which can round a second time in the wrong direction (an exact
1.004999... becomes 1.005000 and then 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(a: Column, b: Column) -> Column:
    """Integer division rounding toward zero, on integral columns."""
    return F.call_function("div", a, b)


def cents(amount: Column) -> Column:
    """A two-place decimal amount as a whole number of cents (bigint)."""
    return (amount * 100).cast("long")


def cents_sum(amount: Column) -> Column:
    """Exact sum of two-place amounts, as whole cents (bigint).

    Summing 64-bit integers keeps a row-level aggregate on Spark's
    fixed-width fast path; a decimal sum widens past 18 digits and pays for
    arbitrary-precision arithmetic on every row.  A bigint holds about
    9.2e16 currency units, far beyond any total here, and under ANSI mode
    an overflow fails the query instead of wrapping.  Null amounts are
    skipped; the sum is null when every amount is null.
    """
    return F.sum(cents(amount))


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are integral; the result is a decimal with
    ``scale`` places.  It is null when ``den`` is 0 or null, and
    ``den`` must not be negative.
    """
    factor = 10**scale
    magnitude = div(F.abs(num) * (2 * factor) + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    units = signed.cast("decimal(38,0)")
    result = units / F.lit(factor).cast("decimal(38,0)") if scale else units
    return F.when(den > 0, result.cast(f"decimal(36,{scale})"))


def to_money(cents_col: Column, precision: int = 22) -> Column:
    """Whole cents back to a two-place decimal amount."""
    return (cents_col.cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")
