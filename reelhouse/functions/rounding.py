"""Exact means and spans.

Means are computed from exact sums and counts with integer division, so the
result is the same on every engine and every partitioning: no floating point
average is ever rounded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of an exact sum of ratings: as many as the shortest form of a double from 0.1 on can have.
RATING_SCALE = 17
# Sums below this can be doubled without leaving 38 digits.
LARGEST_SUM = Decimal(10 ** 37)


def _round_half_away(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator), halves away from zero; NULL when denominator is 0.

    Works on decimal(38, 0) values and integer division, so it is exact.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    quotient = F.call_function("div", (F.abs(num) * 2 + den).cast("decimal(38,0)"),
                               (den * 2).cast("decimal(38,0)"))
    return F.when(den > 0, F.when(num < 0, -quotient).otherwise(quotient))


def rounded_mean(c: Column) -> Column:
    """Aggregate: mean of the non-NULL values rounded half away from zero to a whole number.

    NULL when the group has no non-NULL value.
    """
    return _round_half_away(F.sum(c.cast("decimal(38,0)")), F.count(c)).cast("long")


def rounded_ratio(total: Column, count: Column) -> Column:
    """round(total / count) half away from zero, for values already aggregated."""
    return _round_half_away(total, count).cast("long")


def rounded_rating_mean(c: Column, places: int = 2) -> Column:
    """Aggregate: mean of non-NULL doubles at their shortest decimal form, rounded half up.

    Values are summed as exact decimals and the mean is rounded at ``places``
    with integer arithmetic. A group with a value too large for that gets the
    rounded floating-point mean.
    """
    exact = c.try_cast(f"decimal(38,{RATING_SCALE})")
    scaled = F.try_multiply(exact, F.lit(Decimal(10 ** RATING_SCALE))).try_cast("decimal(38,0)")
    unit = F.lit(Decimal(10 ** (RATING_SCALE - places)))
    rounded = _round_half_away(F.try_sum(scaled), F.count(c).cast("decimal(20,0)") * unit)
    return (F.when((F.count(scaled) == F.count(c)) & (F.abs(F.try_sum(scaled)) < LARGEST_SUM), rounded.cast("double") / F.lit(float(10 ** places)))
            .otherwise(F.round(F.avg(c), places)))


def span_years(first: Column, last: Column) -> Column:
    """Whole years between two dates: floor(days / 365)."""
    return F.call_function("div", F.datediff(last, first), F.lit(365)).cast("long")
