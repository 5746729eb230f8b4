"""Exact arithmetic for grades.

Grade averages often land exactly on a rounding tie, where floating-point error could round them
either way. These expressions use exact arithmetic and round each result only once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, try_divide, when


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide a value with up to 2 decimal places by an integer, to 20 decimal places.

    Returns null on division by zero. Cast the result to a narrower decimal to round it (HALF_UP).
    """
    return try_divide(
        numerator.cast("decimal(20,2)"), denominator.cast("decimal(17,0)")
    )


def to_hundredths(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    return (hundredths * Decimal("0.01")).cast("decimal(18,2)")


def grade_point_average(hundredths: Column, credits: Column) -> Column:
    """Compute a 2-decimal GPA from grade points in hundredths, or 0 unless credits are positive.

    This runs for every student and term, so it uses integer division, which is much cheaper.
    """
    rounding_offset = when(hundredths < 0, -credits).otherwise(credits)
    rounded = call_function("div", 2 * hundredths + rounding_offset, 2 * credits)
    return from_hundredths(when(credits > 0, rounded).otherwise(0))


def percentage(part: Column, whole: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded HALF_UP to ``scale`` decimal places."""
    return ratio(part * 100, whole).cast(f"decimal({scale + 3},{scale})")


def total(value: Column) -> Column:
    """Aggregate function: sum a GPA or weight column, widening its precision to avoid overflow."""
    return F.sum(value + lit(0).cast("decimal(7,2)"))


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the unrounded mean of a GPA or weight column, ignoring nulls."""
    return ratio(total(value), count(value))


def sum_where(condition: Column, value: Column) -> Column:
    """Aggregate function: sum ``value`` over rows matching ``condition``; other rows count as 0."""
    return F.sum(when(condition, value).otherwise(0))
