"""Ratios of counts with exact rounding. Rounding a double would turn 23/160 into 14.37%."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_percent(count: Column, total: Column) -> Column:
    """Return 100 * count / total, rounded half up to two decimals, or null if `total` is 0."""
    basis_points = integer_divide(20000 * count.cast("long") + total, 2 * total)
    return F.when(total != 0, basis_points / 100)
