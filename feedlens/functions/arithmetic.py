"""Ratios and means that round half away from zero and return null on division by zero.

Values that are rounded or ranked use decimal arithmetic. With doubles, 1.005 rounds down,
and two mathematically equal means can differ depending on summation order.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
    when,
)

_BIGINT_DECIMAL = "decimal(19,0)"
_EPSILON = 1e-9


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integer columns and return a decimal rounded to ``places`` decimal places."""
    return F.round(
        try_divide(numerator.cast(_BIGINT_DECIMAL), denominator.cast(_BIGINT_DECIMAL)),
        places,
    )


def rounded_percent(part: Column, total: Column, places: int) -> Column:
    """Return ``100 * part / total`` for integer columns, rounded to ``places`` decimal places."""
    return (rounded_ratio(part, total, places + 2) * 100).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding."""
    return try_divide(part * 100.0, total)


def rounded_window_mean(column: str, window: WindowSpec) -> Column:
    """Return the mean of an integer column over a window, rounded to the nearest integer."""
    return rounded_ratio(
        F.sum(column).over(window), F.count(column).over(window), 0
    ).cast("bigint")


def exact_mean(column: str) -> Column:
    """Aggregate: the mean of a decimal(24,8) column to 20 places.

    Spark's ``avg`` keeps 12, too few to tell apart the means of large groups. Dividing only
    the remainder leaves room for more.
    """
    total = F.sum(column)
    count = nullif(F.count(column), lit(0)).cast("decimal(16,0)")
    remainder = total % count
    quotient = ((total - remainder) / count).cast("decimal(16,0)")
    return quotient + (remainder / count).cast("decimal(21,20)")


def double_mean(column: Column | str) -> Column:
    """Aggregate a decimal column to its mean as a double, independent of row order."""
    return try_divide(F.sum(column).cast("double"), F.count(column))


def stable_round(value: Column, places: int, trusted_places: int = 16) -> Column:
    """Round ``value`` to ``places`` decimal places and return a double.

    Digits beyond ``trusted_places`` are rounding error from earlier divisions. They are rounded
    off first so that an exact tie computed as 0.00499...9 still rounds up.
    """
    return F.round(F.round(value, trusted_places), places).cast("double")


def zero_if_negligible(value: Column) -> Column:
    """Replace a double with 0 if it is within floating-point tolerance of zero."""
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for groups with no non-null values."""
    return coalesce(F.sum(column), lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return greatest(lit(low), least(lit(high), value))
