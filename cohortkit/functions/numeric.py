"""Arithmetic that returns null instead of failing, and exact monetary totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column

_PLAIN_DECIMAL = r"\A[+-]?\d+(\.\d+)?\z"


def parse_number(column: ColumnOrName) -> Column:
    """Parse text such as ``4`` or ``3.5`` as a double. Unlike a cast, returns null for ``1e3``, ``4d`` and ``NaN``."""
    text = F.trim(as_column(column))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def safe_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    default: float | None = None,
    scale: float = 1,
    digits: int | None = None,
) -> Column:
    """Return ``scale * numerator / denominator``, or ``default`` if undefined. Uses half-even rounding."""
    dividend = as_column(numerator).cast("double")
    ratio = F.try_divide(
        dividend if scale == 1 else dividend * scale,
        as_column(denominator).cast("double"),
    )
    if digits is not None:
        ratio = F.bround(ratio, digits)
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative values, exact even beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    """Like :func:`floor_divide`, but rounds up."""
    return floor_divide(dividend + divisor - 1, divisor)


def clip(
    column: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip values to the given bounds, preserving nulls."""
    value = clipped = as_column(column)
    if low is not None:
        clipped = F.when(value < low, F.lit(low)).otherwise(clipped)
    if high is not None:
        clipped = F.when(value > high, F.lit(high)).otherwise(clipped)
    return clipped


def sigmoid(column: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-as_column(column)))


def log_odds(column: ColumnOrName) -> Column:
    """Convert a probability to log odds. Returns null for 0 and 1."""
    probability = as_column(column)
    return F.log(F.try_divide(probability, 1 - probability))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: sum decimal amounts exactly, then cast to double. Returns 0 if there are no values."""
    return sum_or_zero(amount).cast("double")


def sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate: sum a column, returning 0 instead of null if there are no values."""
    return F.coalesce(F.sum(as_column(column)), F.lit(0))
