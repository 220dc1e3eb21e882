"""Helpers for quoting column names and building SQL expressions from features and fitted constants."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names may contain spaces, dots and slashes."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert an exact column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def double_sql(value: float) -> str:
    """Format a double as SQL that round-trips exactly.

    Expressions with hundreds of fitted constants are much faster to build from SQL strings than term by term.
    """
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def zero_filled_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and fills nulls with 0, as models and distances expect."""
    return f"coalesce(double({quoted(name)}), 0D)"


def zero_filled_columns_sql(names: Sequence[str]) -> list[str]:
    """Return select expressions that apply :func:`zero_filled_sql` to each column, preserving its name."""
    return [f"{zero_filled_sql(name)} AS {quoted(name)}" for name in names]


def point_sql(names: Sequence[str]) -> str:
    """Return SQL for an array of the columns, with null as 0. Adding 0 clears -0.0 so equal points match bytewise."""
    return f"array({', '.join(f'{zero_filled_sql(name)} + 0D' for name in names)})"


def squared_distance_sql(names: Sequence[str], centre: Iterable[float]) -> str:
    """Return SQL for the squared Euclidean distance between the named columns and ``centre``, treating null as 0."""
    pairs = zip(map(zero_filled_sql, names), map(double_sql, centre), strict=True)
    return " + ".join(
        f"pow({value} - {centre_value}, 2D)" for value, centre_value in pairs
    )


def projection_sql(
    names: Sequence[str], origin: Iterable[float], axis: Iterable[float]
) -> str:
    """Return SQL that projects the named columns onto ``axis``, relative to ``origin``, treating null as 0."""
    terms = zip(
        map(zero_filled_sql, names),
        map(double_sql, origin),
        map(double_sql, axis),
        strict=True,
    )
    return " + ".join(
        f"({value} - {offset}) * {weight}" for value, offset, weight in terms
    )
