"""Row-wise flags, recodes and sums."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.functions.text import is_present


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def case_when(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values using a dictionary. Unmapped values become ``default``."""
    value = as_column(column)
    return case_when(
        ((value.eqNullSafe(old), new) for old, new in mapping.items()), default
    )


def replace_values(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace sentinels with other values or null, leaving unmapped values unchanged."""
    return recode(column, mapping, as_column(column))


def null_safe_isin(column: ColumnOrName, values: Iterable[Any]) -> Column:
    """Build an ``IN`` that is never null. Null matches only a listed ``None``; otherwise the negation keeps nulls."""
    value_list = list(values)
    value = as_column(column)
    is_match = value.isin([item for item in value_list if item is not None])
    return (
        value.isNull() | is_match
        if None in value_list
        else value.isNotNull() & is_match
    )


def row_sum(
    columns: Sequence[ColumnOrName],
    weights: Sequence[float] | None = None,
    skip_null: bool = True,
) -> Column:
    """Sum across columns, with optional weights. If ``skip_null`` is false, any null makes the sum null."""
    terms = [as_column(column) for column in columns]
    if skip_null:
        terms = [F.coalesce(term, F.lit(0)) for term in terms]
    if weights is not None:
        terms = [term * weight for term, weight in zip(terms, weights, strict=True)]
    return reduce(operator.add, terms) if terms else F.lit(0)


def row_any(columns: Sequence[ColumnOrName]) -> Column:
    """Return 1 if any of the flags is 1, otherwise 0."""
    return flag(reduce(operator.or_, (as_column(column) == 1 for column in columns)))


def row_count_present(
    columns: Sequence[ColumnOrName], placeholders: Sequence[str] = ()
) -> Column:
    """Count the columns whose value is neither null nor a placeholder."""
    return row_sum(
        [flag(is_present(column, placeholders)) for column in columns], skip_null=False
    )
