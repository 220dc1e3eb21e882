"""Column selection, renaming and null filling."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cohortkit.functions.columns import as_column, zero_filled_sql


def project(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str | int] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop, reorder and rename columns, given by name or zero-based position.

    Unlike ``DataFrame.drop`` and ``withColumnsRenamed``, this raises ``ValueError`` for unknown column names.
    """
    names, rename = df.columns, rename or {}

    def resolve_names(columns: Sequence[str | int]) -> list[str]:
        return [
            names[column] if isinstance(column, int) else column for column in columns
        ]

    keep_cols = resolve_names(names if keep is None else keep)
    drop_cols = resolve_names(drop)
    require_columns(df, [*keep_cols, *drop_cols, *rename])
    return df.select(
        *(
            as_column(name).alias(rename.get(name, name))
            for name in keep_cols
            if name not in drop_cols
        )
    )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in existing]
    if missing:
        raise ValueError(f"missing columns: {missing}")


def select_columns(
    df: DataFrame, dtype: type[DataType] = DataType, pattern: str = ""
) -> list[str]:
    """Return the column names that have type ``dtype`` (such as ``NumericType``) and contain a match for the regex ``pattern``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, dtype) and re.search(pattern, field.name)
    ]


def normalized_names(names: Sequence[str], case: str = "lower") -> list[str]:
    """Normalize case and replace runs of whitespace or punctuation with ``_``. Raise ``ValueError`` on name collisions."""
    convert_case = {"lower": str.lower, "upper": str.upper}[case]
    normalized = [
        convert_case(re.sub(r"\W+", "_", name).strip("_") or f"column_{i}")
        for i, name in enumerate(names)
    ]
    duplicates = {name for name, count in Counter(normalized).items() if count > 1}
    if duplicates:
        colliding = [old for old, new in zip(names, normalized) if new in duplicates]
        raise ValueError(f"column names collide once normalised: {colliding}")
    return normalized


def normalize_names(df: DataFrame, case: str = "lower") -> DataFrame:
    """Rename all columns using :func:`normalized_names`."""
    return df.toDF(*normalized_names(df.columns, case))


def zero_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double and fill nulls with 0."""
    return df.withColumns({name: F.expr(zero_filled_sql(name)) for name in columns})
