"""Label encoding and one-hot encoding for categorical columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.functions.rowwise import flag
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.ranking import row_number
from cohortkit.operators.reshape import MAX_LEVELS, melt
from cohortkit.runtime import collect_bounded


def fit_levels(
    df: DataFrame,
    columns: Sequence[str],
    max_levels: float = 5,
    drop_first: bool = True,
) -> DataFrame:
    """Return one row per ``attribute`` and non-null ``value``, with a zero-based ``code`` in sort order.

    ``indicator`` is the name of the level's one-hot column. It is null for a dropped first level, and for all
    levels of an attribute whose cardinality exceeds ``max_levels``. Pass infinity to disable the limit.
    """
    distinct_values = (
        melt(df, columns, dtype="string", name="attribute").dropna().distinct()
    )
    ranked = row_number(distinct_values, ["value"], ["attribute"], size="levels")
    has_indicator = (F.col("levels") <= max_levels) & (F.col("rank") > int(drop_first))
    return ranked.select(
        "attribute",
        "value",
        (F.col("rank") - 1).cast("int").alias("code"),
        F.when(has_indicator, F.concat_ws("_", "attribute", "value")).alias(
            "indicator"
        ),
    )


def label_encode(
    df: DataFrame, key: str, columns: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Return one row per key and attribute with its fitted ``code`` and ``indicator``, both null for unseen values."""
    unpivoted = melt(df, columns, [key], dtype="string", name="attribute")
    return lookup_join(unpivoted, levels, ["attribute", "value"]).drop("value")


def one_hot(levels: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build one-hot expressions for the fitted levels, keyed by name and in the order of ``columns``.

    Nulls are encoded as all zeros. Spark column names are case-insensitive, so levels that differ only by case
    get their code as a suffix.
    """
    selected_levels = levels.where(
        F.col("indicator").isNotNull() & F.col("attribute").isin(list(columns))
    )
    rows = collect_bounded(selected_levels, MAX_LEVELS, "indicator columns")
    name_counts = Counter(row.indicator.lower() for row in rows)
    indicators = {}
    for row in sorted(rows, key=lambda row: (columns.index(row.attribute), row.code)):
        name = (
            row.indicator
            if name_counts[row.indicator.lower()] == 1
            else f"{row.indicator}#{row.code}"
        )
        indicators[name] = flag(as_column(row.attribute).cast("string") == row.value)
    return indicators
