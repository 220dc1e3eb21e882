"""Build target labels from outcome columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.functions.rowwise import flag, row_count_present, row_sum
from cohortkit.operators.quantiles import quantile_of_distribution, value_distribution


def composite_score(
    df: DataFrame, weights: Mapping[str, float], complete_only: bool = False
) -> DataFrame:
    """Add ``score``, the weighted mean of binary outcomes, and ``complete``, true if no outcome is missing.

    A missing outcome counts as 0, and its weight stays in the denominator. Rows with all outcomes missing
    are dropped. With ``complete_only``, rows with any outcome missing are dropped.
    """
    outcome_cols = list(weights)
    weighted_sum = row_sum(
        [flag(as_column(name) == 1) for name in outcome_cols], list(weights.values())
    )
    return df.dropna(
        how="any" if complete_only else "all", subset=outcome_cols
    ).withColumns(
        {
            "score": weighted_sum / sum(weights.values()),
            "complete": row_count_present(outcome_cols) == len(outcome_cols),
        }
    )


def binarize_target(
    df: DataFrame,
    column: str,
    upper: float = 0.5,
    lower: float = 0.5,
    name: str = "label",
) -> DataFrame:
    """Add a binary label: 1 above the ``upper`` quantile, 0 at or below the ``lower`` quantile, else null.

    A column with only two distinct values is treated as already binary, and its higher value maps to 1.
    """
    if lower > upper:
        raise ValueError("the lower quantile must not exceed the upper one")
    quantiles = quantile_of_distribution(upper), quantile_of_distribution(lower)
    n_distinct, min_value, upper_cut, lower_cut = (
        value_distribution(df, column)
        .agg(F.count("value"), F.min("value"), *quantiles)
        .first()
    )
    if n_distinct <= 2:
        upper_cut = lower_cut = min_value
    return df.withColumn(
        name,
        F.when(as_column(column) > upper_cut, 1).when(
            as_column(column) <= lower_cut, 0
        ),
    )
