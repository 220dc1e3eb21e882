"""Multicollinearity detection using pairwise correlations and variance inflation factors (VIF)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.association import pair_stats
from cohortkit.operators.moments import Moments, cross_moments
from cohortkit.runtime import local_frame

INFINITE_VIF = 1e9

# Eigenvalues below this fraction of the largest are treated as rounding error from exact linear dependencies.
RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class CorrelationScreen:
    """Screening result holding each feature's non-null correlations with the features listed before it."""

    spark: SparkSession
    earlier: Mapping[str, Mapping[str, float]]
    threshold: float

    @property
    def kept(self) -> list[str]:
        """Features that are not strongly correlated with any earlier feature, including dropped ones."""
        return [name for name in self.earlier if not self._strong(name)]

    def pairs(self) -> DataFrame:
        """Return the feature pairs whose absolute correlation exceeds the threshold."""
        rows = [
            (other, name, corr)
            for name in self.earlier
            for other, corr in self._strong(name).items()
        ]
        return local_frame(
            self.spark, rows, "feature_a string, feature_b string, correlation double"
        )

    def decisions(self) -> DataFrame:
        """Return each feature's drop decision and its most correlated earlier feature (``partner``)."""
        rows = []
        for name, correlations in self.earlier.items():
            partner = max(
                correlations,
                key=lambda other: round(abs(correlations[other]), 9),
                default=None,
            )
            num_strong_pairs = len(self._strong(name))
            rows.append(
                (
                    name,
                    num_strong_pairs,
                    num_strong_pairs > 0,
                    partner,
                    correlations.get(partner),
                )
            )
        schema = "feature string, strong_pairs int, dropped boolean, partner string, correlation double"
        return local_frame(self.spark, rows, schema)

    def _strong(self, name: str) -> dict[str, float]:
        return {
            other: corr
            for other, corr in self.earlier[name].items()
            if abs(corr) > self.threshold
        }


def screen_correlated(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.6
) -> CorrelationScreen:
    """Screen columns for strong correlations using pairwise-complete observations."""
    stats = pair_stats(df, columns)
    correlations = {
        name: {
            other: stats[other, name].correlation
            for other in columns[:i]
            if stats[other, name].correlation is not None
        }
        for i, name in enumerate(columns)
    }
    return CorrelationScreen(df.sparkSession, correlations, threshold)


def variance_inflation_factors(
    moments: Moments, intercept: bool = True
) -> dict[str, float | None]:
    """Compute each column's VIF, ``1 / (1 - R^2)``, by regressing it on the other columns.

    The VIF is ``None`` if the total sum of squares is zero, and infinite for exact collinearity. Linear
    dependencies among the other columns are safe because each regression uses the minimum-norm solution.
    """
    gram = moments.centred if intercept else moments.raw
    valid_indices = np.flatnonzero(np.diag(gram) > 0)
    norms = np.sqrt(np.diag(gram)[valid_indices])
    cosines = gram[np.ix_(valid_indices, valid_indices)] / np.outer(norms, norms)
    factors = dict.fromkeys(moments.columns)
    for i, column_index in enumerate(valid_indices):
        predictors = np.delete(np.arange(len(valid_indices)), i)
        target_cosines = cosines[predictors, i]
        coefficients = np.linalg.lstsq(
            cosines[np.ix_(predictors, predictors)],
            target_cosines,
            rcond=RANK_TOLERANCE,
        )[0]
        unexplained = min(float(1 - target_cosines @ coefficients), 1.0)
        factors[moments.columns[column_index]] = (
            1 / unexplained if unexplained * INFINITE_VIF >= 1 else math.inf
        )
    return factors


def vif(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute VIFs with and without an intercept in a single pass, treating nulls as 0."""
    moments = cross_moments(df, columns)
    centred = variance_inflation_factors(moments)
    uncentred = variance_inflation_factors(moments, intercept=False)
    rows = [(name, centred[name], uncentred[name]) for name in columns]
    return local_frame(
        df.sparkSession, rows, "feature string, vif double, vif_no_intercept double"
    )
