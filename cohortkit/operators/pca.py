"""Principal component analysis (PCA) from cross products computed in a single pass. Nulls are treated as 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import projection_sql
from cohortkit.operators.moments import cross_moments
from cohortkit.runtime import local_frame

MIN_LOADING = 1e-6


@dataclass(frozen=True)
class Components:
    """Fitted principal components, in descending order of variance.

    Each row of ``axes`` is a unit vector, with its sign chosen so that its largest-magnitude entry is positive.
    """

    features: tuple[str, ...]
    means: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, df: DataFrame, prefix: str = "pc") -> DataFrame:
        """Add each row's centred projections as ``pc1``, ``pc2`` and so on."""
        return df.withColumns(
            {
                f"{prefix}{component}": F.expr(
                    projection_sql(self.features, self.means, axis)
                )
                for component, axis in enumerate(self.axes, start=1)
            }
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one loading per component and feature, with the component's variance and explained variance ratio."""
        thresholded_axes = np.where(np.abs(self.axes) < MIN_LOADING, 0.0, self.axes)
        rows = [
            (
                component,
                name,
                loading,
                variance,
                variance / self.total_variance if self.total_variance else None,
            )
            for component, (axis, variance) in enumerate(
                zip(thresholded_axes, self.variances), start=1
            )
            for name, loading in zip(self.features, axis)
        ]
        schema = "component int, feature string, loading double, variance double, variance_share double"
        return local_frame(spark, rows, schema)


def fit_pca(df: DataFrame, features: Sequence[str], k: int) -> Components:
    """Compute the top ``k`` principal components by eigendecomposition of the sample covariance matrix."""
    moments = cross_moments(df, features)
    covariance = moments.centred / max(moments.records - 1, 1)
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:k]
    max_abs_indices = np.abs(axes).round(12).argmax(axis=1)
    signed_axes = axes * np.sign(axes[np.arange(len(axes)), max_abs_indices])[:, None]
    return Components(
        tuple(features),
        moments.means,
        signed_axes,
        variances[::-1][:k].clip(0),
        float(np.trace(covariance)),
    )
