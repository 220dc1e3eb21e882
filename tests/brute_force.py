"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def assign_deciles(df: pd.DataFrame, score_column: str, key_column: str) -> pd.Series:
    """Assign each row a decile by rank, with 1 for the highest scores."""
    sorted_index = df.sort_values([score_column, key_column]).index
    deciles = [
        11 - max(1, math.ceil(10 * rank / (len(df) - 1))) for rank in range(len(df))
    ]
    return pd.Series(deciles, index=sorted_index).reindex(df.index)


def standardise_features(
    features: pd.DataFrame, train_features: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Fill nulls with 0 and compute z-scores using the population standard deviation. Constant columns become 0."""
    reference = (features if train_features is None else train_features).fillna(0)
    return (features.fillna(0) - reference.mean()) / reference.std(ddof=0).replace(
        0, np.inf
    )


def nearest_centroid_agreement(points: pd.DataFrame, segments: pd.Series) -> float:
    """Return the fraction of points assigned to their nearest centroid, which is 1 for converged k-means."""
    centroids = points.groupby(segments).mean()
    squared_distances = (
        (points.to_numpy()[:, None, :] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    return float(
        (
            centroids.index[squared_distances.argmin(axis=1)]
            == segments.reindex(points.index)
        ).mean()
    )


def l2_normalise_rows(features: pd.DataFrame) -> pd.DataFrame:
    """Fill nulls with 0 and scale each row to unit L2 norm."""
    filled = features.fillna(0)
    return filled.div(np.linalg.norm(filled, axis=1), axis=0).fillna(0)


def distance_matrix(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between sources and targets."""
    return np.array(
        [np.sqrt(((targets - point) ** 2).sum(axis=1)) for point in sources]
    )


def least_squares(x: np.ndarray, y: pd.Series) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the OLS coefficients, their standard errors and the residual sum of squares."""
    coefficients = np.linalg.lstsq(x, y)[0]
    rss = float(((y - x @ coefficients) ** 2).sum())
    return (
        coefficients,
        np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(x) - x.shape[1])),
        rss,
    )


def compute_vif(df: pd.DataFrame, column: str, fit_intercept: bool) -> float | None:
    """Compute a column's variance inflation factor by regressing it on the other columns."""
    y = df[column]
    x = df.drop(columns=column).assign(intercept=float(fit_intercept)).to_numpy()
    tss = ((y - fit_intercept * y.mean()) ** 2).sum()
    return float(tss / ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum()) if tss else None


def fit_logistic_newton(
    x: np.ndarray, y: pd.Series, l2_penalties: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic regression coefficients and standard errors using Newton's method and per-column L2 penalties."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        inverse_hessian = np.linalg.inv(
            x.T @ (x * (p * (1 - p))[:, None]) + np.diag(l2_penalties)
        )
        weights -= inverse_hessian @ (x.T @ (p - y) + l2_penalties * weights)
    return weights, np.sqrt(np.diag(inverse_hessian))


def trace_gradient_descent(
    features: pd.DataFrame, labels: pd.Series, learning_rate: float, steps: int
) -> list[tuple]:
    """Fit logistic regression by gradient descent and return ``(step, loss, intercept, *weights)`` for each step."""
    x = np.column_stack([np.ones(len(features)), features])
    y = labels.to_numpy()
    weights, trace = np.zeros(x.shape[1]), []
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-x @ weights))
        weights = weights - learning_rate * x.T @ (p - y) / len(y)
        trace.append((step, -np.log(np.where(y == 1, p, 1 - p)).sum(), *weights))
    return trace


def density_clusters(
    ids: np.ndarray, points: np.ndarray, eps: float, min_points: int
) -> list[tuple]:
    """Return each point's DBSCAN role and cluster, propagating the smallest core point id until convergence."""
    adjacency = distance_matrix(points, points) <= eps + 1e-9
    is_core = adjacency.sum(axis=1) >= min_points
    unassigned = ids.max() + 1
    clusters, previous = np.where(is_core, ids, unassigned), None
    while not np.array_equal(clusters, previous):
        clusters, previous = (
            np.where(adjacency & is_core, clusters, unassigned).min(axis=1),
            clusters,
        )
    roles = np.where(
        is_core, "core", np.where(clusters < unassigned, "border", "noise")
    )
    return [
        (min_points, *row)
        for row in zip(ids, roles, np.where(clusters < unassigned, clusters, -1))
    ]


def best_inertia(points: np.ndarray, k: int, n_init: int = 8) -> float:
    """Return the lowest k-means inertia from ``n_init`` randomly initialised runs of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            labels = distance_matrix(centroids, points).argmin(axis=0)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append((distance_matrix(centroids, points).min(axis=0) ** 2).sum())
    return min(inertias)
