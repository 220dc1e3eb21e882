"""Linear and logistic regression with classical inference. Null predictors are treated as 0.

Spark aggregates the cross products, gradients and information matrices; only the small linear systems are solved
on the driver. Unlike MLlib's solvers, these report when no unique finite fit exists instead of returning one of many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.collinearity import RANK_TOLERANCE
from cohortkit.operators.moments import (
    Moments,
    cross_moments,
    make_cached_block_aggregator,
    sum_blocks,
)
from cohortkit.operators.tails import normal_two_sided, student_two_sided
from cohortkit.runtime import local_frame, materialize

INTERCEPT = "intercept"

_MAX_NEWTON_PASSES = 100
_CACHE_ROWS = 128
_COLLINEARITY_TOLERANCE = 1e-9


class Estimate(NamedTuple):
    """A coefficient with its t or z statistic and two-sided p-value; all ``None`` if there is no unique fit."""

    coefficient: float | None = None
    std_error: float | None = None
    statistic: float | None = None
    p_value: float | None = None


class RegressionResult(NamedTuple):
    """The number of rows used, the estimate for each term and, for least squares, R-squared."""

    n: int
    terms: dict[str, Estimate]
    r_squared: float | None = None


class SignificanceResult(NamedTuple):
    """The number of rows used and each feature's redundancy flag and estimate (``None`` values if too few rows)."""

    n: int
    redundant: dict[str, bool | None]
    terms: dict[str, Estimate]

    def significant(self, alpha: float) -> list[str]:
        """Return the features whose p-value is at most ``alpha``."""
        return [
            name
            for name, term in self.terms.items()
            if term.p_value is not None and term.p_value <= alpha
        ]


def screen_significance(
    df: DataFrame, features: Sequence[str], label: str
) -> SignificanceResult:
    """Fit least squares without an intercept in one pass, excluding features collinear with earlier ones."""
    moments = cross_moments(df.where(as_column(label).isNotNull()), [*features, label])
    terms = dict.fromkeys(features, Estimate())
    if moments.records <= len(features):
        return SignificanceResult(moments.records, dict.fromkeys(features), terms)
    residual_gram = moments.subset(features).raw
    redundant = {}
    for i, (name, sum_squares) in enumerate(
        zip(features, np.diag(residual_gram).tolist())
    ):
        redundant[name] = bool(
            residual_gram[i, i] <= _COLLINEARITY_TOLERANCE * sum_squares
        )
        if not redundant[name]:
            residual_gram -= (
                np.outer(residual_gram[i], residual_gram[i]) / residual_gram[i, i]
            )
    if independent_features := [name for name in features if not redundant[name]]:
        terms |= linear_from_moments(
            moments, independent_features, label, intercept=False
        ).terms
    return SignificanceResult(moments.records, redundant, terms)


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
) -> RegressionResult:
    """Fit ordinary least squares in one pass over the rows with a non-null label."""
    moments = cross_moments(df.where(as_column(label).isNotNull()), [*features, label])
    return linear_from_moments(moments, features, label, intercept)


def linear_from_moments(
    moments: Moments, features: Sequence[str], label: str, intercept: bool = True
) -> RegressionResult:
    """Fit least squares on any columns of precomputed moments. Without an intercept, R-squared is uncentred."""
    check_no_leakage(features, [label])
    moments = moments.subset([*features, label])
    names = [*features, INTERCEPT] if intercept else list(features)
    cross_products = moments.centred if intercept else moments.raw
    empty_result = RegressionResult(moments.records, dict.fromkeys(names, Estimate()))
    inverse = _inverse(cross_products[:-1, :-1])
    dof = moments.records - len(names)
    if inverse is None or dof < 1:
        return empty_result
    coefficients, total_ss = inverse @ cross_products[:-1, -1], cross_products[-1, -1]
    residual_ss = total_ss - coefficients @ cross_products[:-1, -1]
    if residual_ss <= total_ss * 1e-12:
        return empty_result
    variances = np.diag(inverse)
    if intercept:
        feature_means = moments.means[:-1]
        variances = np.append(
            variances, 1 / moments.records + feature_means @ inverse @ feature_means
        )
        coefficients = np.append(
            coefficients, moments.means[-1] - feature_means @ coefficients
        )
    std_errors = np.sqrt(variances * residual_ss / dof)
    terms = {
        name: Estimate(
            coef, std_error, coef / std_error, student_two_sided(coef / std_error, dof)
        )
        for name, coef, std_error in zip(
            names, coefficients.tolist(), std_errors.tolist()
        )
    }
    return RegressionResult(moments.records, terms, float(1 - residual_ss / total_ss))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    intercept: bool = True,
    penalty: float = 0.0,
) -> RegressionResult:
    """Fit a logistic regression by Newton's method on the rows labelled 0 or 1, with Wald tests.

    Minimises the summed log loss plus an L2 term, ``penalty / 2`` times the squared coefficients excluding the
    intercept. ``df`` is read once, and each iteration (typically about six) is one pass over the cached data.
    """
    check_no_leakage(features, [label])
    aggregate_blocks = make_cached_block_aggregator(
        df.where(as_column(label).isin(0, 1)), [*features, label]
    )
    names = [*features, INTERCEPT] if intercept else list(features)
    ridge = np.array([penalty] * len(features) + [0.0] * intercept)
    weights, step = np.zeros(len(names)), np.zeros(len(names))
    best_loss, initial_hessian = math.inf, None
    for _ in range(_MAX_NEWTON_PASSES):
        sums = aggregate_blocks(partial(_likelihood_sums, weights, intercept))
        n = int(sums[0])
        loss = sums[1] + ridge @ weights**2 / 2
        if loss > best_loss * (1 + 1e-10):
            step = step / 2
            weights = weights + step
            continue
        gradient = sums[2 : 2 + len(names)] + ridge * weights
        hessian = sums[2 + len(names) :].reshape(len(names), -1) + np.diag(ridge)
        inverse = _inverse(hessian)
        if inverse is None:
            break
        if initial_hessian is None:
            initial_hessian = hessian
        best_loss, step = loss, inverse @ gradient
        weights = weights - step
        step_norm_sq = step @ initial_hessian @ step
        if step_norm_sq < 1e-15 * n:
            std_errors = np.sqrt(np.diag(inverse))
            terms = {
                name: Estimate(
                    coef,
                    std_error,
                    coef / std_error,
                    normal_two_sided(coef / std_error),
                )
                for name, coef, std_error in zip(
                    names, weights.tolist(), std_errors.tolist()
                )
            }
            return RegressionResult(n, terms)
        if step @ gradient < 1e-9 * step_norm_sq:
            # The log odds keep changing but the loss has stopped decreasing, so the classes are separable.
            break
    return RegressionResult(n, dict.fromkeys(names, Estimate()))


def trace_logistic_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learning_rate: float = 0.01,
    steps: int = 500,
) -> DataFrame:
    """Trace full-batch gradient descent from zero weights on the mean log loss of the rows labelled 0 or 1.

    Each ``step`` row holds the summed ``loss`` before the update, and the intercept and ``w_`` weights after it.

    One pass per step would launch hundreds of Spark jobs. Instead, each pass computes the gradient and Hessian
    at every point of an estimated trajectory, which Newton's method refines until it converges (Lim et al.,
    "Parallelizing non-linear sequential models over the sequence length", 2024). The fixed point equals the
    sequential trajectory. Convergence takes a few passes, and each makes at least one more step exact.
    """
    check_no_leakage(features, [label])
    grouped = df.where(as_column(label).isin(0, 1)).groupBy(*map(as_column, features))
    counts_df = materialize(
        grouped.agg(
            F.count("*").alias("_records"), F.sum(as_column(label)).alias("_events")
        )
    )
    row_count = counts_df.agg(F.sum("_records")).first()[0] or 1
    n_terms = len(features) + 1
    path = np.zeros((steps + 1, n_terms))
    for _ in range(steps + 1):
        sums = sum_blocks(counts_df, counts_df.columns, partial(_path_sums, path[:-1]))
        losses, gradients, hessians = (
            sums[:, 0],
            sums[:, 1 : 1 + n_terms],
            sums[:, 1 + n_terms :],
        )
        previous_path, path = path, np.zeros_like(path)
        for step in range(steps):
            delta = np.clip(path[step] - previous_path[step], -1e3, 1e3)
            gradient = (
                gradients[step] + hessians[step].reshape(n_terms, n_terms) @ delta
            )
            path[step + 1] = path[step] - learning_rate * gradient / row_count
        if np.allclose(path, previous_path, rtol=1e-12, atol=1e-12):
            break
    weights_ddl = ", ".join(f"`w_{name}` double" for name in features)
    trace = [(step + 1, losses[step], *path[step + 1]) for step in range(steps)]
    return local_frame(
        df.sparkSession,
        trace,
        f"step int, loss double, {INTERCEPT} double, {weights_ddl}",
    )


def _inverse(matrix: np.ndarray) -> np.ndarray | None:
    """Invert a cross-product matrix, or return ``None`` if it is singular. The check is scale-invariant."""
    if not np.all(np.diag(matrix) > 0):
        return None
    scale = np.outer(*[np.sqrt(np.diag(matrix))] * 2)
    eigenvalues = np.linalg.eigvalsh(matrix / scale)
    return (
        np.linalg.inv(matrix / scale) / scale
        if eigenvalues[0] > RANK_TOLERANCE * eigenvalues[-1]
        else None
    )


def _logistic_terms(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute softplus, ``log(1 + e^x)``, and its first two derivatives without overflow."""
    exp_neg_abs = np.exp(-np.abs(log_odds))
    max_prob = 1 / (1 + exp_neg_abs)
    min_prob = exp_neg_abs * max_prob
    probability = np.where(log_odds > 0, max_prob, min_prob)
    return (
        np.maximum(log_odds, 0) + np.log1p(exp_neg_abs),
        probability,
        max_prob * min_prob,
    )


def _likelihood_sums(
    weights: np.ndarray, intercept: bool, block: np.ndarray
) -> np.ndarray:
    """Return a block's row count, log loss, gradient and Hessian as one flat array."""
    x, y = np.nan_to_num(block[:, :-1]), block[:, -1]
    if intercept:
        x = np.column_stack([x, np.ones(len(x))])
    log_odds = x @ weights
    softplus, probability, variance = _logistic_terms(log_odds)
    hessian = x.T @ (x * variance[:, None])
    return np.concatenate(
        [
            [len(x), np.sum(softplus - y * log_odds)],
            x.T @ (probability - y),
            hessian.ravel(),
        ]
    )


def _path_sums(path: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a block's log loss, gradient and Hessian, with one row per weight vector in ``path``."""
    n_terms = path.shape[1]
    sums = np.zeros((len(path), 1 + n_terms + n_terms * n_terms))
    for start in range(0, len(block), _CACHE_ROWS):
        chunk = block[start : start + _CACHE_ROWS]
        x = np.column_stack([np.ones(len(chunk)), np.nan_to_num(chunk[:, :-2])])
        row_counts = chunk[:, -2]
        observed = chunk[:, -1] @ x
        weighted_x = x * row_counts[:, None]
        softplus, probability, variance = _logistic_terms(path @ x.T)
        sums[:, 0] += softplus @ row_counts - path @ observed
        sums[:, 1 : 1 + n_terms] += probability @ weighted_x - observed
        sums[:, 1 + n_terms :] += variance @ (
            weighted_x[:, :, None] * x[:, None, :]
        ).reshape(len(chunk), -1)
    return sums
