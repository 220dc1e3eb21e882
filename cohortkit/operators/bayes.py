"""Gaussian naive Bayes, fitted in one aggregation and scored as a column expression. Null features are treated as 0."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column, double_sql, zero_filled_sql
from cohortkit.functions.rowwise import row_sum
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.sampling import MAX_CLASSES
from cohortkit.runtime import collect_bounded

# Fraction of the largest feature variance added to every variance to avoid zero variances.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Fitted model holding class priors and per-class feature means and variances (one matrix row per class)."""

    features: tuple[str, ...]
    classes: tuple[Any, ...]
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def score(
        self, df: DataFrame, output_col: str = "probability", target_class: Any = 1
    ) -> DataFrame:
        """Add the posterior probability of ``target_class`` (0 if unseen in training). Stays finite for extreme values."""
        if target_class not in self.classes:
            return df.withColumn(output_col, F.lit(0.0))
        log_joints = {
            f"_log_joint_{i}": F.expr(self._log_joint(i))
            for i in range(len(self.classes))
        }
        target_log_joint = F.col(list(log_joints)[self.classes.index(target_class)])
        normalizer = row_sum(
            [F.exp(F.col(column) - target_log_joint) for column in log_joints],
            skip_null=False,
        )
        return (
            df.withColumns(log_joints)
            .withColumn(output_col, 1 / normalizer)
            .drop(*log_joints)
        )

    def _log_joint(self, class_idx: int) -> str:
        constant = math.log(self.priors[class_idx])
        penalties = []
        for name, mean, variance in zip(
            self.features, self.means[class_idx], self.variances[class_idx]
        ):
            if variance > 0:
                constant -= math.log(variance) / 2
                deviation = f"({zero_filled_sql(name)} - {double_sql(mean)})"
                penalties.append(
                    f"least({deviation} * {deviation} / {double_sql(2 * variance)}, 1e300D)"
                )
        return " - ".join([double_sql(constant), *penalties])


def fit_naive_bayes(df: DataFrame, features: Sequence[str], label: str) -> NaiveBayes:
    """Fit the model on rows with a non-null label, using population variances."""
    check_no_leakage(features, [label])
    feature_exprs = [zero_filled_sql(name) for name in features]
    summary = (
        df.dropna(subset=[label])
        .groupBy(as_column(label))
        .agg(
            F.count("*"),
            F.array(*(F.expr(f"avg({expr})") for expr in feature_exprs)),
            F.array(*(F.expr(f"var_pop({expr})") for expr in feature_exprs)),
        )
    )
    rows = sorted(collect_bounded(summary, MAX_CLASSES, f"classes of {label}"))
    if not rows:
        return NaiveBayes(tuple(features), (), *np.empty((3, 0)))
    classes, class_counts, means, variances = zip(*rows)
    priors = np.array(class_counts) / sum(class_counts)
    means = np.array(means)
    variances = np.array(variances)
    total_variances = priors @ (variances + (means - priors @ means) ** 2)
    return NaiveBayes(
        tuple(features),
        classes,
        priors,
        means,
        variances + VARIANCE_SMOOTHING * total_variances.max(),
    )
