"""Backward feature elimination by importance, information value, collinearity and significance.

Candidates are scaled and materialized once. Variance inflation factors (VIF) come from one set of cross products.
The trees are refitted only when a feature they used is dropped, since the model would otherwise be unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.collinearity import variance_inflation_factors
from cohortkit.operators.models import (
    Learner,
    Model,
    ModelSize,
    refit,
    tune_boosting_rounds,
    materialize_training_table,
)
from cohortkit.operators.moments import cross_moments
from cohortkit.operators.regression import Estimate, fit_logistic, linear_from_moments
from cohortkit.operators.scaling import Scaler

# Thresholds for the elimination rules.
HIGH_VIF = 20
HIGH_VIF_QUANTILE = 0.45
NEGLIGIBLE_SCORE_THRESHOLD = 0.002
P_VALUE_THRESHOLD = 0.2
WEAKEST_QUANTILE = 0.75

Scores = Mapping[str, float | None]


def average_ranks(scores: Scores, falling: bool = False) -> dict[str, float | None]:
    """Rank scores from 1, descending if ``falling``. Ties at nine decimals get their mean rank; ``None`` is unranked."""
    sort_keys = {
        name: round(-score if falling else score, 9)
        for name, score in scores.items()
        if score is not None
    }
    ordered = sorted(sort_keys.values())
    ranks = dict.fromkeys(scores)
    ranks.update(
        {
            name: ordered.index(key) + (ordered.count(key) + 1) / 2
            for name, key in sort_keys.items()
        }
    )
    return ranks


def mean_ranks(*rankings: Scores) -> dict[str, float]:
    """Return each feature's mean rank across several rankings. A missing rank counts as last."""
    last_rank = len(rankings[0])
    return {
        name: fmean(ranks[name] or last_rank for ranks in rankings)
        for name in rankings[0]
    }


class Candidates:
    """Candidate features for a 0/1 label, with nulls replaced by ``fill`` and min-max scaled to [0, 1].

    If the learner uses early stopping, its boosting rounds are tuned once on all candidates and reused for refits.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        learner: Learner,
        fill: float = 0,
    ):
        check_no_leakage(features, [key, label])
        self.features, self.label = list(features), label
        filled_df = df.withColumns(
            {name: F.coalesce(as_column(name), F.lit(fill)) for name in features}
        )
        self.unscaled = materialize_training_table(
            filled_df.where(as_column(label).isin(0, 1)), key, [*features, label]
        )
        self.rows = Scaler.fit(self.unscaled, features).rescale(self.unscaled)
        self._moments = cross_moments(self.rows, [*features, label])
        self._model: Model | None = None
        self._importances: dict[str, float] = {}
        self.learner = tune_boosting_rounds(learner, self.rows, features, label)
        self.size = ModelSize(0, 0)

    def importance(self, features: Sequence[str]) -> dict[str, float]:
        """Return tree importances for ``features``. They sum to 1 and are uniform if the trees found no split."""
        used_features = {name for name, score in self._importances.items() if score > 0}
        if not used_features <= set(features) <= set(self._importances):
            self._model = model = refit(
                self._model, self.learner, self.rows, features, self.label
            )
            self._importances, self.size = model.importances(), model.size
        importances = {name: self._importances[name] for name in features}
        return (
            importances
            if any(importances.values())
            else {name: 1 / len(features) for name in features}
        )

    def vif(self, features: Sequence[str]) -> dict[str, float | None]:
        """Compute variance inflation factors for ``features``, with an intercept."""
        return variance_inflation_factors(self._moments.subset(features))

    def logit(self, features: Sequence[str]) -> dict[str, Estimate]:
        """Fit an unpenalised logistic regression on ``features``, without an intercept."""
        return (
            fit_logistic(self.rows, features, self.label, intercept=False).terms
            if features
            else {}
        )

    def least_squares(self, features: Sequence[str]) -> dict[str, Estimate]:
        """Fit least squares on ``features``, without an intercept."""
        return linear_from_moments(
            self._moments, features, self.label, intercept=False
        ).terms


@dataclass(frozen=True)
class SelectionResult:
    """The outcome for each candidate: ``cut`` by the initial filter, ``dropped`` at a numbered step, or kept."""

    cut: Sequence[str]
    dropped: Mapping[str, int]
    importance: Mapping[str, float]
    logit: Mapping[str, Estimate]

    @property
    def kept(self) -> list[str]:
        """The selected features."""
        return list(self.importance)

    def status(self, feature: str) -> str:
        """Return the feature's outcome: ``cut``, ``dropped`` or ``kept``."""
        return (
            "cut"
            if feature in self.cut
            else "dropped" if feature in self.dropped else "kept"
        )


def collinear_features(vif: Scores) -> list[str]:
    """Return constant features and those high-VIF features that rank at or above ``HIGH_VIF_QUANTILE``."""
    ranks = average_ranks(
        {
            name: value
            for name, value in vif.items()
            if value is not None and value > HIGH_VIF
        }
    )
    rank_cutoff = (
        np.quantile(list(ranks.values()), HIGH_VIF_QUANTILE) if ranks else math.inf
    )
    return [
        name
        for name, value in vif.items()
        if value is None or ranks.get(name, 0) >= rank_cutoff
    ]


def select_by_vif(candidates: Candidates, keep: int = 20) -> SelectionResult:
    """Filter out collinear features, then drop the worst ranked by importance and VIF until ``keep`` remain."""

    def find_weakest(features: list[str]) -> list[str]:
        ranks = mean_ranks(
            average_ranks(candidates.importance(features), falling=True),
            average_ranks(candidates.vif(features)),
        )
        return [max(ranks, key=ranks.get)]

    excluded = collinear_features(candidates.vif(candidates.features))
    return _eliminate_features(candidates, excluded, keep, find_weakest)


def select_by_significance(candidates: Candidates, keep: int = 20) -> SelectionResult:
    """Select features as in :func:`select_by_vif`, adding the logistic regression p-value as a third ranking.

    If any feature besides the worst is both negligible in importance and insignificant, all negligible features
    are dropped in the same step, so fewer than ``keep`` may remain.
    """

    def find_weakest(features: list[str]) -> list[str]:
        importance = candidates.importance(features)
        p_values = {
            name: estimate.p_value
            for name, estimate in candidates.logit(features).items()
        }
        ranks = mean_ranks(
            average_ranks(importance, falling=True),
            average_ranks(candidates.vif(features)),
            average_ranks(p_values),
        )
        worst = max(ranks, key=ranks.get)
        negligible = [
            name
            for name in features
            if name != worst and importance[name] < NEGLIGIBLE_SCORE_THRESHOLD
        ]
        drop_negligible = any(
            (p_values[name] or 0) > P_VALUE_THRESHOLD for name in negligible
        )
        return [worst, *negligible] if drop_negligible else [worst]

    excluded = collinear_features(candidates.vif(candidates.features))
    return _eliminate_features(candidates, excluded, keep, find_weakest)


def select_by_iv(
    candidates: Candidates,
    iv: Mapping[str, float],
    keep: int = 20,
    quantile: float = WEAKEST_QUANTILE,
) -> SelectionResult:
    """Drop features until exactly ``keep`` remain.

    Each step first drops those whose information value and importance are both negligible. Among the remaining
    features that rank worst on those two scores, it then drops the one with the highest VIF.
    """

    def find_weakest(features: list[str]) -> list[str]:
        importance = candidates.importance(features)
        negligible = [
            name
            for name in features
            if max(iv[name], importance[name]) < NEGLIGIBLE_SCORE_THRESHOLD
        ]
        to_drop = sorted(negligible, key=lambda name: iv[name] + importance[name])[
            : len(features) - keep
        ]
        remaining = [name for name in features if name not in to_drop]
        if len(remaining) == keep:
            return to_drop
        ranks = mean_ranks(
            average_ranks(candidates.importance(remaining), falling=True),
            average_ranks({name: iv[name] for name in remaining}, falling=True),
        )
        rank_cutoff = np.quantile(list(ranks.values()), quantile)
        vif = candidates.vif(remaining)
        worst_ranked = [name for name in remaining if ranks[name] >= rank_cutoff]
        return [*to_drop, max(worst_ranked, key=lambda name: vif[name] or math.inf)]

    return _eliminate_features(candidates, [], keep, find_weakest)


def _eliminate_features(
    candidates: Candidates,
    excluded: Sequence[str],
    keep: int,
    find_weakest: Callable[[list[str]], list[str]],
) -> SelectionResult:
    if keep < 1:
        raise ValueError("at least one feature must be kept")
    remaining = [name for name in candidates.features if name not in excluded]
    dropped, step = {}, 0
    while len(remaining) > keep:
        step += 1
        dropped.update(dict.fromkeys(find_weakest(remaining), step))
        remaining = [name for name in remaining if name not in dropped]
    return SelectionResult(
        excluded, dropped, candidates.importance(remaining), candidates.logit(remaining)
    )
