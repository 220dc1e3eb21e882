"""Feature screening for lapse models: predictive power and multicollinearity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import woe
from cohortkit.operators.collinearity import (
    variance_inflation_factors,
    screen_correlated,
    vif,
)
from cohortkit.operators.models import (
    MAX_ROUNDS,
    boosted_trees,
    fit,
    model_sizes,
    materialize_training_table,
)
from cohortkit.operators.moments import cross_moments
from cohortkit.operators.selection import average_ranks, mean_ranks
from cohortkit.plans.extract import (
    ATTRIBUTES,
    FEATURES,
    KEY,
    all_records,
    load_labelled_records,
)
from cohortkit.runtime import local_frame, run_concurrently
from cohortkit.sources.workspace import Workspace


def woe_monotonic_bins(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute weight of evidence for continuous features, using the finest quantile bins with a monotonic lapse rate."""
    records = load_labelled_records(spark, data_dir)
    continuous_cols, _ = woe.split_features_by_binning_method(records, features)
    bins = woe.woe_monotonic(records, continuous_cols, "lapsed")
    return bins.select(
        "feature", "bin", "min_value", "max_value", "events", "non_events", "woe", "iv"
    )


def woe_categorical(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = (*ATTRIBUTES, *FEATURES),
) -> DataFrame:
    """Compute lapse weight of evidence per level of the categorical attributes and features with at most two values."""
    records = load_labelled_records(spark, data_dir)
    _, categorical_cols = woe.split_features_by_binning_method(records, features)
    levels = woe.woe_categorical(records, categorical_cols, "lapsed")
    return levels.select(
        "feature", "level", "events", "non_events", "event_rate", "woe", "iv"
    )


def information_value_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "lapsed",
    features: Sequence[str] = (*ATTRIBUTES, *FEATURES),
    output: str | None = None,
) -> DataFrame:
    """Rank features by information value for ``label``, excluding the label column itself.

    Saves the underlying bins as the ``woe_bins`` table.
    """
    bins = woe.woe_table(all_records(spark, data_dir), label, features)
    return woe.rank_by_information_value(
        Workspace(spark, output).save("woe_bins", bins)
    )


def prune_correlated(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    threshold: float = 0.6,
    output: str | None = None,
) -> DataFrame:
    """Drop each feature that is strongly correlated with an earlier one. Reports every such pair."""
    screening_result = screen_correlated(
        all_records(spark, data_dir), features, threshold
    )
    Workspace(spark, output).report(correlated_pairs=screening_result.pairs())
    return screening_result.decisions()


def variance_inflation(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF), with and without an intercept."""
    return vif(all_records(spark, data_dir), features)


def feature_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    trees: int = MAX_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Return each feature's tree importance, information value and VIF, with the corresponding ranks.

    Boosting runs for up to ``trees`` rounds, with early stopping on validation loss. Reports the number of rounds.
    """
    training_df = materialize_training_table(
        load_labelled_records(spark, data_dir), KEY, [*features, "lapsed"]
    )
    model, iv_scores, vif_scores = run_concurrently(
        spark,
        lambda: fit(
            boosted_trees(trees, stop_early=True), training_df, features, "lapsed"
        ),
        lambda: woe.information_values(training_df, "lapsed", features),
        lambda: variance_inflation_factors(
            cross_moments(all_records(spark, data_dir), features)
        ),
    )
    Workspace(spark, output).report(
        model_sizes=model_sizes(spark, {"scorecard": model.size})
    )
    importance = model.importances()
    ranks = (
        average_ranks(importance, falling=True),
        average_ranks(iv_scores, falling=True),
        average_ranks(vif_scores),
    )
    metrics = importance, iv_scores, vif_scores, *ranks, mean_ranks(*ranks[:2])
    return local_frame(
        spark,
        [(name, *(metric[name] for metric in metrics)) for name in features],
        "feature string, importance double, iv double, vif double,"
        " importance_rank double, iv_rank double, vif_rank double, mean_rank double",
    )
