"""Preprocessing jobs for the extract: imputation, binning, encoding, scaling, labelling and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.numeric import clip
from cohortkit.functions.rowwise import row_count_present
from cohortkit.operators.aggregate import value_counts
from cohortkit.operators.encoding import fit_levels, label_encode, one_hot
from cohortkit.operators.imputation import fit_fill_values, impute
from cohortkit.operators.oversampling import smote
from cohortkit.operators.quantiles import describe_quantile_bins
from cohortkit.operators.reshape import melt
from cohortkit.operators.sampling import (
    SEED,
    balance_classes,
    sample_n,
    split_holdout,
    split_stratified,
    stratified_folds,
    undersample,
)
from cohortkit.operators.scaling import Scaler, normalize_rows
from cohortkit.operators.targets import binarize_target, composite_score
from cohortkit.plans.extract import (
    KEY,
    SIMILARITY_FEATURES,
    MAX_TENURE,
    OUTCOME_WEIGHTS,
    all_records,
    load_labelled_records,
    is_plan_year,
)
from cohortkit.plans.periods import TRAINING_YEAR
from cohortkit.runtime import run_concurrently
from cohortkit.sources.workspace import Workspace

MEAN_IMPUTED_COLUMNS = ("tenure_months", "risk_score", "satisfaction")
MODE_IMPUTED_COLUMNS = ("competitors", "gender", "sales_channel")
CONSTANT_FILL_VALUES = {"medical_cost": 0.0}
QUANTILE_BINS = {"age": 10, "medical_cost": 5, "er_visits": 7}
COLUMNS_TO_ENCODE = ("gender", "plan_type", "market", "sales_channel")
COLUMNS_TO_SCALE = ("age", "medical_cost", "cost_trend", "issued")


def impute_missing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cap tenure and impute missing values by mean, mode or constant; ``was_missing`` counts them per record.

    Saves the fitted ``fill_values`` so that :func:`impute` can apply them to other data.
    """
    columns = [*MEAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS, *CONSTANT_FILL_VALUES]
    records = (
        all_records(spark, data_dir)
        .select(
            KEY,
            *columns,
            (len(columns) - row_count_present(columns)).alias("was_missing"),
        )
        .withColumn("tenure_months", clip("tenure_months", high=MAX_TENURE))
    )
    fill_values = fit_fill_values(
        records, MEAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS, CONSTANT_FILL_VALUES
    )
    Workspace(spark, output).save("fill_values", fill_values)
    return impute(records, fill_values)


def quantile_bins(
    spark: SparkSession, data_dir: str, *, bins: Mapping[str, int] = QUANTILE_BINS
) -> DataFrame:
    """Discretize features into equal-frequency bins and return summary statistics for each bin."""
    return describe_quantile_bins(all_records(spark, data_dir), bins)


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes: Sequence[str] = COLUMNS_TO_ENCODE,
    max_levels: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Return the label-encoded value and active one-hot column, if any, for each record and attribute.

    Saves the fitted ``levels`` and the wide one-hot table ``indicators``.
    """
    records = all_records(spark, data_dir)
    workspace = Workspace(spark, output)
    levels = workspace.save("levels", fit_levels(records, attributes, max_levels))
    indicators = one_hot(levels, attributes)
    workspace.save(
        "indicators",
        records.select(KEY, *(expr.alias(name) for name, expr in indicators.items())),
    )
    return label_encode(records, KEY, attributes, levels)


def scale_features(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = COLUMNS_TO_SCALE,
    training_year: int = TRAINING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Apply standard (``z_``) and min-max (``range_``) scaling and L2 row normalization (``unit_``).

    Fits the scaling statistics on the training year and saves them as ``scaler`` for :meth:`Scaler.from_table`.
    """
    records = all_records(spark, data_dir)
    scaler = Scaler.fit(records.where(is_plan_year(training_year)), features)
    Workspace(spark, output).save("scaler", scaler.to_table(spark))
    scaled_df = scaler.standardize(
        records.select(KEY, *features), "z_", keep_constant=True
    )
    scaled_df = scaler.rescale(scaled_df, "range_", keep_constant=True)
    return normalize_rows(scaled_df, features, "unit_").drop(*features)


def composite_target(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] = OUTCOME_WEIGHTS,
    upper: float = 0.5,
    lower: float = 0.5,
    complete_only: bool = False,
) -> DataFrame:
    """Combine the quality outcomes into a weighted score and binarize it using quantile thresholds."""
    scored_df = composite_score(all_records(spark, data_dir), weights, complete_only)
    return binarize_target(
        scored_df.select(KEY, "score", "complete"), "score", upper, lower
    )


def holdout_and_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.3,
    folds: int = 5,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Independently assign labelled records to a random holdout, a stratified holdout and stratified folds.

    Reports the class distribution of each split and fold.
    """
    records = load_labelled_records(spark, data_dir).select(KEY, "lapsed")
    splitters = {
        "plain_split": lambda: split_holdout(records, test_share, KEY, seed),
        "stratified_split": lambda: split_stratified(
            records, "lapsed", test_share, KEY, seed
        ),
        "fold": lambda: stratified_folds(records, "lapsed", folds, KEY, seed),
    }
    assignments = records.withColumns(
        dict(zip(splitters, run_concurrently(spark, *splitters.values())))
    )
    unpivoted_df = melt(
        assignments, list(splitters), ["lapsed"], dtype="string", name="division"
    )
    Workspace(spark, output).report(
        class_shares=value_counts(unpivoted_df, "lapsed", ["division", "value"])
    )
    return assignments


def class_rebalancing(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 10_000,
    class_cap: int = 5_000,
    ratio: float = 0.35,
    seed: int = SEED,
) -> DataFrame:
    """Flag the labelled records in four exact-size samples: random, balanced, capped per class and undersampled."""
    records = load_labelled_records(spark, data_dir).select(KEY, "lapsed")
    samplers = {
        "in_sample": lambda: sample_n(records, sample_size, KEY, seed),
        "in_balanced": lambda: balance_classes(records, "lapsed", KEY, seed=seed),
        "in_capped": lambda: balance_classes(records, "lapsed", KEY, class_cap, seed),
        "in_undersampled": lambda: undersample(records, "lapsed", KEY, ratio, seed),
    }
    return records.withColumns(
        dict(zip(samplers, run_concurrently(spark, *samplers.values())))
    )


def minority_oversampling(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = SIMILARITY_FEATURES,
    ratio: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic records with SMOTE to bring the minority-to-majority class ratio up to ``ratio``."""
    return smote(
        load_labelled_records(spark, data_dir),
        KEY,
        features,
        "lapsed",
        ratio,
        seed=seed,
    )
