"""Driver analysis of quality outcomes for members whose plan benefits changed.

Boosting runs for up to ``trees`` rounds, with early stopping on validation loss. Round counts go to ``model_sizes``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.rowwise import flag, null_safe_isin, row_count_present
from cohortkit.functions.text import concat_key
from cohortkit.operators import selection
from cohortkit.operators.aggregate import funnel, value_counts
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.cleaning import zero_filled
from cohortkit.operators.encoding import fit_levels, one_hot
from cohortkit.operators.evaluation import classification_report, mean_roc, roc_auc
from cohortkit.operators.joins import union_periods
from cohortkit.operators.models import (
    MAX_ROUNDS,
    ModelSize,
    boosted_trees,
    model_sizes,
    materialize_training_table,
)
from cohortkit.operators.regression import Estimate
from cohortkit.operators.sampling import SEED, balance_classes
from cohortkit.operators.selection import Candidates, SelectionResult
from cohortkit.operators.targets import binarize_target, composite_score
from cohortkit.operators.tuning import CrossValidation
from cohortkit.operators.woe import information_values
from cohortkit.plans.extract import ATTRIBUTES, FEATURES, KEY, OUTCOME_WEIGHTS, OUTCOMES
from cohortkit.runtime import (
    map_concurrently,
    local_frame,
    materialize,
    run_concurrently,
)
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace

PANEL_YEARS = (2018, 2019)
PLAN_AMOUNT_COLUMNS = ("premium", "premium_change", "deductible_change", "copay_change")
CANDIDATE_FEATURES = (*FEATURES, *PLAN_AMOUNT_COLUMNS)
SIGNIFICANCE_LEVEL = 0.05
NUM_SELECTED_FEATURES = 20

_ESTIMATE_SCHEMA = "importance double, coefficient double, p_value double"


def benefit_change_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    extracts: Mapping[int, DataFrame] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the panel of standard member-years with a known outcome and a medical or drug benefit change.

    ``extracts`` overrides ``plan_changes`` with one DataFrame per year, unioned on their common columns.
    Writes the ``panel`` table with all member features and outcomes, and reports the row count after
    each filter.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output)
    filtered, funnel_counts = funnel(
        _with_plan_changes(tables, extracts),
        _panel_filters(list(extracts or PANEL_YEARS)),
    )
    panel, _ = run_concurrently(
        spark,
        lambda: workspace.save("panel", filtered),
        lambda: workspace.report(panel_funnel=funnel_counts),
    )
    return panel.select(
        KEY,
        "panel_id",
        "period",
        *PLAN_AMOUNT_COLUMNS,
        "medical_changed",
        "drug_changed",
        "outcomes_known",
    )


def composite_driver_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = CANDIDATE_FEATURES,
    weights: Mapping[str, float] = OUTCOME_WEIGHTS,
    fill: float = 0.0,
    keep: int = NUM_SELECTED_FEATURES,
    trees: int = MAX_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Select features for the weighted composite outcome by tree importance and variance inflation factor (VIF).

    Missing feature values are imputed with ``fill``. Reports the composite score and label distributions,
    and the significant features ordered by coefficient.
    """
    panel = _build_labelled_panel(spark, data_dir, features, weights)
    return _select_composite_features(
        panel, selection.select_by_vif, features, fill, keep, trees, output
    ).drop("drop_round")


def select_by_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = CANDIDATE_FEATURES,
    weights: Mapping[str, float] = OUTCOME_WEIGHTS,
    fill: float = 0.0,
    keep: int = NUM_SELECTED_FEATURES,
    trees: int = MAX_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Select features for the composite outcome, also using logit significance in each elimination round."""
    panel = _build_labelled_panel(spark, data_dir, features, weights)
    return _select_composite_features(
        panel, selection.select_by_significance, features, fill, keep, trees, output
    )


def outcome_driver_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    outcomes: Sequence[str] = OUTCOMES[:4],
    features: Sequence[str] = CANDIDATE_FEATURES,
    keep: int = NUM_SELECTED_FEATURES,
    trees: int = MAX_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Select features per outcome by importance and information value, and estimate their coefficients.

    Reports least-squares estimates alongside the logistic regression estimates.
    """
    check_no_leakage(features, [*OUTCOMES, *outcomes])
    panel = materialize(
        zero_filled(_build_panel(spark, data_dir), features).select(
            KEY, *features, *outcomes
        )
    )

    def analyse_outcome(outcome: str) -> tuple[ModelSize, list[tuple]]:
        candidates = Candidates(
            panel, KEY, features, outcome, boosted_trees(trees, stop_early=True)
        )
        iv, _ = run_concurrently(
            spark,
            lambda: information_values(candidates.unscaled, outcome, features),
            lambda: candidates.importance(features),
        )
        result = selection.select_by_iv(candidates, iv, keep)
        ols_estimates = candidates.least_squares(result.kept)
        return candidates.size, [
            (
                outcome,
                feature,
                iv[feature],
                feature in result.kept,
                *_get_feature_estimates(result, feature),
                *_get_coefficient_and_p_value(ols_estimates, feature),
            )
            for feature in features
        ]

    sizes, rows_per_outcome = zip(*map_concurrently(spark, analyse_outcome, outcomes))
    selection_table = local_frame(
        spark,
        [row for rows in rows_per_outcome for row in rows],
        f"outcome string, feature string, iv double, kept boolean, {_ESTIMATE_SCHEMA},"
        " linear_coefficient double, linear_p_value double",
    )
    Workspace(spark, output).report(
        outcome_coefficients=selection_table.where("kept").orderBy(
            "outcome", "coefficient"
        ),
        model_sizes=model_sizes(spark, dict(zip(outcomes, sizes))),
    )
    return selection_table.drop("linear_coefficient", "linear_p_value")


def driver_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = CANDIDATE_FEATURES,
    weights: Mapping[str, float] = OUTCOME_WEIGHTS,
    trees: int = MAX_ROUNDS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Return out-of-fold predictions of the composite outcome from ``features``, using five stratified folds.

    Reports per-fold AUC with its mean and standard deviation, the mean ROC curve and the classification report.
    """
    training_df = materialize_training_table(
        _build_labelled_panel(spark, data_dir, features, weights),
        KEY,
        [*features, "label"],
    )
    return _run_cross_validation(
        training_df, features, trees, seed, Workspace(spark, output)
    )


def balanced_outcome_study(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = CANDIDATE_FEATURES,
    attributes: Sequence[str] = ATTRIBUTES,
    weights: Mapping[str, float] = OUTCOME_WEIGHTS,
    upper: float = 0.5,
    lower: float = 0.5,
    complete_only: bool = False,
    by_significance: bool = False,
    fill: float = 0.0,
    keep: int = NUM_SELECTED_FEATURES,
    trees: int = MAX_ROUNDS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Run the study end to end: label, one-hot encode attributes, balance classes, select features and cross-validate.

    Drops records with a composite score between the ``lower`` and ``upper`` quantiles and, if ``complete_only``,
    those missing an outcome. Attributes with more than five levels are excluded. Returns one row per candidate
    feature with the selected set's out-of-fold ``validated_auc``, and writes the cross-validation reports.
    """
    panel = _build_labelled_panel(
        spark, data_dir, [*features, *attributes], weights, upper, lower, complete_only
    )
    indicators = (
        one_hot(fit_levels(panel, attributes), attributes) if attributes else {}
    )
    balanced = panel.where(balance_classes(panel, "label", KEY, seed=seed)).withColumns(
        indicators
    )
    learner = boosted_trees(trees, stop_early=True)
    candidates = Candidates(
        balanced, KEY, [*features, *indicators], "label", learner, fill
    )
    result = (
        selection.select_by_significance if by_significance else selection.select_by_vif
    )(candidates, keep)
    predictions = _run_cross_validation(
        candidates.rows, result.kept, trees, seed, Workspace(spark, output)
    )
    auc = roc_auc(predictions, "probability", "label").first()["auc"]
    return _build_selection_table(spark, candidates, result).withColumn(
        "validated_auc", F.lit(auc).cast("double")
    )


def _with_plan_changes(
    tables: Tables, extracts: Mapping[int, DataFrame] | None = None
) -> DataFrame:
    changes = (
        union_periods(extracts, "plan_year") if extracts else tables["plan_changes"]
    )
    plans = changes.select(
        "plan_year",
        "plan_id",
        *PLAN_AMOUNT_COLUMNS,
        (flag(F.col("medical_changes") >= 1) == 1).alias("medical_changed"),
        (flag(F.col("drug_changes") >= 1) == 1).alias("drug_changed"),
    )
    period = concat_key(["plan_year", F.col("plan_year") + 1], "-")
    return (
        tables["member_years"]
        .join(plans.distinct(), ["plan_year", "plan_id"], "left")
        .withColumns(
            {
                "period": period,
                "panel_id": concat_key(["person_id", "plan_id", period]),
                "outcomes_known": row_count_present(OUTCOMES),
            }
        )
    )


def _panel_filters(years: Sequence[int]) -> dict[str, Column]:
    return {
        "in_studied_years": F.col("plan_year").isin(*years),
        "not_low_income": F.col("low_income").isNull(),
        "no_special_needs": null_safe_isin("special_needs", [None, "N"]),
        "outcome_known": F.col("outcomes_known") > 0,
        "plan_found": F.col("medical_changed").isNotNull(),
        "benefits_changed": F.col("medical_changed") | F.col("drug_changed"),
    }


def _build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(
        _with_plan_changes(Tables(spark, data_dir)), _panel_filters(PANEL_YEARS)
    )[0]


def _build_labelled_panel(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    weights: Mapping[str, float],
    upper: float = 0.5,
    lower: float = 0.5,
    complete_only: bool = False,
) -> DataFrame:
    check_no_leakage(columns, [*OUTCOMES, *weights, "score", "complete", KEY])
    scored = composite_score(
        _build_panel(spark, data_dir), weights, complete_only
    ).select(KEY, *columns, "score")
    return binarize_target(materialize(scored), "score", upper, lower).dropna(
        subset=["label"]
    )


def _select_composite_features(
    panel: DataFrame,
    selector: Callable[[Candidates, int], SelectionResult],
    features: Sequence[str],
    fill: float,
    keep: int,
    trees: int,
    output: str | None,
) -> DataFrame:
    spark = panel.sparkSession
    candidates = Candidates(
        panel,
        KEY,
        features,
        "label",
        boosted_trees(trees, balanced=True, stop_early=True),
        fill,
    )
    selection_table = _build_selection_table(
        spark, candidates, selector(candidates, keep)
    )
    Workspace(spark, output).report(
        composite_scores=lambda: value_counts(panel, "score"),
        composite_labels=lambda: value_counts(panel, "label"),
        significant_features=selection_table.where(
            F.col("p_value") <= SIGNIFICANCE_LEVEL
        ).orderBy("coefficient"),
        model_sizes=model_sizes(spark, {"selection": candidates.size}),
    )
    return selection_table


def _build_selection_table(
    spark: SparkSession, candidates: Candidates, result: SelectionResult
) -> DataFrame:
    rows = [
        (
            feature,
            vif,
            result.status(feature),
            result.dropped.get(feature),
            *_get_feature_estimates(result, feature),
        )
        for feature, vif in candidates.vif(candidates.features).items()
    ]
    schema = f"feature string, first_vif double, status string, drop_round int, {_ESTIMATE_SCHEMA}"
    return local_frame(spark, rows, schema)


def _get_feature_estimates(result: SelectionResult, feature: str) -> tuple:
    return result.importance.get(feature), *_get_coefficient_and_p_value(
        result.logit, feature
    )


def _get_coefficient_and_p_value(
    estimates: Mapping[str, Estimate], feature: str
) -> tuple:
    estimate = estimates.get(feature, Estimate())
    return estimate.coefficient, estimate.p_value


def _run_cross_validation(
    training_df: DataFrame,
    features: Sequence[str],
    trees: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    cv = CrossValidation(training_df, KEY, features, "label", seed=seed)
    scored = cv.out_of_fold(
        boosted_trees(trees, balanced=True, stop_early=True), "probability"
    )
    predictions = materialize(scored.select(KEY, "label", "fold", "probability"))
    predictions = predictions.withColumn("predicted", flag(F.col("probability") > 0.5))
    fold_auc = materialize(roc_auc(predictions, "probability", "label", ["fold"]))
    workspace.report(
        fold_auc=fold_auc,
        model_sizes=cv.model_sizes(),
        auc_summary=fold_auc.agg(
            F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("auc_deviation")
        ),
        mean_roc=lambda: mean_roc(predictions, "probability", "label", "fold"),
        classification=lambda: classification_report(predictions, "predicted", "label"),
    )
    return predictions
