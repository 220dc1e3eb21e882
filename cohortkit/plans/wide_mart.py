"""Build the wide mart from all columns of every feature block, and retrain the veteran model on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.rowwise import row_any
from cohortkit.operators.checks import check_table, check_no_leakage, assert_unique_key
from cohortkit.operators.evaluation import gains_table, roc_auc
from cohortkit.operators.joins import attach_features
from cohortkit.operators.models import (
    MAX_ROUNDS,
    Model,
    boosted_trees,
    fit,
    model_sizes,
    materialize_training_table,
)
from cohortkit.operators.regression import SignificanceResult, screen_significance
from cohortkit.operators.reshape import melt
from cohortkit.operators.sampling import SEED, split_holdout
from cohortkit.plans import claims
from cohortkit.plans.conditions import condition_burden, condition_flags
from cohortkit.plans.contacts import contact_features, grievance_category_counts
from cohortkit.plans.extract import is_train
from cohortkit.plans.mart import MART_TABLES
from cohortkit.plans.membership import active_members
from cohortkit.plans.periods import ACTIVITY_PERIOD, MEMBERSHIP_MONTH
from cohortkit.plans.quality import NOT_ELIGIBLE, measure_compliance
from cohortkit.plans.veterans import (
    NON_FEATURE_COLUMNS,
    TEST_FRACTION,
    compute_importance_and_odds,
    label_persons,
    exclude_features,
)
from cohortkit.runtime import local_frame, materialize, run_concurrently
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace

REVISED_MODEL_NAME = "revised_veteran_model"
SIGNIFICANCE_LEVEL = 0.05
ID_COLUMNS = ("person_id", "member_id")
PERSONAL_FEATURES = ("age", "tenure_months", "facility_miles", "has_pcp", "male")

# Each roll-up is 1 if any of its source flags is 1.
ROLL_UPS = {
    "any_behavioral_need": ("trauma", "mental_health", "addiction", "mental"),
    "any_major_system": ("cancer", "heart", "lungs"),
    "any_care_outreach": ("phone_visit", "care_management"),
    "any_screening_gap": ("gap_breast_screen", "gap_colon_screen", "gap_bone_screen"),
    "any_refill_gap": (
        "gap_pressure_refills",
        "gap_diabetes_refills",
        "gap_statin_refills",
    ),
}


def wide_feature_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = MEMBERSHIP_MONTH,
    period: Period = ACTIVITY_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Build one row per active person with all claim, drug, condition, contact and measure features, plus roll-ups.

    For persons missing from a feature block, care gaps default to -1 and other features to 0. Nulls in personal
    features are preserved. The mart is persisted as a stage and reused by later jobs with the same ``output``.
    """
    tables = Tables(spark, data_dir)
    mart_inputs = tables.signature(*MART_TABLES), month, period
    mart = Workspace(spark, output).stage(
        "wide_mart",
        mart_inputs,
        lambda: _build_wide_mart(spark, data_dir, month, period),
    )
    check_table(mart, key="person_id")
    return mart


def mart_feature_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    level: float = SIGNIFICANCE_LEVEL,
    output: str | None = None,
) -> DataFrame:
    """Test every wide mart feature against the veteran label in a single least-squares model with no intercept.

    A feature that is perfectly collinear with earlier ones is marked ``redundant`` and has no estimate. Labelled
    persons must outnumber features; otherwise no test is possible and no feature is marked ``significant``.
    """
    labelled, features = _load_labelled_mart(spark, data_dir, output)
    return _build_significance_table(
        spark, screen_significance(labelled, features, "target"), level
    )


def veteran_model_revision(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = (),
    without: Sequence[str] = (),
    level: float = SIGNIFICANCE_LEVEL,
    trees: int = MAX_ROUNDS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit the veteran model on the wide mart, refit on the significant features, and score labelled persons with both.

    ``features`` defaults to all mart features; those in ``without`` are excluded. Significance is tested on the
    training split only, and all features are retained if none is significant at ``level``. Reports the p-values, both
    models' AUC, gains and rounds, and the revised model's importances with odds ratios. Saves the revised model.
    """
    check_no_leakage(features, NON_FEATURE_COLUMNS)
    workspace = Workspace(spark, output)
    labelled, available_features = _load_labelled_mart(spark, data_dir, workspace.root)
    features = exclude_features(features or available_features, without)
    dataset = materialize_training_table(labelled, "person_id", [*features, "target"])
    dataset = dataset.withColumn(
        "split", split_holdout(dataset, TEST_FRACTION, "person_id", seed)
    )
    train = dataset.where(is_train())
    significance = screen_significance(train, features, "target")
    selected_features = significance.significant(level) or features

    def fit_model(columns: Sequence[str]) -> Model:
        return fit(
            boosted_trees(trees, stop_early=True), train, columns, "target", seed=seed
        )

    baseline, revised = run_concurrently(
        spark, lambda: fit_model(features), lambda: fit_model(selected_features)
    )
    models = {"first_propensity": baseline, "revised_propensity": revised}
    scored = revised.score(
        baseline.score(dataset, "first_propensity"), "revised_propensity"
    )
    scored = materialize(scored.select("person_id", "target", "split", *models))
    long_scores = melt(
        scored, list(models), ["person_id", "target", "split"], name="model"
    )
    workspace.report(
        feature_significance=_build_significance_table(
            spark, significance, level
        ).withColumn("kept", F.col("feature").isin(selected_features)),
        auc=lambda: roc_auc(long_scores, "value", "target", ["model", "split"]),
        test_gains=lambda: gains_table(
            long_scores.where(~is_train()), "value", "target", "person_id", ["model"]
        ),
        feature_importance=lambda: compute_importance_and_odds(revised, train),
        model_sizes=model_sizes(
            spark, {name: model.size for name, model in models.items()}
        ),
    )
    workspace.publish(REVISED_MODEL_NAME, revised.save)
    return scored.withColumn("kept_features", F.lit(len(selected_features)))


def _build_wide_mart(
    spark: SparkSession, data_dir: str, month: Period, period: Period
) -> DataFrame:
    usage = claims.utilization_by_category(spark, data_dir, period=period)
    costs = claims.medical_cost_by_network(spark, data_dir, period=period)
    drugs = claims.pharmacy_tier_features(spark, data_dir, period=period)
    feature_blocks = {
        "utilization": _pivot_feature_block(
            usage, "category", claims.SERVICE_CATEGORIES
        ),
        "networks": _pivot_feature_block(
            costs, "network", [*claims.NETWORKS.values(), "all"]
        ),
        "procedure groups": claims.procedure_group_visits(
            spark, data_dir, period=period
        ),
        "code sets": claims.code_set_flags(spark, data_dir, period=period),
        "conditions": condition_flags(spark, data_dir),
        "condition burden": condition_burden(spark, data_dir).withColumnRenamed(
            "total", "conditions"
        ),
        "drugs": drugs.withColumnsRenamed(
            {"plan_paid": "drug_plan_paid", "member_paid": "drug_member_paid"}
        ),
        "contacts": contact_features(spark, data_dir, period=period),
        "grievances": grievance_category_counts(
            spark, data_dir, period=period
        ).withColumnRenamed("total", "grv_total"),
    }
    measures = measure_compliance(spark, data_dir, year=period.last.year)
    fill_values = {
        name: NOT_ELIGIBLE if name.startswith("gap_") else 0
        for name in measures.columns[1:]
    }
    persons = active_members(spark, data_dir, month=month).select(
        *ID_COLUMNS, *PERSONAL_FEATURES
    )
    persons = persons.join(
        assert_unique_key(measures, "person_id", "measures"), "person_id", "left"
    ).fillna(fill_values)
    roll_ups = {name: row_any(flags) for name, flags in ROLL_UPS.items()}
    return attach_features(persons, feature_blocks, "member_id").withColumns(roll_ups)


def _pivot_feature_block(
    block: DataFrame, pivot_column: str, pivot_values: Sequence[str]
) -> DataFrame:
    aggregations = (
        F.max(name).alias(name)
        for name in block.columns
        if name not in ("member_id", pivot_column)
    )
    return (
        block.groupBy("member_id")
        .pivot(pivot_column, list(pivot_values))
        .agg(*aggregations)
    )


def _load_labelled_mart(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, list[str]]:
    mart, labels = run_concurrently(
        spark,
        lambda: wide_feature_mart(spark, data_dir, output=output),
        lambda: materialize(label_persons(Tables(spark, data_dir)["enrollment"])),
    )
    return mart.join(labels, "person_id"), [
        name for name in mart.columns if name not in ID_COLUMNS
    ]


def _build_significance_table(
    spark: SparkSession, result: SignificanceResult, level: float
) -> DataFrame:
    significant = set(result.significant(level))
    rows = [
        (
            name,
            result.n,
            result.redundant[name],
            term.coefficient,
            term.std_error,
            term.p_value,
            name in significant,
        )
        for name, term in result.terms.items()
    ]
    estimates_ddl = "coefficient double, std_error double, p_value double"
    return local_frame(
        spark,
        rows,
        f"feature string, n bigint, redundant boolean, {estimates_ddl}, significant boolean",
    )
