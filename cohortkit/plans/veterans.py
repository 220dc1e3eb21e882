"""Veteran propensity jobs: cohort selection, model training, scoring and the end-to-end outreach pipeline."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.rowwise import case_when, flag, recode
from cohortkit.operators.aggregate import value_counts
from cohortkit.operators.checks import check_table, check_no_leakage
from cohortkit.operators.evaluation import (
    confusion_matrix,
    decile_profile,
    gains_table,
    roc_auc,
)
from cohortkit.operators.models import (
    MAX_ROUNDS,
    Model,
    boosted_trees,
    fit,
    model_sizes,
    materialize_training_table,
)
from cohortkit.operators.ranking import assign_deciles
from cohortkit.operators.regression import fit_logistic
from cohortkit.operators.sampling import SEED, sample_n, split_holdout
from cohortkit.plans.areas import load_home_zips
from cohortkit.plans.extract import is_train
from cohortkit.plans.mart import MART_FEATURES, MART_TABLES, build_staged_mart
from cohortkit.plans.membership import has_medical_coverage
from cohortkit.plans.outreach import (
    OUTREACH_SIZE,
    PILOT_MIN_AGE,
    PILOT_SCORE_THRESHOLD,
    segment_targets,
)
from cohortkit.plans.periods import ACTIVITY_PERIOD, MEMBERSHIP_MONTH, SCORING_MONTH
from cohortkit.runtime import (
    map_concurrently,
    local_frame,
    materialize,
    run_concurrently,
)
from cohortkit.sources.tables import Tables, read_table
from cohortkit.sources.workspace import Workspace, stage_name

MODEL_NAME = "veteran_model"
TEST_FRACTION = 0.3
NON_FEATURE_COLUMNS = ("target", "source", "person_id", "member_id")

# Sample sizes and eligibility criteria for the non-veteran pools.
POOL_SAMPLE_SIZES = {"survey": 19_000, "general": 15_500}
MILITARY_SERVICE_ANSWERS = ("Veteran", "Serving")
NUM_TOP_CONTRACTS = 5
MIN_TENURE = 6


def label_persons(enrollment: DataFrame, month: Period = MEMBERSHIP_MONTH) -> DataFrame:
    """Return each person's label ``source`` and ``target``, dropping persons with no source.

    Positives are ``listed`` veterans. Negatives are self-reported in the ``survey``, or are ``general`` members of
    the contracts with the most listed veterans. Restricting to those contracts stops the contract leaking the label.
    """
    is_listed = F.col("veteran_listed") == 1
    veterans = enrollment.where(is_listed & F.col("contract").isNotNull()).groupBy(
        "contract"
    )
    ranking = veterans.agg(F.count_distinct("person_id").alias("persons")).orderBy(
        F.desc("persons"), "contract"
    )
    top_contracts = [row.contract for row in ranking.take(NUM_TOP_CONTRACTS)]
    source_conditions = {
        "listed": is_listed,
        "survey": ~F.col("survey_answer").isin(*MILITARY_SERVICE_ANSWERS),
        "general": has_medical_coverage(month)
        & (F.col("tenure_months") > MIN_TENURE)
        & F.col("contract").isin(top_contracts),
    }
    source = case_when(
        (F.bool_or(condition), name) for name, condition in source_conditions.items()
    )
    persons = (
        enrollment.groupBy("person_id")
        .agg(source.alias("source"))
        .dropna(subset=["source"])
    )
    return persons.withColumn("target", flag(F.col("source") == "listed"))


def exclude_features(features: Sequence[str], without: Sequence[str]) -> list[str]:
    """Return ``features`` excluding those in ``without``. Raise ``ValueError`` for unknown feature names."""
    if unknown := set(without) - set(features):
        raise ValueError(f"cannot leave out what is not a feature: {sorted(unknown)}")
    return [name for name in features if name not in without]


def compute_importance_and_odds(model: Model, train: DataFrame) -> DataFrame:
    """Return tree feature importances, with logistic coefficients and odds ratios on ``train`` for effect direction."""
    logistic = fit_logistic(train, model.features, "target", penalty=1.0)
    rows = []
    for name, importance in sorted(
        model.importances().items(), key=lambda entry: -entry[1]
    ):
        coefficient = logistic.terms[name].coefficient
        rows.append(
            (
                name,
                importance,
                coefficient,
                None if coefficient is None else math.exp(coefficient),
            )
        )
    schema = "feature string, importance double, coefficient double, odds_ratio double"
    return local_frame(train.sparkSession, rows, schema)


def training_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = MEMBERSHIP_MONTH,
    samples: Mapping[str, int] = POOL_SAMPLE_SIZES,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Label persons, flagging all listed veterans and an exact-size sample of each other pool as ``chosen``.

    Writes the selected persons to the ``cohort`` table, and reports pool sizes and the class distribution.
    """
    persons = materialize(
        label_persons(read_table(spark, data_dir, "enrollment"), month)
    )
    sample_predicates = map_concurrently(
        spark,
        lambda pool: sample_n(
            persons.where(F.col("source") == pool), samples[pool], "person_id", seed
        ),
        samples,
    )
    cohort = persons.withColumn(
        "chosen", recode("source", dict(zip(samples, sample_predicates)), default=True)
    )
    check_table(cohort, key="person_id")
    pool_sizes = cohort.groupBy("source").agg(
        F.count("*").alias("persons"), F.count_if("chosen").alias("chosen")
    )
    workspace = Workspace(spark, output)
    selected = workspace.save("cohort", cohort.where("chosen").drop("chosen"))
    workspace.report(
        pool_sizes=pool_sizes, class_shares=value_counts(selected, "target")
    )
    return cohort


def veteran_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = MEMBERSHIP_MONTH,
    period: Period = ACTIVITY_PERIOD,
    features: Sequence[str] = MART_FEATURES,
    without: Sequence[str] = (),
    trees: int = MAX_ROUNDS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Train the boosted veteran model on 70% of the labelled persons, score all of them and save the model.

    Boosting runs for up to ``trees`` rounds, with early stopping on the loss of held-out training rows. Pass
    ``without`` to exclude features; runs with the same ``output`` reuse the mart. Reports the number of rounds, AUC,
    the test gains table and confusion matrix, and feature importances with logistic odds ratios.
    """
    check_no_leakage(features, NON_FEATURE_COLUMNS)
    selected_features = exclude_features(features, without)
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output)
    mart, labels = run_concurrently(
        spark,
        lambda: build_staged_mart(tables, workspace, month, period),
        lambda: label_persons(tables["enrollment"], month),
    )
    return _train_and_score(
        mart.join(labels, "person_id"),
        selected_features,
        trees,
        seed,
        workspace,
        MODEL_NAME,
    )


def population_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = SCORING_MONTH,
    period: Period = ACTIVITY_PERIOD,
    threshold: float = PILOT_SCORE_THRESHOLD,
    model_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score all members in a month with the saved veteran model, and flag high-scoring seniors for the ``pilot``.

    ``model_dir`` is the ``output`` of a training run and defaults to this run's output. If it contains no model, one
    is trained first. Writes the ``scores`` and ``pilot`` tables, and reports the scores per decile.
    """
    workspace = Workspace(spark, output)
    model_workspace = Workspace(spark, model_dir or workspace.root)
    if not model_workspace.location(MODEL_NAME):
        veteran_model_training(
            spark, data_dir, period=period, output=model_workspace.root
        )
    model, mart = run_concurrently(
        spark,
        lambda: Model.load(model_workspace.location(MODEL_NAME)),
        lambda: build_staged_mart(Tables(spark, data_dir), workspace, month, period),
    )
    return _score_mart(model, mart, threshold, workspace)


def veteran_outreach_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    training_month: Period = MEMBERSHIP_MONTH,
    scoring_month: Period = SCORING_MONTH,
    period: Period = ACTIVITY_PERIOD,
    threshold: float = PILOT_SCORE_THRESHOLD,
    size: int = OUTREACH_SIZE,
    trees: int = MAX_ROUNDS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw tables to the outreach file: cohort, mart, training, scoring and segmentation.

    Returns the pilot group with scores, both segments and ``outreach_rank``. Each stage is persisted, so a rerun with
    the same ``output`` resumes from the completed stages and recomputes only those affected by a changed setting.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output)
    cohort_inputs = tables.signature("enrollment"), training_month, seed
    model_inputs = cohort_inputs, tables.signature(*MART_TABLES), period, trees
    score_inputs = model_inputs, scoring_month, threshold
    target_inputs = score_inputs, tables.signature("area_census"), size

    def sample_cohort() -> DataFrame:
        return training_cohort(
            spark, data_dir, month=training_month, seed=seed, output=workspace.root
        ).where("chosen")

    def load_or_train_model() -> Model:
        name = stage_name(MODEL_NAME, model_inputs)
        if not workspace.location(name):
            cohort, mart = run_concurrently(
                spark,
                lambda: workspace.stage("cohort", cohort_inputs, sample_cohort),
                lambda: build_staged_mart(tables, workspace, training_month, period),
            )
            _train_and_score(
                mart.join(cohort, "person_id"),
                MART_FEATURES,
                trees,
                seed,
                workspace,
                name,
            )
        return Model.load(workspace.location(name))

    def select_targets() -> DataFrame:
        mart = build_staged_mart(tables, workspace, scoring_month, period)
        scores = workspace.stage(
            "scores",
            score_inputs,
            lambda: _score_mart(load_or_train_model(), mart, threshold, workspace),
        )
        pilot = scores.where("pilot").select("person_id", "propensity", "decile")
        members = mart.join(pilot, "person_id").join(
            load_home_zips(spark, data_dir), "person_id"
        )
        return segment_targets(
            members,
            "person_id",
            MART_FEATURES,
            "propensity",
            data_dir,
            workspace,
            size,
            seed,
        )

    return workspace.stage("targets", target_inputs, select_targets)


def _train_and_score(
    labelled: DataFrame,
    features: Sequence[str],
    trees: int,
    seed: int,
    workspace: Workspace,
    name: str,
) -> DataFrame:
    spark = labelled.sparkSession
    dataset = materialize_training_table(labelled, "person_id", [*features, "target"])
    dataset = dataset.withColumn(
        "split", split_holdout(dataset, TEST_FRACTION, "person_id", seed)
    )
    train = dataset.where(is_train())
    model = fit(
        boosted_trees(trees, stop_early=True), train, features, "target", seed=seed
    )
    scored = materialize(
        model.score(dataset, "propensity").select(
            "person_id", "target", "split", "propensity"
        )
    )
    scored = scored.withColumn("predicted", flag(F.col("propensity") > 0.5))
    test = scored.where(~is_train())
    workspace.report(
        auc=lambda: roc_auc(scored, "propensity", "target", ["split"]),
        test_gains=lambda: gains_table(test, "propensity", "target", "person_id"),
        test_confusion=confusion_matrix(test, "predicted", "target"),
        feature_importance=lambda: compute_importance_and_odds(model, train),
        model_sizes=model_sizes(spark, {MODEL_NAME: model.size}),
    )
    workspace.publish(name, model.save)
    return scored


def _score_mart(
    model: Model, mart: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    scored = materialize(
        model.score(mart, "propensity").select(
            "person_id", "member_id", "age", "propensity"
        )
    )
    meets_threshold = F.col("propensity") >= threshold
    ranked = assign_deciles(scored, "propensity", "person_id").withColumns(
        {
            "predicted": flag(meets_threshold),
            "pilot": flag(meets_threshold & (F.col("age") >= PILOT_MIN_AGE)) == 1,
        }
    )
    scores = workspace.save("scores", ranked)
    run_concurrently(
        mart.sparkSession,
        lambda: workspace.save("pilot", scores.where("pilot")),
        lambda: workspace.report(decile_scores=decile_profile(scores, "propensity")),
    )
    return scores
