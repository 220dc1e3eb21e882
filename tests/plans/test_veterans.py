import math
from unittest.mock import Mock

import pytest

from cohortkit.operators.models import Model
from cohortkit.plans import veterans
from cohortkit.plans.veterans_sql import PERSON_SOURCES
from cohortkit.sources.workspace import Workspace
from tests.brute_force import auc, assign_deciles
from tests.support import (
    assert_rows_equal,
    to_indexed_pandas,
    connect,
    read_csv_output,
    read_report,
    collect_sorted_rows,
)

NUM_TREES = 8


@pytest.fixture(scope="module")
def training(spark, data_dir, tmp_path_factory):
    """Train the model once and return its output workspace and scores."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("training")))
    scored = veterans.veteran_model_training(
        spark, data_dir, trees=NUM_TREES, without=["calls"], output=workspace.root
    )
    return workspace, to_indexed_pandas(scored, "person_id")


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_cohort_includes_all_veterans_and_exact_size_pool_samples(
    spark, request, tables, workspace
):
    input_dir = request.getfixturevalue(tables)
    cohort = veterans.training_cohort(
        spark, input_dir, samples={"survey": 7, "general": 5_000}, output=workspace.root
    )
    assert_rows_equal(
        cohort.select("person_id", "source"),
        connect(input_dir).sql(PERSON_SOURCES).fetchall(),
    )
    pool_sizes = read_report(workspace, "pool_sizes").set_index("source")
    assert pool_sizes.chosen.to_dict() == {**pool_sizes.persons, "survey": 7}
    assert_rows_equal(
        workspace.read("cohort"),
        collect_sorted_rows(cohort.where("chosen").drop("chosen")),
    )


def test_model_classifies_veterans_better_than_chance_on_test_set(training):
    workspace, scored = training
    test = scored[scored.split == "test"]
    assert len(test) == math.ceil(3 * len(scored) / 10)
    test_auc = auc(test.propensity, test.target)
    assert test_auc > 0.6
    assert read_report(workspace, "auc").set_index("split").auc[
        "test"
    ] == pytest.approx(test_auc)
    assert read_report(workspace, "test_confusion").records.sum() == len(test)
    importance = read_report(workspace, "feature_importance")
    assert (
        importance.importance.is_monotonic_decreasing
        and (importance.odds_ratio > 0).all()
    )
    saved_model = Model.load(workspace.location(veterans.MODEL_NAME))
    assert "calls" not in saved_model.features
    assert (
        read_report(workspace, "model_sizes").trees.item()
        == saved_model.size.trees
        <= NUM_TREES
    )


@pytest.mark.parametrize(
    "settings",
    [{"features": ["age", "person_id"]}, {"features": ["target"]}, {"without": ["x"]}],
)
def test_rejects_invalid_features(spark, data_dir, settings):
    with pytest.raises(ValueError, match="feature"):
        veterans.veteran_model_training(spark, data_dir, **settings)


def test_scoring_uses_saved_model_without_retraining(
    spark, data_dir, training, workspace, monkeypatch
):
    model_workspace, training_scores = training
    monkeypatch.setattr(
        veterans, "fit", Mock(side_effect=AssertionError("fitted again"))
    )
    actual = veterans.population_scoring(
        spark, data_dir, model_dir=model_workspace.root, output=workspace.root
    )
    scored = to_indexed_pandas(actual, "person_id")
    assert (scored.propensity - training_scores.propensity).dropna().eq(0).mean() > 0.9
    assert scored.decile.eq(assign_deciles(scored, "propensity", "person_id")).all()
    assert scored.pilot.equals((scored.propensity >= 0.19) & (scored.age >= 65))
    assert workspace.read("pilot").count() == scored.pilot.sum()
    assert read_report(workspace, "decile_scores").max_score.max() == pytest.approx(
        scored.propensity.max()
    )


def test_interrupted_campaign_resumes_without_retraining(
    spark, odd_dir, workspace, monkeypatch
):
    def run_campaign():
        return veterans.veteran_outreach_campaign(
            spark, odd_dir, trees=2, threshold=0.0, size=3, output=workspace.root
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(veterans, "segment_targets", Mock(side_effect=InterruptedError))
        run_campaign()
    monkeypatch.setattr(
        veterans, "fit", Mock(side_effect=AssertionError("fitted again"))
    )
    targets = to_indexed_pandas(run_campaign(), "person_id")
    assert len(targets) == workspace.read("pilot").count()
    top_ids = (
        targets.query("member_segment == 0 and area_segment == 0")
        .propensity.nlargest(3)
        .index.tolist()
    )
    assert (
        top_ids
        and read_csv_output(workspace, "outreach_list").person_id.tolist() == top_ids
    )
    assert to_indexed_pandas(run_campaign(), "person_id").equals(targets)
