"""Tests for distributed random forests, with size limits lowered so that small tables exercise every code path."""

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import forests, models
from tests.brute_force import auc
from tests.support import assert_rows_equal, to_indexed_pandas, counted_jobs

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    a, b, c = rng.integers(20, size=(3, 5_000))
    amount = 2 * a + b + rng.normal(0, 5, 5_000)
    pdf = pd.DataFrame(
        {"id": range(5_000), "a": a, "b": b, "c": c, "constant": 1, "amount": amount}
    )
    pdf = pdf.assign(
        band=np.searchsorted([20, 35], amount), label=(amount > 40).astype(int)
    )
    return models.materialize_training_table(
        spark.createDataFrame(pdf), "id", list(pdf)
    )


def spread(monkeypatch, broadcast_nodes=0):
    monkeypatch.setattr(models, "MAX_MLLIB_NODES", 0)
    monkeypatch.setattr(forests, "GROVE_ROWS", 1_500)
    monkeypatch.setattr(forests, "BROADCAST_NODES", broadcast_nodes)


@pytest.mark.parametrize("broadcast_nodes", [0, 10**6])
def test_tree_without_random_sampling_matches_mllib(rows, monkeypatch, broadcast_nodes):
    base_learner = models.regression_forest(1, features_per_split="all", node_size=40)
    learner = models.Learner(
        base_learner.estimator, {**base_learner.settings, "bootstrap": False}
    )
    expected = models.fit(learner, rows, FEATURES, "amount")
    spread(monkeypatch, broadcast_nodes)
    actual = models.fit(learner, rows, FEATURES, "amount")
    assert (actual.forest.groves is None) == bool(broadcast_nodes)
    scored = actual.score(expected.score(rows, "expected")).toPandas()
    assert len(scored) == 5_000 and scored.score.tolist() == pytest.approx(
        scored.expected.tolist()
    )
    assert actual.size == expected.size
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-6)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_forest_exceeding_memory_limit_is_fully_grown_and_can_be_saved(
    rows, monkeypatch, tmp_path, criterion
):
    spread(monkeypatch)
    monkeypatch.setattr(models, "model_memory", lambda session: 1)
    distinct_df = models.materialize_training_table(
        rows.dropDuplicates(FEATURES), "id", [*FEATURES, "band"]
    )
    learner = models.random_forest(
        2, criterion=criterion, feature_share="all", bootstrap=False
    )
    models.fit(learner, distinct_df, FEATURES, "band", classes=3).save(
        str(tmp_path / "forest")
    )
    actual = to_indexed_pandas(
        models.Model.load(str(tmp_path / "forest")).predict(
            distinct_df, confidence="confidence"
        ),
        "id",
    )
    assert len(actual) == distinct_df.count()
    assert (
        actual.predicted == actual.band
    ).mean() > 0.99 and actual.confidence.between(1 / 3, 1).all()


def test_bootstrapped_trees_differ_and_are_reproducible(rows, monkeypatch):
    spread(monkeypatch)
    train_df = rows.where("id < 2000")
    test_df = rows.where("id >= 2000")
    fitted_models = (
        models.fit(models.random_forest(8), train_df, FEATURES, "label")
        for _ in range(2)
    )
    first_run, second_run = (
        to_indexed_pandas(model.score(test_df), "id") for model in fitted_models
    )
    assert first_run.equals(second_run)
    assert first_run.score.nunique() > 8 and auc(first_run.score, first_run.label) > 0.9


def test_balancing_weights_classes_equally(rows, monkeypatch):
    spread(monkeypatch)
    model = models.fit(
        models.random_forest(1, bootstrap=False, balanced=True),
        rows,
        ["constant"],
        "label",
    )
    assert_rows_equal(model.score(rows).select("score").distinct(), [(0.5,)])


def test_nodes_below_split_share_are_not_split(frame, monkeypatch):
    spread(monkeypatch)
    data = [(0, 0, 0)] * 475 + [(0, 1, 0)] * 475 + [(1, 0, 1)] * 40 + [(1, 1, 0)] * 10
    df = frame(data, "rare int, exception int, label int")
    learners = [
        models.random_forest(
            num_trees, feature_share="all", split_share=split_share, bootstrap=False
        )
        for num_trees, split_share in [(2, 0.04), (5, 0.2)]
    ]
    deep_model, shallow_model = models.fit_family(
        learners, df, ["rare", "exception"], "label"
    )
    assert np.bincount(deep_model.forest.crown["tree"]).tolist() == [5, 5, 3, 3, 3]
    assert (deep_model.size, shallow_model.size) == ((2, 2), (5, 1))
    scored = shallow_model.score(
        deep_model.score(df.where("rare = 1").distinct(), "fine"), "coarse"
    )
    assert_rows_equal(
        scored.select("exception", "fine", "coarse"), [(0, 1.0, 0.8), (1, 0.0, 0.8)]
    )


def test_regression_forest_with_large_leaves_runs_fewer_jobs_than_tree_depth(
    spark, rows
):
    with counted_jobs(spark) as jobs:
        model = models.fit(
            models.regression_forest(50, "all", node_size=9), rows, FEATURES, "amount"
        )
    assert model.size.trees == 50 and len(jobs) < model.size.depth
    scored = model.score(rows).toPandas()
    assert len(scored) == 5_000 and (scored.score - 2 * scored.a - scored.b).std() < 2
