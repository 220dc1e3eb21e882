"""Tests for model training, validation and feature elimination on synthetic data with a known signal."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import models, selection
from cohortkit.operators.regression import Estimate
from tests.brute_force import auc
from tests.support import assert_rows_equal, collect_sorted_rows

FEATURES = ["signal", "weak", "noise", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(9)
    signal, weak, noise, error = rng.normal(size=(4, 1_200))
    pdf = pd.DataFrame(
        {
            "id": range(1_200),
            "signal": signal,
            "weak": weak,
            "noise": noise,
            "constant": 1,
        }
    )
    pdf["echo"] = signal + weak + rng.normal(0, 0.05, 1_200)
    pdf["label"] = (2 * signal + weak + error / 2 > 2).astype(int)
    return models.materialize_training_table(
        spark.createDataFrame(pdf), "id", list(pdf)
    )


@pytest.mark.parametrize(
    "learner",
    [
        models.boosted_trees(5),
        models.random_forest(10, max_depth=4, criterion="entropy", balanced=True),
        models.regression_forest(10, features_per_split=2, node_size=30),
        models.decision_tree(4),
        models.probability_tree(4),
        models.neural_network([4], 20),
    ],
    ids=lambda learner: learner.estimator.__name__,
)
def test_learner_achieves_high_auc_on_holdout_set(rows, learner):
    model = models.fit(learner, rows.where("id < 800"), FEATURES, "label")
    scored = model.score(rows.where("id >= 800")).toPandas()
    assert list(scored) == [*rows.columns, "score"]
    assert scored.score.between(0, 1).all()
    assert auc(scored.score, scored.label) > 0.85


def test_save_and_load_preserve_features_and_scores(spark, rows, tmp_path):
    model = models.fit(models.boosted_trees(3), rows, FEATURES, "label")
    model.save(str(tmp_path / "model"))
    loaded = models.Model.load(str(tmp_path / "model"))
    reordered = rows.select(*reversed(rows.columns))
    assert collect_sorted_rows(
        loaded.score(reordered).select("id", "score")
    ) == collect_sorted_rows(model.score(rows).select("id", "score"))
    assert (
        models.feature_importance(spark, {"boosted": loaded}, top=1).first().feature
        == "signal"
    )
    assert loaded.importances()["constant"] == 0
    with pytest.raises(ValueError, match="missing columns.*weak"):
        loaded.score(rows.drop("weak"))


def test_fit_rejects_label_as_feature(rows):
    with pytest.raises(ValueError, match="must not be features"):
        models.fit(models.decision_tree(), rows, ["signal", "label"], "label")


def test_fit_rejects_empty_training_set(rows):
    with pytest.raises(ValueError, match="no rows to learn label from"):
        models.fit(
            models.boosted_trees(balanced=True), rows.limit(0), FEATURES, "label"
        )


def test_balancing_weights_classes_equally(rows):
    forest = models.random_forest(1, bootstrap=False, balanced=True)
    assert models.fit(forest, rows, ["constant"], "label").score(
        rows
    ).first().score == pytest.approx(0.5)


def test_tied_values_get_average_rank():
    values = {"a": 0.3, "b": 0.1 + 0.2, "c": 0.9, "d": None}
    assert selection.average_ranks(values, falling=True) == {
        "a": 2.5,
        "b": 2.5,
        "c": 1.0,
        "d": None,
    }


def test_collinear_features_returns_constant_and_highest_vif_features():
    vif = {
        "fine": 20.0,
        "high": 21.0,
        "higher": 50.0,
        "highest": float("inf"),
        "constant": None,
    }
    assert selection.collinear_features(vif) == ["higher", "highest", "constant"]


@pytest.mark.parametrize(
    "select", [selection.select_by_vif, selection.select_by_significance]
)
def test_elimination_drops_collinear_feature_and_reports_stats_for_selected_features(
    rows, select
):
    candidates = selection.Candidates(
        rows, "id", [*FEATURES, "echo"], "label", models.boosted_trees(3)
    )
    result = select(candidates, keep=1)
    assert {"constant", "echo"} <= set(result.cut)
    assert list(result.dropped.values()) == [1]
    assert result.importance == {result.kept[0]: 1.0}
    assert result.logit[result.kept[0]].p_value is not None


def test_elimination_by_information_value_drops_noise_first(rows):
    candidates = selection.Candidates(
        rows, "id", FEATURES, "label", models.boosted_trees(3)
    )
    result = selection.select_by_iv(
        candidates, {"signal": 2.0, "weak": 0.5, "noise": 0.01, "constant": 0.0}, keep=2
    )
    assert result.kept == ["signal", "weak"]
    assert sum(result.importance.values()) == pytest.approx(1)


def test_boosting_stops_early_only_when_no_longer_improving(frame, rows):
    votes = [
        (key, *(key >> bit & 1 for bit in range(5)), int((key % 32).bit_count() > 2))
        for key in range(3_200)
    ]
    majority_df = frame(
        votes, "id int, a int, b int, c int, d int, e int, label int"
    ).coalesce(1)
    learner = models.boosted_trees(40, depth=1, stop_early=True)
    assert (
        models.tune_boosting_rounds(
            learner, majority_df, list("abcde"), "label"
        ).settings["maxIter"]
        > 25
    )
    assert models.fit(learner, rows, ["noise"], "label").size.trees < 25


@pytest.mark.parametrize(("common", "rare"), [(950, (0.8, 0.8)), (100, (1.0, 0.0))])
def test_split_share_applies_to_parent_node_not_children(frame, tmp_path, common, rare):
    """Rare rows get their own node regardless of size. It splits again only if its row fraction meets split_share."""
    data = (
        [(0, 0, 0)] * (common // 2)
        + [(0, 1, 0)] * (common // 2)
        + [(1, 0, 1)] * 40
        + [(1, 1, 0)] * 10
    )
    df = frame(data, "rare int, exception int, label int")
    forest = models.random_forest(
        2, feature_share="all", split_share=0.2, bootstrap=False
    )
    models.fit(forest, df, ["rare", "exception"], "label").save(
        str(tmp_path / "forest")
    )
    scored = (
        models.Model.load(str(tmp_path / "forest")).score(df.distinct()).drop("label")
    )
    assert_rows_equal(
        scored, [(0, 0, 0.0), (0, 1, 0.0), (1, 0, rare[0]), (1, 1, rare[1])]
    )


def test_forests_with_compatible_hyperparameters_are_grouped_into_one_family():
    params = [
        (5, 0.26, 0.1),
        (9, 0.33, 0.1),
        (7, 0.29, 0.2),
        (5, 0.26, 0.0),
        (3, 7, 0.05),
    ]
    forests = [
        models.random_forest(n, feature_share=subset, split_share=share)
        for n, subset, share in params
    ]
    others = [
        models.random_forest(
            5, criterion="entropy", feature_share=0.26, split_share=0.1
        ),
        models.boosted_trees(),
    ]
    assert models.families([*forests, *others], 24) == [[0, 2, 4], [1], [3], [5], [6]]


def test_fit_family_respects_tree_count_and_split_share_of_each_forest(frame):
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
    assert (deep_model.size, shallow_model.size) == ((2, 2), (5, 1))
    scored = shallow_model.score(
        deep_model.score(df.where("rare = 1").distinct(), "fine"), "coarse"
    )
    assert_rows_equal(
        scored.select("exception", "fine", "coarse"), [(0, 1.0, 0.8), (1, 0.0, 0.8)]
    )


def test_reaching_max_depth_is_reported_and_logged(spark, frame, caplog):
    df = frame([(x, x % 2) for x in range(32)], "x int, label int")
    forest = models.fit(models.random_forest(1, bootstrap=False), df, ["x"], "label")
    assert collect_sorted_rows(models.model_sizes(spark, {"deep": forest.size})) == [
        ("deep", 1, 30, True)
    ]
    assert "reached depth 30" in caplog.text


def test_memory_limits_concurrent_fits_and_large_forests_are_distributed(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(models, "model_memory", lambda session: 2**30)
    assert models.random_forest(30, max_depth=3).fits_at_once(spark, 10**9) == 8
    assert models.random_forest(30).fits_at_once(spark, 50_000) == 2
    model = models.fit(models.random_forest(10_000), rows, FEATURES, "label")
    assert (
        model.size.trees == len(model.forest.crown) == len(model.forest.stems) == 10_000
    )


def make_mock_candidates(**metrics: tuple[float, float, float]) -> Mock:
    """Return mock candidate features, each with a fixed importance, VIF and p-value."""

    def make_getter(index: int, convert=float):
        return lambda features: {
            name: convert(metrics[name][index]) for name in features
        }

    logit = make_getter(2, lambda p_value: Estimate(p_value=p_value))
    return Mock(
        features=list(metrics),
        importance=make_getter(0),
        vif=make_getter(1),
        logit=logit,
    )


def test_feature_with_worst_mean_rank_is_dropped_first():
    # The (importance, VIF) ranks are (1, 1), (2, 4), (3, 2) and (4, 3).
    candidates = make_mock_candidates(
        a=(0.4, 1, 0.01), b=(0.3, 9, 0.5), c=(0.2, 2, 0.03), d=(0.1, 3, 0.02)
    )
    assert selection.select_by_vif(candidates, keep=3).dropped == {"d": 1}
    assert selection.select_by_vif(candidates, keep=1).kept == ["a"]
    assert selection.select_by_significance(candidates, keep=1).dropped == {
        "b": 1,
        "d": 2,
        "c": 3,
    }


@pytest.mark.parametrize(
    ("p_value", "dropped"), [(0.3, {"d": 1, "b": 1, "c": 1}), (0.2, {"d": 1})]
)
def test_drops_all_low_importance_features_when_another_of_them_is_insignificant(
    p_value, dropped
):
    candidates = make_mock_candidates(
        a=(0.9, 1, 0.01), b=(0.0015, 2, 0.02), c=(0.001, 3, p_value), d=(0.0, 4, 0.9)
    )
    assert selection.select_by_significance(candidates, keep=3).dropped == dropped


def test_null_feature_values_are_imputed_with_fill_value(frame):
    df = frame([(1, None, 0), (2, 4, 1), (3, 2, 1)], "id int, x int, label int")
    candidates = selection.Candidates(
        df, "id", ["x"], "label", models.boosted_trees(1), fill=2.5
    )
    assert collect_sorted_rows(candidates.rows.select("id", "x")) == [
        (1, 0.25),
        (2, 1.0),
        (3, 0.0),
    ]
