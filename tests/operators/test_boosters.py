"""Tests for block-based gradient boosting. Features have low cardinality, so MLlib produces the same bins."""

from unittest.mock import Mock, patch

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import blocks, boosters, models, selection
from tests.support import counted_jobs

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(6)
    a, b, c = rng.integers(12, size=(3, 3_000))
    label = (2 * a + b * c / 6 + rng.normal(0, 6, 3_000) > 22).astype(int)
    pdf = pd.DataFrame({"id": range(3_000), "a": a, "b": b, "c": c, "label": label})
    return spark.createDataFrame(pdf).repartition(2, "id").localCheckpoint()


@pytest.mark.parametrize(
    "learner",
    [
        models.boosted_trees(10),
        models.boosted_trees(10, rate=0.5, balanced=True, stop_early=True),
    ],
)
def test_rounds_scores_and_importances_match_mllib(
    rows, monkeypatch, tmp_path, learner
):
    expected = models.fit(learner, rows, FEATURES, "label")
    monkeypatch.setattr(models, "MAX_MLLIB_BOOSTED_VALUES", 0)
    models.fit(learner, rows, FEATURES, "label").save(str(tmp_path / "model"))
    actual = models.Model.load(str(tmp_path / "model"))
    assert actual.forest.is_boosted and actual.size == expected.size
    assert actual.importances() == pytest.approx(expected.importances())
    scored = actual.score(expected.score(rows, "expected")).toPandas()
    assert scored.score.tolist() == pytest.approx(scored.expected.tolist())


def test_small_table_is_fully_cached_in_single_partition(rows):
    cached = blocks.cache_blocks(
        blocks.to_blocks(rows, lambda columns: [columns]), values=12_000
    )
    assert cached.getNumPartitions() == 1
    assert cached.map(lambda arrays: arrays[0].size).sum() == 12_000


def test_binary_features_are_bundled_and_trees_match_mllib(rows, monkeypatch):
    flags = {
        f"flag{i}": f"int(pmod(hash(id, {i}), 9) < 2 + {i % 3} * label)"
        for i in range(12)
    }
    wide_df = rows.selectExpr(
        "*", "1 AS constant", *(f"{expr} AS {name}" for name, expr in flags.items())
    )
    features = ["constant", *flags, *FEATURES]
    learner = models.boosted_trees(6, min_leaf=40)
    expected = models.fit(learner, wide_df, features, "label")
    monkeypatch.setattr(models, "MAX_MLLIB_BOOSTED_VALUES", 0)
    actual = models.fit(learner, wide_df, features, "label")
    assert len(set(boosters.BundleLayout.of(actual.forest.thresholds).bundle)) == 4
    assert actual.importances() == pytest.approx(expected.importances())
    assert any(actual.importances()[name] for name in flags)
    scored = actual.score(expected.score(wide_df, "expected")).toPandas()
    assert scored.score.tolist() == pytest.approx(scored.expected.tolist())


def test_boosting_averages_fewer_jobs_per_round_than_tree_depth(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(models, "MAX_MLLIB_BOOSTED_VALUES", 0)
    with counted_jobs(spark) as jobs:
        model = models.fit(models.boosted_trees(20), rows, FEATURES, "label")
    assert model.size == (20, 3) and len(jobs) < 20 * 2.5


def test_early_stopping_bins_input_only_once(rows, monkeypatch):
    monkeypatch.setattr(models, "MAX_MLLIB_BOOSTED_VALUES", 0)
    monkeypatch.setattr(boosters, "to_blocks", Mock(wraps=boosters.to_blocks))
    assert models.fit(
        models.boosted_trees(3, stop_early=True), rows, FEATURES, "label"
    ).forest.is_boosted
    assert boosters.to_blocks.call_count == 1


def test_feature_elimination_refits_only_from_first_tree_using_dropped_feature(
    rows, monkeypatch
):
    monkeypatch.setattr(models, "MAX_MLLIB_BOOSTED_VALUES", 0)
    noisy_df = rows.selectExpr("*", "pmod(hash(id), 30) AS noise")
    learner = models.boosted_trees(14, rate=0.5)
    candidates = selection.Candidates(
        noisy_df, "id", ["noise", *FEATURES], "label", learner
    )
    assert candidates.importance(candidates.features)["noise"] > 0
    expected = models.fit(learner, candidates.rows, FEATURES, "label")
    with patch.object(
        boosters.Booster, "advance", autospec=True, side_effect=boosters.Booster.advance
    ) as advance:
        assert candidates.importance(FEATURES) == pytest.approx(expected.importances())
    assert candidates.size == expected.size and 0 < advance.call_count < 14
