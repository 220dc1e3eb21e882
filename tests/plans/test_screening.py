import numpy as np
import pandas as pd
import pytest

from cohortkit.plans import profiling, screening, screening_sql
from cohortkit.plans.extract import FEATURES
from tests.brute_force import compute_vif
from tests.support import assert_rows_equal, to_indexed_pandas, connect, read_report


def test_variance_inflation(spark, data_dir, records):
    features = records[list(FEATURES)].fillna(0)
    expected = [
        (name, compute_vif(features, name, True), compute_vif(features, name, False))
        for name in FEATURES
    ]
    assert_rows_equal(screening.variance_inflation(spark, data_dir), expected, rel=1e-7)


def test_scorecard_ranks_match_metric_values(spark, data_dir):
    scorecard = to_indexed_pandas(
        screening.feature_scorecard(spark, data_dir, trees=3), "feature"
    )
    expected = (
        connect(data_dir)
        .sql(screening_sql.INFORMATION_VALUE_RANKING)
        .df()
        .set_index("feature")
    )
    assert scorecard.iv.tolist() == pytest.approx(expected.iv[scorecard.index].tolist())
    assert (
        scorecard.importance.sum() == pytest.approx(1)
        and scorecard.importance["issued"] == 0
    )
    for metric in ("importance", "iv", "vif"):
        assert scorecard[f"{metric}_rank"].equals(
            scorecard[metric].round(9).rank(ascending=metric == "vif")
        )
    assert scorecard.mean_rank.equals(
        (scorecard.importance_rank + scorecard.iv_rank) / 2
    )


def test_information_value_ranking_accepts_custom_label_and_writes_bins(
    spark, data_dir, workspace
):
    ranking = screening.information_value_ranking(
        spark,
        data_dir,
        label="diabetic",
        features=["gender", "age", "diabetic"],
        output=workspace.root,
    )
    assert_rows_equal(
        ranking.select("feature", "method"),
        [("gender", "categorical"), ("age", "monotonic")],
    )
    assert workspace.read("woe_bins").count() == sum(
        row.bins for row in ranking.collect()
    )


def test_reports_all_pairs_above_correlation_threshold(
    spark, data_dir, records, workspace
):
    screening.prune_correlated(spark, data_dir, threshold=0.4, output=workspace.root)
    above_threshold = np.triu(records[list(FEATURES)].corr().abs() > 0.4, 1)
    assert len(read_report(workspace, "correlated_pairs")) == above_threshold.sum()


def test_chi_square_tests(spark, data_dir, labelled):
    expected = []
    for name in profiling.TESTED_ATTRIBUTES:
        observed = pd.crosstab(labelled[name], labelled.lapsed).to_numpy()
        expected_freq = (
            np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        )
        dof = len(observed) - 1
        deviations = (np.abs(observed - expected_freq) - 0.5 * (dof == 1)).clip(0)
        expected.append(
            (
                name,
                observed.sum(),
                dof,
                expected_freq.min(),
                (deviations**2 / expected_freq).sum(),
            )
        )
    assert_rows_equal(
        profiling.chi_square_tests(spark, data_dir).drop("p_value"), expected
    )
