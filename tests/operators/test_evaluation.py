import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import evaluation
from tests.brute_force import auc
from tests.support import assert_rows_equal


@pytest.fixture
def scored(frame):
    rows = [
        (0.9, 1),
        (0.8, 1),
        (0.8, 0),
        (0.4, 1),
        (0.3, 0),
        (0.1, 0),
        (None, 1),
        (0.5, None),
    ]
    return frame(rows, "score double, label int")


def test_tied_scores_share_roc_point_and_get_half_credit_in_auc(scored):
    points = evaluation.roc_curve(scored, "score", "label").select(
        "threshold", "true_positives", "false_positives"
    )
    assert_rows_equal(
        points, [(0.9, 1, 0), (0.8, 2, 1), (0.4, 3, 1), (0.3, 3, 2), (0.1, 3, 3)]
    )
    assert_rows_equal(evaluation.roc_auc(scored, "score", "label"), [(3, 3, 7.5 / 9)])
    assert_rows_equal(
        evaluation.roc_auc(scored.where("label = 1"), "score", "label"), [(3, 0, None)]
    )


def test_auc_per_group_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {
            "team": rng.choice(3, 900, p=[0.8, 0.1, 0.1]),
            "label": rng.integers(0, 2, 900),
        }
    )
    pdf["score"] = (pdf.label + rng.normal(size=900)).round(1)
    actual = evaluation.roc_auc(
        spark.createDataFrame(pdf), "score", "label", ["team"]
    ).select("team", "auc")
    assert_rows_equal(
        actual,
        [(team, auc(group.score, group.label)) for team, group in pdf.groupby("team")],
    )


def test_mean_roc_averages_perfect_and_chance_level_folds(frame):
    rows = [
        ("perfect", 1, 1),
        ("perfect", 0, 0),
        ("tied", 1, 1),
        ("tied", 1, 0),
        ("one class", 1, 1),
        (None, 0, 1),
    ]
    curve = evaluation.mean_roc(
        frame(rows, "fold string, score int, label int"),
        "score",
        "label",
        "fold",
        points=3,
    )
    expected = [
        (0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, 0.5, 0.75, 0.25, 0.5, 1.0),
        (2, 1.0, 1.0, 0.0, 1.0, 1.0),
    ]
    assert_rows_equal(curve, [(*point, 0.625) for point in expected])


def test_gains_exclude_null_labels_from_population(frame):
    df = frame(
        [(1, 1), (1, 1), (1, None), (2, None), (3, 1), (3, 0)], "decile int, label int"
    )
    expected = [
        (1, 3, 2, 2, 1.0, 1.0, 2 / 3, 2),
        (2, 1, 0, 0, None, 1.0, 2 / 3, 0),
        (3, 2, 2, 1, 0.5, 0.75, 1.0, 2),
    ]
    assert_rows_equal(evaluation.gains_by_decile(df, "label"), expected)


def test_threshold_summary_flags_scores_equal_to_threshold(frame):
    df = frame([(1, 0.9), (1, 0.5), (2, 0.1)], "decile int, score double")
    summary = evaluation.threshold_summary(df, "score", [0.5]).select(
        "decile", "records", "flagged"
    )
    assert_rows_equal(summary, [(0, 3, 2), (1, 2, 2), (2, 1, 0)])


def test_never_predicted_class_has_zero_precision_recall_and_f1(frame):
    df = frame([(0, 0), (0, 0), (0, 0), (1, 0), (None, 1)], "label int, predicted int")
    expected = [
        ("0", 3, 3, 0, 0.75, 1.0, 6 / 7, 0.75),
        ("1", 1, 1, 0, 0.0, 0.0, 0.0, 0.75),
        ("macro", 4, 4, 0, 0.375, 0.5, 3 / 7, 0.75),
        ("weighted", 4, 4, 0, 0.5625, 0.75, 9 / 14, 0.75),
    ]
    assert_rows_equal(
        evaluation.classification_report(df, "predicted", "label"), expected
    )
