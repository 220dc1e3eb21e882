"""Tests for imputation, encoding, scaling and labelling, fitted on one DataFrame and applied to another."""

import pytest

from cohortkit.operators.encoding import fit_levels, label_encode, one_hot
from cohortkit.operators.imputation import fit_fill_values, impute
from cohortkit.operators.scaling import Scaler, normalize_rows
from cohortkit.operators.targets import binarize_target, composite_score
from tests.support import assert_rows_equal


def test_impute_applies_fitted_fill_values_to_new_data(frame):
    schema = "age int, visits int, plan string, cost double, empty int"
    train_df = frame(
        [
            (60, 10, "b", 1.0, None),
            (65, 9, "B", None, None),
            (None, None, None, None, None),
        ],
        schema,
    )
    fill_values = fit_fill_values(
        train_df, mean=["age"], mode=["visits", "plan", "empty"], constant={"cost": 0.0}
    )
    test_df = frame([(None,) * 5, (90, 1, "z", 5.0, 1)], schema)
    assert_rows_equal(
        impute(test_df, fill_values),
        [(62.5, 9, "B", 0.0, None), (90.0, 1, "z", 5.0, 1)],
    )


def test_encoding_sorts_levels_by_code_point_and_respects_max_levels(frame):
    train_df = frame(
        [(1, "b", "x"), (2, "B", "y"), (3, None, "z")],
        "id int, few string, many string",
    )
    levels = fit_levels(train_df, ["few", "many"], max_levels=2)
    test_df = frame([(4, "b", "z"), (5, "unseen", None)], train_df.schema)
    expected = [
        (4, "few", 1, "few_b"),
        (4, "many", 2, None),
        (5, "few", None, None),
        (5, "many", None, None),
    ]
    assert_rows_equal(label_encode(test_df, "id", ["few", "many"], levels), expected)
    assert_rows_equal(
        train_df.select("id", *one_hot(levels, ["few", "many"]).values()),
        [(1, 1), (2, 0), (3, 0)],
    )


def test_one_hot_encoding_is_case_sensitive(frame):
    df = frame([("hmo",), ("HMO",)], "plan string")
    encoded_df = df.withColumns(
        one_hot(fit_levels(df, ["plan"], drop_first=False), ["plan"])
    )
    assert_rows_equal(encoded_df, [("HMO", 1, 0), ("hmo", 0, 1)])


def test_scaler_uses_training_statistics_and_population_stddev(spark, frame):
    train_df = frame(
        [(None, 0.1), (4, 0.1), (None, 0.1), (4, 0.1)], "x int, constant double"
    )
    scaler = Scaler.from_table(Scaler.fit(train_df, train_df.columns).to_table(spark))
    test_df = frame([(8, 1.1), (None, 0.1)], train_df.schema)
    assert_rows_equal(scaler.standardize(test_df), [(3.0, 0.0), (-1.0, 0.0)])
    assert_rows_equal(
        scaler.rescale(test_df, keep_constant=True), [(2.0, 1.0), (0.0, 0.0)]
    )
    assert_rows_equal(
        Scaler.fit(train_df.limit(0), train_df.columns).rescale(test_df),
        [(None, None)] * 2,
    )


def test_normalize_rows_scales_nonzero_rows_to_unit_norm(frame):
    df = frame([(3, -4), (0, None)], "a int, b int")
    assert_rows_equal(normalize_rows(df, df.columns), [(0.6, -0.8), (0.0, 0.0)])


def test_composite_score_includes_null_outcomes_in_total_weight(frame):
    df = frame(
        [(1, None, 0, 1), (0, 0, 0, 1), (None,) * 4], "a int, b int, c int, d int"
    )
    weights = {"a": 5, "b": 1, "c": 1, "d": 1}
    assert_rows_equal(
        composite_score(df, weights).select("score", "complete"),
        [(0.75, False), (0.125, True)],
    )
    assert composite_score(df, weights, complete_only=True).count() == 1


@pytest.mark.parametrize(
    ("scores", "cuts", "labels"),
    [
        ([1, 2, 2, 3], (0.5, 0.5), [0, 0, 0, 1]),
        ([1, 2, 3, 4, 5], (0.75, 0.25), [0, 0, None, None, 1]),
        ([1, 2, 2, 2], (0.5, 0.5), [0, 1, 1, 1]),
        ([2, 2], (0.5, 0.5), [0, 0]),
    ],
)
def test_binarize_target_uses_quantiles_unless_scores_are_binary(
    frame, scores, cuts, labels
):
    assert_rows_equal(
        binarize_target(frame(zip(scores), "score int"), "score", *cuts),
        zip(scores, labels),
    )
