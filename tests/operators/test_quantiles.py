import numpy as np
import pytest

from cohortkit.operators import quantiles
from tests.support import assert_rows_equal


def test_grouped_quantiles_match_numpy(frame):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.normal(size=500).round(2).tolist(),
        "mostly zero": [0.0] * 300 + rng.exponential(size=40).tolist(),
        "lone": [4.0],
        None: [-1.0, 1e12],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    probabilities = {"min": 0, "third": 1 / 3, "median": 0.5, "p99": 0.99, "max": 1}
    expected = [
        (name, *np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    ]
    result_df = quantiles.quantiles(
        frame(rows, "team string, x double"), "x", probabilities, ["team"]
    )
    assert_rows_equal(result_df, [*expected, ("empty", *[None] * 5)])


@pytest.mark.parametrize("size", [1, 2, 7, 41, 300])
def test_quantile_edges_match_numpy(frame, size):
    values = np.random.default_rng(size).integers(0, 30, size).tolist()
    df = frame([(value, value, None) for value in values], "a int, b int, empty int")
    edges = quantiles.quantile_edges(df, {"a": 20, "b": 3, "empty": 2})
    assert edges.keys() == {"a", "b"}
    assert edges["a"] == pytest.approx(np.quantile(values, np.linspace(0, 1, 21)))
    assert edges["b"] == pytest.approx(np.quantile(values, np.linspace(0, 1, 4)))


def test_bins_are_closed_on_the_right(frame, evaluate):
    df = frame([(1,), (2,), (3,), (4,), (5,), (None,)], "x int")
    assert_rows_equal(
        quantiles.bin_quantile(df, "x", 2),
        [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (None, None)],
    )
    bin_expr = quantiles.bin_fixed("x", [3, 7], ["High", "Medium", "Low"])
    assert evaluate(bin_expr, [3, 4, 7, 8, None], "int") == [
        "High",
        "Medium",
        "Medium",
        "Low",
        None,
    ]


def test_bin_features_uses_per_feature_cut_points(frame):
    expected = [
        ("many", 9.0, 3),
        ("many", 2.0, 1),
        ("few", 9.0, 1),
        ("few", None, None),
        ("none", 9.0, 0),
    ]
    df = frame([row[:2] for row in expected], "feature string, value double")
    assert_rows_equal(
        quantiles.bin_features(df, {"many": [1, 2, 3], "few": [5], "none": []}),
        expected,
    )


def test_quantile_bins_deduplicate_edges_and_retain_empty_bins(frame):
    df = frame(
        [(0, 5, 0), (0, 5, 9), (0, 5, None), (0, 5, None), (8, 5, None)],
        "zeros int, constant int, two int",
    )
    expected = [
        ("zeros", 0, 0.0, 8.0, 5),
        ("constant", 0, 5.0, 5.0, 5),
        ("two", 0, 0.0, 3.0, 1),
        ("two", 1, 3.0, 6.0, 0),
        ("two", 2, 6.0, 9.0, 1),
    ]
    bins = quantiles.describe_quantile_bins(df, {"zeros": 4, "constant": 4, "two": 3})
    assert_rows_equal(bins.drop("mean", "std"), expected)
