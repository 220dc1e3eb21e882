import math

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators.collinearity import screen_correlated, vif
from tests.brute_force import compute_vif
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def chain():
    """Return features where ``a`` and ``c`` are independent and ``b`` is correlated with both."""
    a, c, noise = np.random.default_rng(6).normal(size=(3, 400))
    return pd.DataFrame(
        {"a": a + 3, "b": 1e6 * (a + c + noise / 3), "c": c, "constant": 2.0}
    )


def test_vif_matches_per_column_regression(spark, chain):
    expected = [
        (name, compute_vif(chain, name, True), compute_vif(chain, name, False))
        for name in chain
    ]
    assert_rows_equal(
        vif(spark.createDataFrame(chain), list(chain)), expected, rel=1e-7
    )


def test_perfect_collinearity_gives_infinite_vif_without_affecting_other_features(
    spark, chain
):
    pdf = chain.assign(twice_a=2 * chain.a, zero=0.0)
    actual = {
        name: tuple(values)
        for name, *values in vif(spark.createDataFrame(pdf), list(pdf)).collect()
    }
    assert actual["a"] == actual["twice_a"] == (math.inf, math.inf)
    assert actual["zero"] == (None, None)
    assert actual["c"][0] == pytest.approx(compute_vif(chain, "c", True))


def test_screen_drops_feature_correlated_with_already_dropped_feature(spark, chain):
    screen = screen_correlated(spark.createDataFrame(chain), list(chain))
    assert screen.kept == ["a", "constant"]
    assert_rows_equal(
        screen.pairs(),
        [("a", "b", chain.a.corr(chain.b)), ("b", "c", chain.b.corr(chain.c))],
    )
    expected = [
        ("a", 0, False, None),
        ("b", 1, True, "a"),
        ("c", 1, True, "b"),
        ("constant", 0, False, None),
    ]
    assert_rows_equal(screen.decisions().drop("correlation"), expected)
