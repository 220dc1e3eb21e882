import math

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import tails
from cohortkit.operators.association import chi_square, pair_stats
from tests.support import assert_rows_equal


def test_pair_stats_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)) + [0, 1e6, 5], columns=["a", "far", "c"]
    )
    pdf["c"] += pdf.a
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    for (a, b), actual in pair_stats(
        spark.createDataFrame(pdf).replace(math.nan, None), list(pdf)
    ).items():
        diffs = (pdf[a] - pdf[b]).dropna()
        expected = (
            len(diffs),
            pdf[a].cov(pdf[b]),
            pdf[a].corr(pdf[b]),
            math.hypot(*diffs),
            diffs.abs().sum(),
        )
        assert actual == pytest.approx(expected, rel=1e-9)


def test_pair_stats_with_constant_column_or_too_few_rows(frame):
    df = frame(
        [(0.1, 1, 1, None), (0.1, 2, None, None), (7.0, None, None, None)],
        "a double, b int, one int, no int",
    )
    stats = pair_stats(df, df.columns)
    assert stats["a", "b"][:3] == (2, 0.0, None)
    assert stats["a", "one"][:3] == (1, None, None)
    assert stats["a", "no"] == (0, None, None, 0.0, 0.0)


def test_chi_square_includes_empty_cells_and_applies_yates_correction(frame):
    cells = {
        ("a", "x", 0): 10,
        ("a", "y", 1): 20,
        ("b", "y", 0): 30,
        ("b", "z", 1): 40,
        ("a", "x", None): 5,
    }
    rows = [
        (*cell, "same", None) for cell, count in cells.items() for _ in range(count)
    ]
    df = frame(
        rows, "two string, three string, label int, constant string, empty string"
    )
    corrected = sum(1.5**2 / expected for expected in (12, 18, 28, 42))
    expected = [
        ("two", 100, 1, 12.0, corrected, math.erfc(math.sqrt(corrected / 2))),
        ("three", 100, 2, 4.0, 50.0, math.exp(-25)),
        ("constant", 100, 0, 40.0, 0.0, 1.0),
        ("empty", 0, None, None, None, None),
    ]
    assert_rows_equal(
        chi_square(df, ["two", "three", "constant", "empty"], "label"), expected
    )
    assert chi_square(
        df, ["two"], "label", yates=False
    ).first().statistic == pytest.approx(corrected * 4 / 2.25)


@pytest.mark.parametrize("value", [0.01, 0.7, 2.0, 9.0, 40.0])
def test_tail_probabilities_match_closed_forms(value):
    assert tails.student_two_sided(value, 1) == pytest.approx(
        1 - 2 * math.atan(value) / math.pi
    )
    assert tails.student_two_sided(-value, 2) == pytest.approx(
        1 - value / math.sqrt(2 + value**2)
    )
    assert tails.chi_square_upper(value, 1) == pytest.approx(
        math.erfc(math.sqrt(value / 2))
    )
    poisson_cdf = sum(
        math.exp(-value / 2) * (value / 2) ** count / math.factorial(count)
        for count in range(10)
    )
    assert tails.chi_square_upper(value, 20) == pytest.approx(poisson_cdf)


def test_tail_probabilities_in_limiting_cases():
    assert tails.student_two_sided(1.959964, 10**7) == pytest.approx(0.05, rel=1e-5)
    assert tails.normal_two_sided(8) == tails.chi_square_upper(1e5, 3) == 0.0
    assert tails.student_two_sided(0, 5) == tails.chi_square_upper(0, 3) == 1.0
