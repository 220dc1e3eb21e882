import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import numeric
from cohortkit.functions.columns import double_sql


def test_parse_number_accepts_only_plain_decimals(evaluate):
    values = [" 4 ", "3.5", "1e3", "4d", "NaN", "Unrated", "", None]
    assert evaluate(numeric.parse_number("x"), values) == [4.0, 3.5, *[None] * 6]


def test_safe_ratio_uses_default_and_rounds_half_to_even(evaluate):
    assert evaluate(numeric.safe_ratio(F.lit(1), "x"), [4, 0, None], "int") == [
        0.25,
        None,
        None,
    ]
    assert evaluate(
        numeric.safe_ratio(F.lit(1), "x", default=0, scale=100, digits=0), [8, 0], "int"
    ) == [12.0, 0.0]


def test_integer_division_is_exact_for_large_values(evaluate):
    large_value = 2**60 + 1
    assert evaluate(numeric.floor_divide(F.col("x"), 2), [large_value], "bigint") == [
        2**59
    ]
    assert evaluate(numeric.ceil_divide(F.col("x"), 2), [large_value], "bigint") == [
        2**59 + 1
    ]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(numeric.clip("x", 0, 120), [-1, 5, 300, None], "int") == [
        0,
        5,
        120,
        None,
    ]


def test_log_odds_is_inverse_of_sigmoid(evaluate):
    assert evaluate(
        numeric.log_odds(numeric.sigmoid("x")), [-3.0, 0.5], "double"
    ) == pytest.approx([-3.0, 0.5])
    assert evaluate(numeric.sigmoid("x"), [-1e4, 1e4], "double") == [0.0, 1.0]
    assert evaluate(numeric.log_odds("x"), [0.0, 1.0], "double") == [None, None]


def test_sum_money_is_exact_to_the_cent(evaluate):
    assert evaluate(
        numeric.sum_money("x"), [Decimal("0.10")] * 3 + [None], "decimal(18,2)"
    ) == [0.3]
    assert evaluate(numeric.sum_money("x"), [None], "decimal(18,2)") == [0.0]


def test_double_sql_round_trips_exactly(spark):
    values = [0.1 + 0.2, -1e-300, 1.7e308, math.inf]
    assert list(spark.range(1).selectExpr(*map(double_sql, values)).first()) == values
