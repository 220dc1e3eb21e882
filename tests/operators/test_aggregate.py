import pytest
from pyspark.sql import functions as F

from cohortkit.operators import aggregate
from tests.support import assert_rows_equal


@pytest.fixture
def lines(frame):
    rows = [
        ("a", 1, "er", 10),
        ("a", 1, "lab", 5),
        ("a", 2, "lab", None),
        ("a", None, "er", 1),
        (None, 3, None, 2),
    ]
    return frame(rows, "member string, day int, kind string, paid int")


def test_aggregate_numeric_applies_function_to_all_numeric_columns(lines):
    assert_rows_equal(
        aggregate.aggregate_numeric(lines, ["member"], F.max),
        [("a", 4, 2, 10), (None, 1, 3, 2)],
    )


def test_value_counts_overall_and_within_groups(lines):
    assert_rows_equal(
        aggregate.value_counts(lines, "kind"), [("er", 2, 0.5), ("lab", 2, 0.5)]
    )
    group_counts = aggregate.value_counts(lines, "kind", ["member"], dropna=False)
    assert_rows_equal(
        group_counts, [("a", "er", 2, 0.5), ("a", "lab", 2, 0.5), (None, None, 1, 1.0)]
    )


def test_conditional_sums_are_zero_when_no_rows_match(lines):
    sums = aggregate.conditional_sums(
        {"er": F.col("kind") == "er"}, "paid", "lines", "paid"
    )
    assert_rows_equal(
        lines.groupBy("member").agg(*sums), [("a", 2, 11.0), (None, 0, 0.0)]
    )


def test_conditional_distinct_counts_each_day_once_per_condition(lines):
    conditions = {
        "er": F.col("kind") == "er",
        "lab": F.col("kind") == "lab",
        "any": F.lit(True),
    }
    actual = aggregate.conditional_distinct(
        lines, ["member"], "day", conditions, {"paid": F.col("paid")}
    )
    assert_rows_equal(actual, [("a", 1, 2, 2, 16), (None, 0, 0, 1, 2)])


def test_ratio_of_sums_divides_totals_and_is_null_for_zero_denominator(frame):
    df = frame(
        [("x", 1, None, 2), ("x", 1, 1, 8), ("y", 3, 0, 0)],
        "zip string, a int, b int, base int",
    )
    ratios = aggregate.ratio_of_sums({"ratio": (["a", "b"], "base")})
    assert_rows_equal(df.groupBy("zip").agg(*ratios), [("x", 0.3), ("y", None)])


def test_null_group_is_counted_only_in_total(lines):
    rates = aggregate.rates_with_total(lines, [], "member", F.col("kind") == "er")
    assert_rows_equal(rates, [("a", 4, 2, 0.5), (aggregate.ALL, 5, 2, 0.4)])
