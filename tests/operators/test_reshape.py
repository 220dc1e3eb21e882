import pytest

from cohortkit.operators import reshape
from cohortkit.operators.aggregate import ALL
from tests.support import assert_rows_equal


@pytest.fixture
def sales(frame):
    rows = [
        ("n", "web", 1),
        ("n", "web", 1),
        ("n", "shop", 1),
        ("s", "web", 2),
        ("s", None, 3),
    ]
    return frame(rows, "market string, channel string, person int")


def test_melt_handles_special_characters_in_column_names_and_preserves_nulls(frame):
    df = frame([(1, 2, None)], "id int, `a.b` int, `c d` double")
    assert_rows_equal(
        reshape.melt(df, ["a.b", "c d"], ["id"]), [(1, "a.b", 2.0), (1, "c d", None)]
    )


def test_pivots_have_a_column_for_every_listed_value(sales):
    channels = ["web", "mail"]
    assert_rows_equal(
        reshape.pivot_flags(sales, "market", "channel", channels),
        [("n", 1, 0), ("s", 1, 0)],
    )
    assert_rows_equal(
        reshape.pivot_counts(sales, "market", "channel", channels),
        [("n", 2, 0, 2), ("s", 1, 0, 1)],
    )
    pivoted_df = reshape.pivot_values(
        sales, ["market"], "channel", channels, ["person"], fill=-1
    )
    assert pivoted_df.columns == ["market", "person_web", "person_mail"]
    assert_rows_equal(pivoted_df, [("n", 1, -1), ("s", 2, -1)])


def test_pivot_flags_handles_more_than_64_codes(frame):
    codes = [f"C{i}" for i in range(130)]
    rows = [
        (1, "C0"),
        (1, "C63"),
        (1, "C64"),
        (1, "C129"),
        (1, "C64"),
        (2, "c1"),
        (3, None),
    ]
    df = frame(rows, "id int, code string")
    expected_flags = [int(i in (0, 63, 64, 129)) for i in range(130)]
    assert_rows_equal(
        reshape.pivot_flags(df, "id", "code", codes),
        [(1, *expected_flags), (2, *[0] * 130), (3, *[0] * 130)],
    )


def test_crosstab_counts_rows_or_distinct_values(sales):
    assert_rows_equal(
        reshape.crosstab(sales, ["market"], "channel"), [("n", 1, 2), ("s", 0, 1)]
    )
    assert_rows_equal(
        reshape.crosstab(sales, ["market"], "channel", distinct="person"),
        [("n", 1, 1), ("s", 0, 1)],
    )


def test_crosstab_margins_recomputes_distinct_counts_and_includes_empty_cells(sales):
    expected = [
        ("n", "web", 2, 1),
        ("n", "shop", 1, 1),
        ("n", ALL, 3, 1),
        ("s", "web", 1, 1),
        ("s", "shop", 0, 0),
        ("s", ALL, 1, 1),
        (ALL, "web", 3, 2),
        (ALL, "shop", 1, 1),
        (ALL, ALL, 4, 2),
    ]
    assert_rows_equal(
        reshape.crosstab_margins(sales, "market", "channel", distinct="person"),
        expected,
    )
    assert_rows_equal(
        reshape.crosstab_margins(sales.limit(0), "market", "channel"), [(ALL, ALL, 0)]
    )


def test_transpose_summary_table_swaps_rows_and_columns(frame):
    summary = frame(
        [(0, 70.0, 1.0), (1, 75.0, None)], "lapsed int, age double, calls double"
    )
    assert_rows_equal(
        reshape.transpose_summary_table(summary, "lapsed"),
        [("age", 70.0, 75.0), ("calls", 1.0, None)],
    )


def test_distinct_levels_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 levels"):
        reshape.distinct_levels(spark.range(4), "id", limit=3)
