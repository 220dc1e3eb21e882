from pyspark.sql import functions as F

from cohortkit.functions import rowwise


def test_case_when_uses_first_matching_rule(evaluate):
    rules = [(F.col("x") > 5, "high"), (F.col("x") > 0, "low")]
    assert evaluate(rowwise.case_when(rules, "none"), [9, 1, 0, None], "int") == [
        "high",
        "low",
        "none",
        "none",
    ]
    assert evaluate(rowwise.case_when([], "none"), [9], "int") == ["none"]


def test_recode_nulls_unmapped_values_and_replace_values_keeps_them(evaluate):
    values = ["M", "U", None]
    assert evaluate(rowwise.recode("x", {"M": 1, "F": 0}), values) == [1, None, None]
    assert evaluate(rowwise.replace_values("x", {"U": None, None: "?"}), values) == [
        "M",
        None,
        "?",
    ]


def test_null_safe_isin_keeps_nulls_when_negated(evaluate):
    values = ["a", "b", None]
    assert evaluate(~rowwise.null_safe_isin("x", ["a"]), values) == [False, True, True]
    assert evaluate(rowwise.null_safe_isin("x", ["a", None]), values) == [
        True,
        False,
        True,
    ]


def test_sums_and_counts_across_columns(frame):
    df = frame([(1, 1), (0, None), (None, None)], "a int, b int")
    results = df.select(
        rowwise.row_sum(["a", "b"], [5, 1]),
        rowwise.row_sum(["a", "b"], skip_null=False),
        rowwise.row_any(["a", "b"]),
        rowwise.row_count_present(["a", "b"]),
    )
    assert list(map(tuple, results.collect())) == [
        (6, 2, 1, 2),
        (0, None, 0, 1),
        (0, None, 0, 0),
    ]


def test_row_count_present_ignores_placeholders(evaluate):
    assert evaluate(
        rowwise.row_count_present(["x", "x"], ["", "never"]), ["a", "", "never", None]
    ) == [2, 0, 0, 0]
