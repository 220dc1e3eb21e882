import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_id
from cohortkit.operators import profile
from tests.support import assert_rows_equal, collect_shuffle_metrics


@pytest.fixture
def table(frame):
    ids = [2**60 + offset for offset in (0, 1, 2, 0)]
    rows = zip(ids, ["a", "b", None, None], [0.0, -0.0, 0.0, 0.0], [None] * 4)
    return frame(rows, "id bigint, text string, zero double, empty int")


def test_describe_numeric_preserves_precision_for_large_values(frame):
    values = [1e9 + offset for offset in (0.0, 0.5, 0.5, 4.0)]
    df = frame(
        [(value, None, value if value > 1e9 + 1 else None) for value in values],
        "x double, no int, one double",
    )
    expected = [
        (
            "x",
            4,
            statistics.mean(values),
            statistics.stdev(values),
            *np.quantile(values, np.linspace(0, 1, 5)),
        ),
        ("no", 0, *[None] * 7),
        ("one", 1, values[-1], None, *[values[-1]] * 5),
    ]
    assert_rows_equal(profile.describe_numeric(df, df.columns), expected, rel=1e-12)


def test_tied_modes_are_all_reported(table):
    assert_rows_equal(
        profile.describe_categorical(table, ["text"]), [("text", 4, 2, 2, "a", 1)]
    )
    assert_rows_equal(
        profile.modes(table, ["text"]), [("text", "a", 1), ("text", "b", 1)]
    )
    assert_rows_equal(profile.modes(table, ["text"], dropna=False), [("text", None, 2)])
    frequencies = profile.frequency_table(table, ["text", "empty"]).select(
        "value", "share", "is_mode"
    )
    assert_rows_equal(
        frequencies,
        [("a", 0.25, True), ("b", 0.25, True), (None, 0.5, False), (None, 1.0, False)],
    )


def test_distinct_counts_are_exact_for_bigint_ids_and_signed_zeros(table):
    expected = [
        ("id", "numeric", 0, 100.0, 3, False),
        ("text", "text", 2, 50.0, 2, False),
        ("zero", "numeric", 0, 100.0, 1, True),
        ("empty", "numeric", 4, 0.0, 0, False),
    ]
    assert_rows_equal(profile.cardinality_profile(table), expected)
    assert_rows_equal(
        profile.null_profile(table),
        [
            (name, nulls, non_null_pct)
            for name, _, nulls, non_null_pct, _, _ in expected
        ],
    )


def test_audit_keys_handles_populated_and_empty_feeds(frame):
    feed = frame(
        [("a", 1), ("a", 1), ("a", 2), ("x", 1), (None, 1)], "id string, line int"
    )
    master = frame([("a",), ("b",), ("b",), (None,)], "id string")
    audit = profile.audit_keys(
        {"feed": feed, "empty": feed.limit(0)}, master, F.col("id")
    )
    assert_rows_equal(
        audit,
        [
            ("feed", 5, 4, 1, 2, 3, 1, 1, 1, 0.5),
            ("empty", 0, 0, 0, 0, 0, 0, 0, 2, None),
        ],
    )


def test_audit_keys_shuffles_rows_once_then_one_aggregate_per_id(spark):
    feed = spark.range(12_000).selectExpr("string(id % 600) AS member", "id AS line")
    audit = profile.audit_keys(
        {"feed": feed}, feed.where("line = 0"), clean_id("member")
    )
    assert sorted(shuffle["rows"] for shuffle in collect_shuffle_metrics(audit))[
        -2:
    ] == [600, 12_000]
    assert_rows_equal(audit, [("feed", 12_000, 12_000, 0, 600, 20, 1, 599, 0, 1 / 600)])


@pytest.mark.parametrize(
    ("member", "line", "counts"),
    [
        ("'hot'", "id", (12_000, 0, 601, 6_000)),
        ("'hot'", "0", (6_001, 0, 601, 6_000)),
        ("NULL", "id", (12_000, 6_000, 600, 10)),
    ],
)
def test_audit_keys_avoids_skew_from_hot_keys_and_duplicate_rows(
    spark, member, line, counts
):
    feed = spark.range(12_000, numPartitions=4).selectExpr(
        f"if(id < 6000, {member}, string(id % 600)) AS member",
        f"xxhash64(if(id < 6000, {line}, id)) AS line",
    )
    audit = profile.audit_keys({"feed": feed}, feed, clean_id("member"))
    (row_shuffle,) = (
        shuffle for shuffle in collect_shuffle_metrics(audit) if shuffle["rows"] > 6_000
    )
    assert (
        row_shuffle["rows"] < counts[0] + 100
        and row_shuffle["largest"] < 0.4 * row_shuffle["bytes"]
    )
    assert_rows_equal(
        audit.select("distinct_rows", "missing_ids", "distinct_ids", "largest_id_rows"),
        [counts],
    )


@pytest.mark.parametrize(
    "columns", [("member", "code", "kind"), ("kind", "member", "code")]
)
def test_audit_keys_compares_raw_rows_with_null_safe_equality(frame, columns):
    rows = [
        ("a", 1, None),
        ("*a ", 1, None),
        ("a", None, 1),
        ("b", 1, None),
        (None, None, None),
        ("*", None, None),
    ]
    feed = frame(rows * 2, "member string, code int, kind int").select(*columns)
    feeds = {"feed": feed, "ids": feed.select("member")}
    audit = profile.audit_keys(
        feeds, frame([("a",)], "member string"), clean_id("member")
    )
    assert_rows_equal(
        audit,
        [("feed", 12, 6, 4, 2, 6, 1, 1, 0, 0.5), ("ids", 12, 5, 4, 2, 6, 1, 1, 0, 0.5)],
    )


def test_histograms_match_numpy(frame):
    values = np.random.default_rng(3).exponential(size=200).tolist()
    df = frame(
        [(value, 2, None) for value in values], "x double, constant int, empty int"
    )
    expected = []
    for name, column in (("x", values), ("constant", [2] * 200)):
        counts, edges = np.histogram(column)
        expected += zip(
            [name] * 10,
            range(10),
            edges,
            edges[1:],
            counts,
            np.histogram(column, density=True)[0],
        )
    assert_rows_equal(profile.histogram(df, df.columns), expected)


def test_density_matches_gaussian_kde(frame):
    scores = [0.1, 0.1, 0.4, 0.9]
    rows = [*((2018, score) for score in [*scores, None]), (2019, 0.5), (2019, 0.5)]
    bandwidth = statistics.stdev(scores) * len(scores) ** -0.2
    expected = [
        (
            2018,
            point,
            point / 4,
            bandwidth,
            math.fsum(
                statistics.NormalDist(s, bandwidth).pdf(point / 4) for s in scores
            )
            / 4,
        )
        for point in range(5)
    ]
    assert_rows_equal(
        profile.density(
            frame(rows, "year int, score double"), "score", ["year"], points=5
        ),
        expected,
    )
