import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortkit.operators.joins import (
    TILE_KEYS,
    LookupTable,
    attach_features,
    flag_membership,
    join_outer,
    union_periods,
    shard_for_block_join,
)
from tests.support import assert_rows_equal, physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(frame):
    """Return a DataFrame with half its rows on one hot key, and a lookup table with missing and duplicate keys."""
    df = frame(
        [(i, "hot" if i % 2 else [None, "a", "b"][i % 3]) for i in range(60)],
        "id int, key string",
    )
    lookup_df = frame(
        [("hot", 1), ("a", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    return df, lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_matches_standard_join(skewed, how, broadcast_bytes):
    df, lookup_df = skewed
    actual = LookupTable(
        lookup_df, "key", broadcast_bytes=broadcast_bytes, rows_per_salt=4
    ).join(df, how)
    assert_rows_equal(
        actual,
        collect_sorted_rows(df.join(lookup_df, "key", how).select(actual.columns)),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_supports_null_safe_join(skewed, broadcast_bytes):
    df, lookup_df = skewed
    actual = LookupTable(
        lookup_df,
        "key",
        nulls_match=True,
        broadcast_bytes=broadcast_bytes,
        rows_per_salt=4,
    ).join(df)
    assert [row.value for row in actual.where("key IS NULL").collect()] == [5] * 10


def test_lookup_is_broadcast_only_below_size_threshold(skewed):
    df, lookup_df = skewed
    assert LookupTable(lookup_df, "key", broadcast_bytes=1_000).is_small
    large_lookup = LookupTable(
        lookup_df.withColumn("text", F.lit("x" * 1_000)), "key", broadcast_bytes=1_000
    )
    assert not large_lookup.is_small
    assert re.search(
        r"SortMergeJoin\s+Left keys .*_salt", physical_plan(large_lookup.join(df))
    )


def test_hot_key_is_salted_across_all_partitions(skewed):
    df, lookup_df = skewed
    joined = LookupTable(lookup_df, "key", broadcast_bytes=0, rows_per_salt=2).join(df)
    row_counts = Counter(
        pid
        for key, pid in joined.select("key", F.spark_partition_id()).collect()
        if key == "hot"
    )
    assert len(row_counts) == 3 and max(row_counts.values()) < 20


def test_block_join_matches_each_pair_in_exactly_one_small_tile(frame):
    left = frame([(i, i % 3 or 1) for i in range(90)] + [(90, 7)], "a int, key int")
    right = frame([(i, i % 2 + 1) for i in range(40)], "b int, key int")
    tiled_left, tiled_right = shard_for_block_join(left, right, ["key"], 10, 10)
    matches = tiled_left.join(tiled_right, ["key", *TILE_KEYS]).collect()
    assert_rows_equal(
        [(row.a, row.b) for row in matches],
        collect_sorted_rows(left.join(right, "key").select("a", "b")),
    )
    assert max(Counter(row[:3] for row in matches).values()) < len(matches) / 4


def test_outer_join_preserves_unmatched_keys(frame):
    tables = frame([(1, "a"), (2, "b")], "id int, x string"), frame(
        [(2, 5), (3, None)], "id int, y int"
    )
    assert_rows_equal(
        join_outer(tables, "id"), [(1, "a", None), (2, "b", 5), (3, None, None)]
    )
    with pytest.raises(ValueError, match="share no column"):
        join_outer([tables[0], tables[0]], "id")


def test_attach_features_preserves_spine_rows_and_fills_missing_values(frame):
    spine = frame(
        [(1, "m"), (2, "m"), (3, None), (4, "new")], "person int, member string"
    )
    feature_tables = {
        "visits": frame([("m", 2), ("gone", 9)], "member string, visits int"),
        "gaps": frame([("m", 1)], "member string, gap int"),
    }
    expected = [(1, "m", 2, 1), (2, "m", 2, 1), (3, None, 0, -1), (4, "new", 0, -1)]
    assert_rows_equal(
        attach_features(spine, feature_tables, "member", fill={"gap": -1}), expected
    )


def test_attach_features_rejects_duplicate_join_keys(frame):
    visits_df = frame([("m", 1), ("m", 2)], "member string, visits int")
    with pytest.raises(
        PySparkException, match="visits has more than one row per member"
    ):
        attach_features(
            frame([("m",)], "member string"), {"visits": visits_df}, "member"
        ).collect()


def test_flag_membership_does_not_duplicate_rows(frame):
    members = frame([("a",), ("b",), (None,)], "id string")
    lookups = {
        "listed": frame([("a",), ("a",), (None,)], "id string"),
        "asked": frame([], "id string"),
    }
    assert_rows_equal(
        flag_membership(members, lookups, "id"),
        [("a", 1, 0), ("b", 0, 0), (None, 0, 0)],
    )


def test_union_periods_keeps_only_common_columns(frame):
    extracts = {
        2018: frame([(1, 2)], "plan int, hearing int"),
        2019: frame([(3, 4)], "dental int, plan int"),
    }
    actual = union_periods(extracts, "year")
    assert actual.columns == ["plan", "year"]
    assert_rows_equal(actual, [(1, 2018), (4, 2019)])
