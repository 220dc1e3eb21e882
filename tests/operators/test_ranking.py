from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators import ranking
from tests.brute_force import assign_deciles
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def scores():
    """Return scores with many ties and skewed group sizes, including a null group key."""
    rng = np.random.default_rng(1)
    teams = rng.choice(["hot", "a", "b", None], 400, p=[0.7, 0.2, 0.01, 0.09])
    return pd.DataFrame(
        {"id": rng.permutation(400), "team": teams, "score": rng.integers(0, 9, 400)}
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_running_totals_span_partitions(spark, scores, by):
    sorted_scores = scores.sort_values(["score", "id"], ascending=[False, True])
    groups = sorted_scores.groupby(by or np.zeros(len(scores)), dropna=False).score
    df = spark.createDataFrame(scores)
    order_by = [F.desc("score"), "id"]
    ranked_df = ranking.row_number(df, order_by, by, size="size")
    assert_rows_equal(
        ranked_df.select("id", "rank", "size"),
        zip(sorted_scores.id, groups.cumcount() + 1, groups.transform("size")),
    )
    totals_df = ranking.running_totals(df, ["score"], order_by, by).select(
        "id", "running_score", "total_score"
    )
    assert_rows_equal(
        totals_df, zip(sorted_scores.id, groups.cumsum(), groups.transform("sum"))
    )


@pytest.mark.parametrize("k", [3, 2_000])
def test_top_k_per_group(spark, scores, k):
    expected = scores.sort_values(["score", "id"]).groupby("team", dropna=False).head(k)
    result_df = ranking.top_k_per_group(
        spark.createDataFrame(scores), ["team"], ["score", "id"], k
    )
    assert_rows_equal(
        result_df.select("id", "rank"),
        zip(expected.id, expected.groupby("team", dropna=False).cumcount() + 1),
    )


def test_deduplicate_by_key_keeps_one_row_on_ties(frame):
    df = frame([("a", 1), ("a", 1), ("a", 0), ("b", None)], "id string, day int")
    assert_rows_equal(
        ranking.deduplicate_by_key(df, "id", [F.desc("day")]), [("a", 1), ("b", None)]
    )


def test_ranking_averages_ties_and_preserves_nulls(frame):
    df = frame([(10,), (20,), (20,), (None,), (30,)], "x int")
    assert_rows_equal(
        ranking.rank_average(df, "x"),
        [(10, 1.0), (20, 2.5), (20, 2.5), (None, None), (30, 4.0)],
    )
    descending_df = ranking.rank_pct(df, "x", ascending=False)
    assert_rows_equal(
        descending_df, [(10, 1.0), (20, 0.625), (20, 0.625), (None, None), (30, 0.25)]
    )


def test_grouped_average_ranks_match_pandas(spark, scores):
    result_df = ranking.rank_average(spark.createDataFrame(scores), "score", ["team"])
    assert_rows_equal(
        result_df.select("id", "rank"),
        zip(scores.id, scores.groupby("team", dropna=False).score.rank()),
    )


def test_deciles_use_rank_quantiles(frame):
    df = frame(
        [*((i, float(i)) for i in range(13)), (13, None)], "id int, score double"
    )
    sizes = Counter(
        row.decile for row in ranking.assign_deciles(df, "score", "id").collect()
    )
    assert [sizes[decile] for decile in range(1, 11)] == [2, 1, 1, 1, 1, 2, 1, 1, 1, 2]


@pytest.mark.parametrize("rows", [[], [(1, 0.5)]])
def test_deciles_handle_empty_and_single_row_input(frame, rows):
    result_df = ranking.assign_deciles(
        frame(rows, "id int, score double"), "score", "id"
    )
    assert_rows_equal(result_df, [(*row, 1) for row in rows])


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.integers(-3, 3), min_size=2, max_size=60), st.integers(1, 5))
def test_deciles_do_not_depend_on_partitioning(frame, values, partitions):
    pandas_df = pd.DataFrame(list(enumerate(values)), columns=["id", "score"])
    df = frame(enumerate(values), "id int, score int").repartition(partitions)
    result_df = ranking.assign_deciles(df, "score", "id").select("id", "decile")
    assert_rows_equal(
        result_df, zip(pandas_df.id, assign_deciles(pandas_df, "score", "id"))
    )


def test_priority_index_combines_weighted_percentile_ranks(frame):
    df = frame(
        [(1, 3, 2, 0), (2, 1, 0, 4), (3, 3, 1, 1), (4, 0, 0, 1)],
        "id int, eligible int, gaps int, visits int",
    )
    ranked_df = ranking.priority_index(
        df, {"eligible": 0.2, "gaps": 0.4, "visits": -0.4}, "id"
    )
    expected = [(1, 0.975, 1), (2, 0.35, 4), (3, 0.725, 2), (4, 0.45, 3)]
    assert_rows_equal(ranked_df.select("id", "priority_index", "rank"), expected)
