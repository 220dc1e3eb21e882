import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortkit.operators.dbscan import dbscan
from cohortkit.operators.graph import connected_components
from cohortkit.runtime import materialize
from tests.brute_force import density_clusters
from tests.support import assert_rows_equal


@pytest.mark.parametrize(("dimensions", "eps"), [(1, 0.02), (2, 0.15), (4, 0.6)])
def test_clusters_match_brute_force(frame, dimensions, eps):
    rng = np.random.default_rng(dimensions)
    points = (
        rng.normal(size=(450, dimensions)) * rng.choice([0.2, 1.0], (450, 1))
    ).round(2)
    points[::3] = points[0]
    ids = rng.permutation(450)
    features = [f"axis_{i}" for i in range(dimensions)]
    rows = [(key, *point) for key, point in zip(ids.tolist(), points.tolist())] + [
        (999, *[None] * dimensions)
    ]
    df = frame(rows, ", ".join(["id bigint", *(f"{name} double" for name in features)]))
    expected = [
        row
        for min_points in (1, 6, 160)
        for row in density_clusters(ids, points, eps, min_points)
    ]
    assert_rows_equal(dbscan(df, "id", features, eps, [1, 6, 160]), expected)


def test_border_point_does_not_merge_clusters_and_eps_is_inclusive(frame):
    x_coords = [0.0, 0.0, 0.0, 0.05, 0.1, 0.15, 0.2, 0.2, 0.2, 0.9]
    roles = [("core", 0)] * 4 + [("border", 0)] + [("core", 5)] * 4 + [("noise", -1)]
    df = frame(
        [(key, x, 0.3) for key, x in enumerate(x_coords)],
        "id bigint, x double, y double",
    )
    assert_rows_equal(
        dbscan(df, "id", ["x", "y"], 0.05, [4]),
        [(4, key, *role) for key, role in enumerate(roles)],
    )


def make_parallel_lines(spark, num_points: int, bridge: bool):
    """Build two diagonal lines of points just over 0.05 apart. If ``bridge`` is set, shift one point to link them."""
    positions = np.tile(np.linspace(0, 0.03, num_points), 2)
    offsets = np.repeat([0, 0.050001], num_points)
    offsets[num_points + num_points // 3] -= 0.00001 * bridge
    data = {
        "id": range(2 * num_points),
        "x": 0.8 * positions - 0.6 * offsets,
        "y": 0.6 * positions + 0.8 * offsets,
    }
    return spark.createDataFrame(pd.DataFrame(data))


def test_single_bridge_point_merges_two_dense_lines(spark):
    actual = dbscan(
        make_parallel_lines(spark, 1_000, bridge=True), "id", ["x", "y"], 0.05, [2]
    )
    assert_rows_equal(actual.groupBy("cluster_id").count(), [(0, 2_000)])


def test_comparisons_between_separate_dense_lines_scale_at_most_linearly(
    spark, monkeypatch
):
    comparisons = Counter()

    def materialize_and_count(df):
        materialized_df = materialize(df)
        comparisons[num_points] += (
            materialized_df.count() if "linked" in df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr("cohortkit.operators.dbscan.materialize", materialize_and_count)
    for num_points in (1_000, 4_000):
        actual = dbscan(
            make_parallel_lines(spark, num_points, bridge=False),
            "id",
            ["x", "y"],
            0.05,
            [2],
        )
        assert_rows_equal(
            actual.groupBy("cluster_id").count(),
            [(0, num_points), (num_points, num_points)],
        )
    assert 0 < comparisons[4_000] <= 4 * comparisons[1_000] < 50_000


def test_empty_input_returns_no_rows(frame):
    assert dbscan(frame([], "id bigint, x double"), "id", ["x"], 1.0, [2]).isEmpty()


@pytest.mark.parametrize("task_edges", [10, 1_000])
def test_connected_components_of_long_chain_and_star_graphs(
    frame, monkeypatch, task_edges
):
    monkeypatch.setattr("cohortkit.operators.graph.TASK_EDGES", task_edges)
    chain = random.Random(1).sample(range(80), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 200),
        (100, 150),
    ]
    actual = connected_components(frame(edges, "a int, b int"))
    assert_rows_equal(
        actual,
        [(node, 0) for node in range(80)] + [(node, 100) for node in range(100, 151)],
    )
