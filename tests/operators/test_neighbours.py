import numpy as np
import pytest

from cohortkit.operators import cells, joins, neighbours
from cohortkit.operators.neighbours import (
    approximate_neighbours,
    knn_classify,
    nearest_neighbours,
)
from tests.brute_force import distance_matrix
from tests.support import assert_rows_equal, physical_plan


@pytest.fixture
def table_of(frame):
    def create_points_df(points):
        feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
        rows = [
            (key, *(value or None for value in point))
            for key, point in enumerate(points.tolist())
        ]
        return frame(
            rows,
            ", ".join(["id bigint", *(f"{column} double" for column in feature_cols)]),
        )

    return create_points_df


def make_tied_points(seed, size, dimensions):
    """Generate points on a small integer grid, with a third of them identical and one extreme outlier."""
    points = (
        np.random.default_rng(seed).integers(-6, 7, (size, dimensions)).astype(float)
    )
    points[::3], points[1] = 1.0, 1e7 * seed
    return points


@pytest.mark.parametrize("kind", [cells.BoxCells, cells.PivotCells])
def test_multilevel_partitioning_bounds_cell_size(spark, monkeypatch, kind):
    monkeypatch.setattr(cells, "FAN_OUT", 8)
    df = spark.range(4_000).selectExpr(
        "id", "array(sin(id), cos(id * id)) AS point", "0L AS cell"
    )
    partitioned_df, levels = cells.partition_into_cells(
        df, "id", 4_000, kind, 40, seed=1
    )
    sizes = [size for _, size in partitioned_df.groupBy("cell").count().collect()]
    assert (
        len(levels) > 1
        and sum(sizes) == 4_000
        and max(sizes) <= cells.OVERSIZE_FACTOR * 40
    )


@pytest.mark.parametrize(
    ("k", "cell_rows", "fan_out"),
    [(1, 8, 1_024), (5, 30, 1_024), (20, 8, 1_024), (5, 10_000, 1_024), (5, 8, 4)],
)
def test_exact_search_matches_brute_force(table_of, monkeypatch, k, cell_rows, fan_out):
    monkeypatch.setattr(cells, "FAN_OUT", fan_out)
    queries = make_tied_points(1, 200, 3)
    candidates = make_tied_points(2, 500, 3)
    df = table_of(queries)
    results = nearest_neighbours(
        df, table_of(candidates), "id", df.columns[1:], k, cell_rows=cell_rows
    ).collect()
    distances = distance_matrix(queries, candidates)
    assert sorted(row.id for row in results) == list(range(200))
    for row in results:
        nearest = distances[row.id].argsort(kind="stable")[:k]
        assert [entry.neighbour_id for entry in row.neighbours] == nearest.tolist()
        assert [entry.distance for entry in row.neighbours] == pytest.approx(
            distances[row.id, nearest]
        )


def test_partial_results_are_merged_once_and_bounded_in_size(table_of, monkeypatch):
    merge_input_sizes = []

    def spy_best(
        search, partial_results_df, original_best=neighbours._NeighbourSearch.best
    ):
        merge_input_sizes.append(
            partial_results_df.selectExpr("sum(size(neighbours))").first()[0]
        )
        return original_best(search, partial_results_df)

    monkeypatch.setattr(neighbours._NeighbourSearch, "best", spy_best)
    queries, candidates = map(table_of, np.random.default_rng(5).random((2, 500, 3)))
    nearest_neighbours(queries, candidates, "id", queries.columns[1:], 10, cell_rows=60)
    assert len(merge_input_sizes) == 1 and merge_input_sizes[0] < 2 * 500 * 10


def test_tiled_search_returns_single_field_without_shuffling_neighbours(
    table_of, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    queries = make_tied_points(1, 60, 2)
    candidates = make_tied_points(2, 200, 2)
    df = table_of(queries)
    result_df = nearest_neighbours(
        df,
        table_of(candidates),
        "id",
        df.columns[1:],
        2,
        only="neighbour_id",
        cell_rows=12,
    )
    nearest = distance_matrix(queries, candidates).argsort(kind="stable")[:, :2]
    assert_rows_equal(result_df.select("id", "neighbours"), enumerate(nearest.tolist()))
    exchanges = [
        node
        for node in physical_plan(result_df).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert exchanges and not any("neighbours#" in node for node in exchanges)


def test_exact_search_handles_null_keys_duplicate_keys_and_empty_queries(frame):
    candidates = frame([(x, x) for x in [*range(12), 7]], "id int, x int")
    queries = frame(
        [(1, None), (2, 7), (2, 7), (None, 3), (3, 4), (3, 10)], "id int, x int"
    )

    def find_neighbour_ids(query_df):
        result_df = nearest_neighbours(
            query_df, candidates, "id", ["x"], 2, cell_rows=4
        )
        return result_df.select("id", "neighbours.neighbour_id")

    assert_rows_equal(
        find_neighbour_ids(queries),
        [(1, [0, 1]), (2, [7, 7]), (2, [7, 7]), (None, []), (3, [4, 10]), (3, [4, 10])],
    )
    assert_rows_equal(find_neighbour_ids(queries.limit(0)), [])


@pytest.mark.parametrize("search", [nearest_neighbours, approximate_neighbours])
@pytest.mark.parametrize("size", [0, 2])
def test_search_returns_all_candidates_when_fewer_than_k(table_of, search, size):
    result_df = search(
        table_of(np.ones((3, 1))), table_of(np.ones((size, 1))), "id", ["x0"], 5
    )
    assert [len(row.neighbours) for row in result_df.collect()] == [size] * 3


@pytest.mark.parametrize("fan_out", [1_024, 12])
def test_approximate_search_meets_recall_target_and_returns_k_neighbours(
    table_of, monkeypatch, fan_out
):
    monkeypatch.setattr(cells, "FAN_OUT", fan_out)
    rng = np.random.default_rng(3)
    queries = rng.standard_t(4, (3_000, 10))
    candidates = rng.standard_t(4, (3_000, 10))
    queries[0], candidates[::3] = 1e4, candidates[0]
    df = table_of(queries)
    results = approximate_neighbours(
        df, table_of(candidates), "id", df.columns[1:], 5, cell_rows=40
    ).collect()
    distances = distance_matrix(queries, candidates)
    hits = 0
    for row in results:
        ids = [entry.neighbour_id for entry in row.neighbours]
        assert len(set(ids)) == 5
        assert [entry.distance for entry in row.neighbours] == pytest.approx(
            sorted(distances[row.id, ids])
        )
        hits += (distances[row.id, ids] <= np.sort(distances[row.id])[4]).sum()
    assert len(results) == 3_000 and hits / 15_000 > 0.92


def test_approximate_search_is_exact_for_frequent_query_point(table_of):
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(1_500, 10))
    candidates = rng.normal(size=(2_000, 10))
    queries[::3] = 0
    df = table_of(queries)
    result_df = approximate_neighbours(
        df, table_of(candidates), "id", df.columns[1:], 5, recall=0.1, cell_rows=40
    )
    nearest = distance_matrix(queries[:1], candidates)[0].argsort()[:5]
    assert_rows_equal(
        result_df.where("id % 3 = 0").select("neighbours.neighbour_id").distinct(),
        [(nearest.tolist(),)],
    )


def test_knn_classify_breaks_ties_by_smallest_label(frame):
    train_df = frame(
        [(1, 0, 2), (2, 1, 1), (3, 9, 2), (4, 9, 2), (5, 0, None)],
        "id int, x int, label int",
    )
    queries = frame([(10, 0), (11, 8)], "id int, x int")
    assert_rows_equal(
        knn_classify(queries, train_df, "id", ["x"], "label", 2).select(
            "id", "predicted"
        ),
        [(10, 1), (11, 2)],
    )
