"""Nearest-neighbour joins and k-NN classification by Euclidean distance. Nulls are treated as 0.

Query points are deduplicated, and duplicate candidate points are limited to the k with the smallest keys.
Candidates are partitioned into cells of the feature space, and each query probes only the cells that can
contain its neighbours. Each task searches one bounded tile of a cell and returns k candidates per query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.functions.columns import as_column, point_sql
from cohortkit.operators.cells import (
    BoxCells,
    Level,
    PivotCells,
    Router,
    partition_into_cells,
    matrix,
    to_home,
)
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.joins import (
    TILE_KEYS,
    lookup_join,
    shard_for_block_join,
    union_all,
)
from cohortkit.operators.ranking import limit_duplicates
from cohortkit.operators.sampling import SEED, seeded_uniform
from cohortkit.runtime import map_concurrently, materialize

CELL_ROWS = 2_048

_RECALL_QUERIES = 400
_TILE_QUERIES = 8_192
_TILE_CANDIDATES = 32_768
_DISTANCES_PER_BLOCK = 2**18
_CANDIDATE_SHARD = TILE_KEYS[1]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    *,
    carry: Sequence[str] = (),
    only: str | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Add a ``neighbours`` column with each query row's exact ``k`` nearest candidates, breaking ties by smallest key.

    The column is an array of structs (``distance``, ``neighbour_id`` and the ``carry`` columns), nearest first.
    If ``only`` is set, the array holds just that field, which greatly reduces the data joined back to the queries.

    Each query first searches its own bounding box. The k-th distance found there is the search radius, which
    determines the other boxes to probe and filters the candidates they return.
    """
    search = _NeighbourSearch(queries, candidates, key, features, k, carry)
    cells, levels = partition_into_cells(
        search.candidates, "neighbour_id", search.size, BoxCells, cell_rows, SEED
    )
    home_probes = _descend(search.points, levels, to_home)
    if not levels:
        return search.attach(search.best(search.compare(home_probes, cells)), only)
    home_matches = materialize(
        search.compare(home_probes, cells, keep=["point", "cell", _CANDIDATE_SHARD])
    )
    low, high = search.low, search.high

    def route_within_radius(
        boxes: BoxCells, points: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        return boxes.in_reach(
            points,
            np.abs(points - np.clip(points, low, high)),
            batch["radius"].to_numpy(),
        )

    radius = F.coalesce(F.get("neighbours", k - 1)["distance"], F.lit(math.inf)).alias(
        "radius"
    )
    # Any single tile of a box gives an upper bound on the k-th distance, so per-tile results need not be merged yet.
    query_radii = home_matches.where(F.col(_CANDIDATE_SHARD) == 0).select(
        "query_id", "point", radius, F.col("cell").alias("home")
    )
    other_probes = (
        _descend(_assign_root_cell(query_radii), levels, route_within_radius)
        .where("cell <> home")
        .drop("home")
    )
    other_matches = search.compare(other_probes, cells).where(F.size("neighbours") > 0)
    return search.attach(
        search.best(
            home_matches.select("query_id", "neighbours").unionByName(other_matches)
        ),
        only,
    )


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    *,
    recall: float = 0.97,
    seed: int = SEED,
    cell_rows: int = CELL_ROWS // 4,
) -> DataFrame:
    """Approximate :func:`nearest_neighbours` for high-dimensional data, targeting the given ``recall``.

    At each level, a query probes a fixed number of its nearest cells. That number is calibrated by running an exact
    search for a few hundred sampled queries and ranking the cells of their true neighbours. Heavily duplicated points
    are always sampled, so no single miss can dominate the recall. Distances are always exact, and the rare query
    whose cells contain fewer than ``k`` candidates falls back to a brute-force search.
    """
    search = _NeighbourSearch(queries, candidates, key, features, k, ())
    cells, levels = partition_into_cells(
        search.candidates, "neighbour_id", search.size, PivotCells, cell_rows, seed
    )
    if not levels or search.points.isEmpty():
        return search.attach(search.among_all(search.points))
    sample = search.trial_queries(seed)
    exact_matches = materialize(search.among_all(sample))
    # Safe to broadcast: k rows per sampled query, and the sample size is fixed.
    ground_truth = exact_matches.join(sample, "query_id").selectExpr(
        "point AS query", "query_id", "inline(neighbours)"
    )
    true_pairs = materialize(
        search.candidates.join(F.broadcast(ground_truth), "neighbour_id")
    )
    probes = remaining_queries = search.points.join(
        F.broadcast(sample.select("query_id")), "query_id", "left_anti"
    )
    for level in levels:
        probes = level.route(
            probes,
            _make_nearest_router(
                _num_probes_for_recall(true_pairs, level, recall ** (1 / len(levels)))
            ),
        )
        true_pairs = level.route(true_pairs, to_home)
    approx_matches = materialize(
        search.best(search.compare(probes, cells)).where(
            F.size("neighbours") >= min(k, search.size)
        )
    )
    fallback_queries = materialize(
        remaining_queries.join(approx_matches, "query_id", "left_anti")
    )
    return search.attach(
        union_all(
            [
                exact_matches,
                approx_matches,
                *(
                    []
                    if fallback_queries.isEmpty()
                    else [search.among_all(fallback_queries)]
                ),
            ]
        )
    )


def knn_classify(
    queries: DataFrame,
    train: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    k: int,
) -> DataFrame:
    """Add each query row's ``neighbours`` among the labelled rows, and the class ``predicted`` by majority vote."""
    check_no_leakage(features, [key, label])
    with_neighbours = nearest_neighbours(
        queries, train.dropna(subset=[label]), key, features, k, carry=[label]
    )
    return with_neighbours.withColumn(
        "predicted", majority_vote(F.col("neighbours")[label])
    )


def majority_vote(labels: Column) -> Column:
    """Return an array's most frequent element, breaking ties by smallest value, or null if the array is empty."""
    vote_counts = F.transform(
        F.array_distinct(labels),
        lambda label: F.struct(
            F.array_size(F.array_remove(labels, label)).alias("against"),
            label.alias("label"),
        ),
    )
    return F.array_min(vote_counts)["label"]


class _NeighbourSearch:
    """Deduplicated query points, pruned candidates and the steps shared by the exact and approximate searches."""

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        key: str,
        features: Sequence[str],
        k: int,
        carry: Sequence[str],
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        point = F.expr(point_sql(features))
        self.k = k
        self.queries = queries.withColumn("_point", point)
        candidate_points = candidates.select(
            point.alias("point"), as_column(key).alias("neighbour_id"), *carry
        )
        distinct_queries = queries.groupBy(point.alias("point")).agg(
            F.min(key).alias("query_id"), F.count("*").alias("copies")
        )
        join_inputs = map(
            _assign_root_cell,
            [
                distinct_queries,
                limit_duplicates(candidate_points, ["point"], "neighbour_id", k),
            ],
        )
        self._counted_points, self.candidates = map_concurrently(
            queries.sparkSession, materialize, join_inputs
        )
        self.points = self._counted_points.drop("copies")
        axes = range(len(features))
        bounds = (
            f"array({', '.join(f'{agg_fn}(point[{axis}])' for axis in axes)})"
            for agg_fn in ("min", "max")
        )
        self.size, low, high = self.candidates.selectExpr("count(*)", *bounds).first()
        self.low = np.array(low)
        self.high = np.array(high)
        neighbour = F.struct(F.lit(0.0).alias("distance"), "neighbour_id", *carry)
        self._found_schema = (
            self.points.select("query_id")
            .schema.toNullable()
            .add(
                "neighbours",
                candidate_points.select(F.array(neighbour))
                .schema.toNullable()[0]
                .dataType,
            )
        )

    def trial_queries(self, seed: int) -> DataFrame:
        """Sample a fixed number of query points, weighted by the number of rows that share each point."""
        sort_key = seeded_uniform("query_id", seed, "recall") / F.col("copies")
        return materialize(
            self._counted_points.orderBy(sort_key, "query_id")
            .limit(_RECALL_QUERIES)
            .drop("copies")
        )

    def among_all(self, points: DataFrame) -> DataFrame:
        """Run a tiled brute-force search over all candidates for a small set of query points."""
        return self.best(self.compare(points, self.candidates))

    def compare(
        self, visits: DataFrame, cells: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return each query's nearest candidates per tile of the cells it probes, along with its ``keep`` columns.

        If ``visits`` has a ``radius`` column, candidates beyond that distance are excluded.
        """
        visits, cells = shard_for_block_join(
            visits, cells, ["cell"], _TILE_QUERIES, _TILE_CANDIDATES
        )
        output_schema = StructType(
            [*self._found_schema, *(visits.schema[name] for name in keep)]
        ).toNullable()
        k = self.k
        arrow_schema = to_arrow_schema(output_schema)

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            neighbours = _nearest_in_tile(
                queries, candidates, k, arrow_schema.field("neighbours").type.value_type
            )
            return (
                queries.append_column("neighbours", neighbours)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        tiles = visits.groupBy("cell", *TILE_KEYS).cogroup(
            cells.groupBy("cell", *TILE_KEYS)
        )
        return tiles.applyInArrow(search_tile, output_schema)

    def best(self, matches: DataFrame) -> DataFrame:
        """Merge each query's per-tile matches (at most k per tile) into its overall top k."""
        merged = F.sort_array(F.flatten(F.collect_list("neighbours")))
        return matches.groupBy("query_id").agg(
            F.slice(merged, 1, self.k).alias("neighbours")
        )

    def attach(self, top_k: DataFrame, only: str | None = None) -> DataFrame:
        by_point = self.points.join(top_k, "query_id").select(
            F.col("point").alias("_point"), "neighbours"
        )
        joined = lookup_join(self.queries, by_point, "_point").drop("_point")
        # Spark only prunes the other nested fields from the join's shuffle if this one is selected inside the coalesce.
        neighbours = F.col("neighbours")[only] if only else F.col("neighbours")
        return joined.withColumn("neighbours", F.coalesce(neighbours, F.array()))


def _num_probes_for_recall(true_pairs: DataFrame, level: Level, recall: float) -> int:
    """Return how many of the nearest child cells a query must probe to reach the target recall at this level."""

    def route_until_found(
        pivots: PivotCells, points: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_order = pivots.nearest(matrix(batch["query"]), len(pivots.numbers))
        true_cell_rank = (probe_order == pivots.home(points)[:, None]).argmax(axis=1)
        rows, ranks = np.nonzero(
            np.arange(probe_order.shape[1]) <= true_cell_rank[:, None]
        )
        return rows, probe_order[rows, ranks]

    probe_counts = (
        level.route(true_pairs, route_until_found)
        .groupBy("query_id", "neighbour_id")
        .count()
    )
    return math.ceil(probe_counts.agg(F.percentile("count", recall)).first()[0])


def _make_nearest_router(count: int) -> Router:
    def route(
        pivots: PivotCells, points: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        nearest = pivots.nearest(points, count)
        return np.arange(len(points)).repeat(nearest.shape[1]), nearest.ravel()

    return route


def _descend(rows: DataFrame, levels: Sequence[Level], router: Router) -> DataFrame:
    for level in levels:
        rows = level.route(rows, router)
    return rows


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", F.lit(0).cast("bigint"))


def _nearest_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, neighbour_type: pa.StructType
) -> pa.ListArray:
    """Prefilter candidates with one matrix product per query block, then select the top k by exact distance."""
    if not len(queries) or not len(candidates):
        return pa.array([[]] * len(queries), pa.list_(neighbour_type))
    candidates = candidates.sort_by("neighbour_id")
    query_points = matrix(queries["point"])
    candidate_points = matrix(candidates["point"])
    centroid = candidate_points.mean(axis=0)
    scaled_candidates = -2 * (candidate_points - centroid).T
    squared_norms = ((candidate_points - centroid) ** 2).sum(axis=1)
    num_neighbours = min(k, len(candidate_points))
    block_rows = max(_DISTANCES_PER_BLOCK // len(candidate_points), 1)
    indices, distances = [], []
    for start in range(0, len(query_points), block_rows):
        block = query_points[start : start + block_rows]
        scores = (block - centroid) @ scaled_candidates + squared_norms
        tolerance = 1e-12 * (
            ((block - centroid) ** 2).sum(axis=1) + squared_norms.max()
        )
        threshold = (
            np.partition(scores, num_neighbours - 1, axis=1)[:, num_neighbours - 1]
            + tolerance
        )
        rows, columns = np.nonzero(scores <= threshold[:, None])
        exact_distances = np.sqrt(
            ((block[rows] - candidate_points[columns]) ** 2).sum(axis=1)
        )
        row_starts = np.searchsorted(rows, np.arange(len(block)))
        top_k = np.lexsort((columns, exact_distances, rows))[
            (row_starts[:, None] + np.arange(num_neighbours)).ravel()
        ]
        indices.append(columns[top_k])
        distances.append(exact_distances[top_k])
    distances = np.concatenate(distances)
    radius = (
        queries["radius"].to_numpy().repeat(num_neighbours)
        if "radius" in queries.column_names
        else np.inf
    )
    within_radius = ~(distances > radius)
    matches = candidates.select(neighbour_type.names[1:]).take(
        np.concatenate(indices)[within_radius]
    )
    fields = [
        pa.array(distances[within_radius]),
        *(column.combine_chunks() for column in matches.columns),
    ]
    offsets = np.append(0, within_radius.cumsum())[::num_neighbours].astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, neighbour_type.names)
    )
