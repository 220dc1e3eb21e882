"""K-means clustering, cluster profiles and hierarchical clustering. Null features are treated as 0."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import (
    as_column,
    zero_filled_columns_sql,
    point_sql,
    projection_sql,
    quoted,
    squared_distance_sql,
    zero_filled_sql,
)
from cohortkit.functions.rowwise import case_when, recode
from cohortkit.operators.moments import sum_blocks
from cohortkit.operators.sampling import SEED
from cohortkit.runtime import (
    collect_bounded,
    map_concurrently,
    local_frame,
    materialize,
)

MAX_CENTRES = 1_000
MAX_ITERATIONS = 3_000
RESTARTS = 3

# A fit has converged once no centre moves by more than this fraction of the square root of the total variance.
_TOLERANCE = 1e-3


class NotConverged(RuntimeError):
    """Raised when k-means does not converge within :data:`MAX_ITERATIONS`."""

    def __init__(self, k: int):
        super().__init__(
            f"k-means with {k} centres has not converged in {MAX_ITERATIONS:,} iterations"
        )


@dataclass(frozen=True)
class Centres:
    """Cluster centres in feature space, keyed by label."""

    features: tuple[str, ...]
    points: Mapping[Any, np.ndarray]

    def assign(
        self, df: DataFrame, name: str = "segment", distance: str | None = None
    ) -> DataFrame:
        """Add the label of the nearest centre and, optionally, the distance to it.

        Ties resolve to the smallest label. Returns an empty DataFrame if there are no centres.
        """
        labels = sorted(self.points)
        if not labels:
            placeholder = Centres(self.features, {0: np.zeros(len(self.features))})
            return placeholder.assign(df.limit(0), name, distance)
        # Each distance appears twice, so subexpression elimination evaluates it once in a method small enough to compile.
        sq_distances = [
            F.expr(squared_distance_sql(self.features, self.points[label]))
            for label in labels
        ]
        min_sq_distance = F.least(*sq_distances, F.lit(math.inf))
        position = F.array_position(F.array(*sq_distances), min_sq_distance).cast("int")
        new_columns = {name: F.element_at(F.array(*map(F.lit, labels)), position)}
        if distance:
            new_columns[distance] = F.sqrt(min_sq_distance)
        return df.withColumns(new_columns)

    def distance_to(self, label: str) -> Column:
        """Return each row's distance to the centre identified by its ``label`` column."""
        sq_distances = {
            name: F.expr(squared_distance_sql(self.features, point))
            for name, point in self.points.items()
        }
        return F.sqrt(recode(label, sq_distances))

    def numbered_by(self, df: DataFrame, agg_expr: Column) -> Centres:
        """Renumber the centres from 0 in ascending order of ``agg_expr`` over their assigned rows in ``df``."""
        metrics = dict(
            self.assign(df, "_label").groupBy("_label").agg(agg_expr).collect()
        )
        sorted_labels = sorted(
            self.points,
            key=lambda label: (metrics.get(label) is None, metrics.get(label), label),
        )
        return Centres(
            self.features,
            {i: self.points[label] for i, label in enumerate(sorted_labels)},
        )

    def distances(self) -> dict[tuple[Any, Any], float]:
        """Return the Euclidean distance for every ordered pair of centres."""
        return {
            (a, b): math.dist(self.points[a], self.points[b])
            for a, b in product(sorted(self.points), repeat=2)
        }

    def distance_table(self, spark: SparkSession) -> DataFrame:
        """Return :meth:`distances` as a DataFrame. Labels must be integers."""
        rows = [(*pair, distance) for pair, distance in self.distances().items()]
        return local_frame(spark, rows, "segment_a int, segment_b int, distance double")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame with one column per feature. Labels must be integers."""
        schema = ", ".join(
            ["segment int", *(f"{quoted(name)} double" for name in self.features)]
        )
        return local_frame(
            spark, [(label, *point) for label, point in self.points.items()], schema
        )


def centroids(df: DataFrame, group: str, features: Sequence[str]) -> Centres:
    """Compute the centroid of each non-null group."""
    means = F.expr(
        f"array({', '.join(f'avg({zero_filled_sql(name)})' for name in features)})"
    )
    group_means = df.dropna(subset=[group]).groupBy(as_column(group)).agg(means)
    rows = collect_bounded(group_means, MAX_CENTRES, f"groups of {group}")
    return Centres(tuple(features), {label: np.array(point) for label, point in rows})


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = SEED,
    restarts: int = RESTARTS,
) -> Centres:
    """Fit k-means to convergence ``restarts`` times and return the centres of the best fit.

    No cluster is empty, so data with few distinct rows may yield fewer than ``k`` centres.
    """
    return _WeightedPoints(df, features).centres(k, seed, restarts)


def elbow(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    seed: int = SEED,
    restarts: int = 2,
) -> DataFrame:
    """Compute the inertia and the mean distance to the nearest centre for each cluster count in ``ks``."""
    data = _WeightedPoints(df, features)
    fits = map_concurrently(
        df.sparkSession, lambda k: data.centres(k, seed, restarts), ks
    )
    points = [list(centres.points.values()) for centres in fits]

    def sum_errors(block: np.ndarray) -> np.ndarray:
        sq_distances = np.array(
            [
                np.min([((block - c) ** 2).sum(axis=1) for c in fit], axis=0)
                for fit in points
            ]
        )
        return np.column_stack(
            [sq_distances.sum(axis=1), np.sqrt(sq_distances).sum(axis=1)]
        )

    totals = sum_blocks(data.rows, features, sum_errors)
    rows = [
        (k, data.size, inertia, dist_sum / data.size)
        for k, (inertia, dist_sum) in zip(ks, totals)
        if data.size
    ]
    return local_frame(
        df.sparkSession,
        rows,
        "k int, records bigint, inertia double, mean_distance double",
    )


def hierarchical_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    sizes: Sequence[int] = (2, 4, 8),
    seed: int = SEED,
) -> DataFrame:
    """Build nested segments with bisecting k-means, splitting those with the largest sum of squared errors first.

    Each ``of_<size>`` column holds the key's segment at that segment count, numbered by ascending minimum key.
    The clustering is divisive because agglomerative clustering would need all pairwise distances.
    """
    rows = df.selectExpr(
        quoted(key), "0 AS _segment", *zero_filled_columns_sql(features)
    )
    count = 1
    for size in sorted(sizes):
        while count < size:
            rows = materialize(rows)
            splits = _split_highest_variance(rows, features, size - count, seed)
            if not splits:
                break
            branches = [(condition, count + i) for i, condition in enumerate(splits)]
            rows, count = rows.withColumn(
                "_segment", case_when(branches, F.col("_segment"))
            ), count + len(splits)
        rows = rows.withColumn(f"of_{size}", F.col("_segment"))
    levels = [f"of_{size}" for size in sizes]
    paths = sorted(
        rows.groupBy(*levels).agg(F.min(key)).collect(), key=lambda path: path[-1]
    )

    def renumber_segments(level: str) -> Column:
        segments = dict.fromkeys(path[level] for path in paths)
        return (
            recode(level, {segment: i for i, segment in enumerate(segments)})
            .cast("int")
            .alias(level)
        )

    return rows.select(key, *map(renumber_segments, levels))


def _split_highest_variance(
    rows: DataFrame, features: Sequence[str], limit: int, seed: int
) -> list[Column]:
    """Bisect up to ``limit`` segments and return one predicate per split, selecting the rows to reassign."""
    variance_sql = " + ".join(
        f"if(min({x}) < max({x}), var_pop({x}), 0)" for x in map(quoted, features)
    )
    segment_sse = (
        rows.groupBy("_segment").agg(F.expr(f"count(*) * ({variance_sql})")).collect()
    )
    candidates = [
        segment
        for segment, sse in sorted(segment_sse, key=lambda row: (-row[1], row[0]))
        if sse > 0
    ]

    def split_segment(segment: int) -> Column:
        in_segment = F.col("_segment") == segment
        left, right = kmeans(rows.where(in_segment), features, 2, seed).points.values()
        return in_segment & (
            F.expr(projection_sql(features, (left + right) / 2, right - left)) > 0
        )

    return map_concurrently(rows.sparkSession, split_segment, candidates[:limit])


class _WeightedPoints:
    """Deduplicated points weighted by row count, materialized once for reuse across k-means fits.

    Duplicate rows add no fitting cost. The points are sorted, so input row order doesn't affect a fit.
    """

    def __init__(self, df: DataFrame, features: Sequence[str]):
        self.features = tuple(features)
        self.rows = df.selectExpr(*zero_filled_columns_sql(features))
        counts = self.rows.groupBy(F.expr(point_sql(features)).alias("point")).count()
        sorted_counts = counts.sortWithinPartitions(F.xxhash64("point"))
        self.vectors = materialize(
            sorted_counts.select(array_to_vector("point").alias("features"), "count")
        )
        summary = Summarizer.metrics("mean", "variance").summary(
            F.col("features"), F.col("count")
        )
        self.size = 0
        self.mean = np.zeros(len(features))
        self.spread = 0.0
        # Group by a constant so that empty input returns no rows instead of raising an error.
        if (
            summary_rows := self.vectors.groupBy(F.lit("all"))
            .agg(F.sum("count"), summary)
            .collect()
        ):
            [(_, self.size, (mean, variance))] = summary_rows
            self.mean = mean.toArray()
            self.spread = math.sqrt(sum(variance.toArray()))

    def centres(self, k: int, seed: int, restarts: int) -> Centres:
        if k == 1 or not self.spread:
            return self._labelled([self.mean])
        fits = map_concurrently(
            self.rows.sparkSession,
            lambda restart: self._fit(k, seed + restart),
            range(restarts),
        )
        _, points = min(fits, key=lambda fit: (-len(fit[1]), fit[0]))
        return self._completed(self._labelled(points), k)

    def _fit(self, k: int, seed: int) -> tuple[float, list[np.ndarray]]:
        estimator = KMeans(
            k=k,
            seed=seed,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=_TOLERANCE * self.spread,
        )
        # The default solver fails if the initialisation finds fewer than k centres.
        model = estimator.setSolver("row").fit(self.vectors)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise NotConverged(k)
        non_empty = [
            centre
            for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
            if size
        ]
        return model.summary.trainingCost, non_empty

    def _completed(self, centres: Centres, k: int) -> Centres:
        """Initialise any missing centres at the farthest points and refit.

        MLlib can return fewer than ``k`` clusters when the data has few points or extreme outliers.
        """
        while len(centres.points) < k:
            farthest = (
                centres.assign(self.rows, "_label", "_gap")
                .orderBy(F.desc("_gap"))
                .first()
            )
            if farthest["_gap"] <= 1e-9 * self.spread:
                break
            centres = self._labelled(
                [
                    *centres.points.values(),
                    np.array([farthest[x] for x in self.features]),
                ]
            )
            for _ in range(MAX_ITERATIONS):
                previous, centres = centres, centroids(
                    centres.assign(self.rows, "_label"), "_label", self.features
                )
                shifts = (
                    math.dist(point, previous.points[label])
                    for label, point in centres.points.items()
                )
                if max(shifts) <= _TOLERANCE * self.spread:
                    break
            else:
                raise NotConverged(k)
        return centres

    def _labelled(self, points: Sequence[np.ndarray]) -> Centres:
        return Centres(self.features, dict(enumerate(sorted(points, key=tuple))))
