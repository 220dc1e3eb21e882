"""Partition a feature space into bounded-size cells that serve as shuffle keys for neighbour search.

Oversized cells are split recursively, each by a small layout fitted on a sample of its rows, until none is too
large. This keeps cell size independent of data volume, and assigning a point to a cell evaluates only one layout
per level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import TILE_KEYS, LookupTable, shard_for_block_join
from cohortkit.operators.sampling import seeded_uniform
from cohortkit.runtime import materialize

FAN_OUT = 1_024
OVERSIZE_FACTOR = 4

_SAMPLE_PER_CELL = 32
_MIN_SAMPLE_SIZE = 2_048
_PIVOT_REFINEMENTS = 4
_DISTANCES_PER_BLOCK = 2**20
_ROUTING_BATCH_SIZE = 1_024
_TILE_ROWS = 65_536
_CELL_HASH_MULTIPLIER = np.array([0x2545F4914F6CDD1D])


@dataclass(frozen=True)
class BoxCells:
    """A k-d tree built by recursively splitting the sample at the median of its highest-variance axis.

    Row ``i`` of ``numbers`` holds the split axis and threshold of the node with children ``2i`` and ``2i + 1``.
    The root is node 1.
    """

    numbers: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int) -> BoxCells:
        """Fit ``num_cells`` cells, rounded up to a power of two, with roughly equal numbers of sample points."""
        splits = np.tile([0, np.inf], (2 ** (num_cells - 1).bit_length(), 1))
        node_samples = {1: sample}
        for node_id in range(1, len(splits)):
            points = node_samples.pop(node_id)
            axis = 0
            threshold = np.inf
            if len(points):
                axis = points.var(axis=0).argmax()
                values = points[:, axis]
                below_max = values[values < values.max()]
                threshold = (
                    min(np.median(values), below_max.max())
                    if len(below_max)
                    else np.inf
                )
            splits[node_id], is_right = (axis, threshold), points[:, axis] > threshold
            node_samples[2 * node_id], node_samples[2 * node_id + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(splits)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        row_indices = np.arange(len(points))
        node_ids = np.ones(len(points), dtype=int)
        for _ in range(len(self.numbers).bit_length() - 1):
            axes, thresholds = self.numbers[node_ids].T
            node_ids = 2 * node_ids + (
                points[row_indices, axes.astype(int)] > thresholds
            )
        return node_ids - len(self.numbers)

    def in_reach(
        self, points: np.ndarray, gaps: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and cell indices for every cell within each point's ``radius``.

        ``gaps`` holds each point's per-axis distance to the bounding box of the data.
        """
        row_indices = np.arange(len(points))
        node_ids = np.ones(len(points), dtype=int)
        for _ in range(len(self.numbers).bit_length() - 1):
            candidates = np.arange(len(row_indices))
            axes = self.numbers[node_ids, 0].astype(int)
            offsets = points[row_indices, axes] - self.numbers[node_ids, 1]
            far_gaps = gaps.copy()
            far_gaps[candidates, axes] = np.maximum(
                gaps[candidates, axes], np.abs(offsets)
            )
            crosses_split = (far_gaps**2).sum(axis=1) <= radius[row_indices] ** 2 * (
                1 + 1e-12
            )
            near_children = 2 * node_ids + (offsets > 0)
            row_indices = np.concatenate([row_indices, row_indices[crosses_split]])
            node_ids = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        return row_indices, node_ids - len(self.numbers)


@dataclass(frozen=True)
class PivotCells:
    """Voronoi cells: each point maps to its nearest pivot (a row of ``numbers``). They stay compact in high dimensions."""

    numbers: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int) -> PivotCells:
        """Fit pivots with a few k-means iterations, initialised from the first rows of a shuffled sample."""
        fitted = cls(sample[:num_cells])
        for _ in range(_PIVOT_REFINEMENTS):
            _, assignments, sizes = np.unique(
                fitted.home(sample), return_inverse=True, return_counts=True
            )
            fitted = cls(
                np.column_stack(
                    [np.bincount(assignments, values) for values in sample.T]
                )
                / sizes[:, None]
            )
        return fitted

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        return self.nearest(points, 1)[:, 0]

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` nearest cells for each point, ordered by increasing distance."""
        pivots = self.numbers
        count = min(count, len(self.numbers))
        squared_norms = (pivots**2).sum(axis=1)
        results = []
        for block in np.array_split(
            points, len(points) * len(pivots) // _DISTANCES_PER_BLOCK + 1
        ):
            scores = squared_norms - 2 * block @ pivots.T
            top_k = np.argpartition(scores, count - 1, axis=1)[:, :count]
            results.append(
                np.take_along_axis(
                    top_k, np.take_along_axis(scores, top_k, 1).argsort(axis=1), 1
                )
            )
        return np.concatenate(results)


Layout = BoxCells | PivotCells

# Maps (layout, points, batch) to row indices and the child cell each row is routed to.
Router = Callable[[Layout, np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def to_home(
    layout: Layout, points: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Route each row to the single child cell that contains its point."""
    return np.arange(len(points)), layout.home(points)


@dataclass(frozen=True)
class Level:
    """One level of the cell hierarchy. The root layout ships in the task closure; deeper layouts are stored in DataFrames."""

    kind: type[Layout]
    layouts: Layout | DataFrame

    def route(self, rows: DataFrame, router: Router) -> DataFrame:
        """Replicate each row to the children of its ``cell`` chosen by ``router``. Rows in unsplit cells are unchanged."""
        kind = self.kind
        layouts = self.layouts
        schema = rows.schema.toNullable()
        if not isinstance(layouts, DataFrame):
            return materialize(
                rows.mapInArrow(
                    lambda batches: _route_batches(batches, layouts, router), schema
                )
            )

        def route_tile(tile: pa.Table, layout: pa.Table) -> pa.Table:
            tile = tile.drop_columns(list(TILE_KEYS))
            if not len(tile):
                return tile
            fitted = kind(matrix(pc.list_flatten(layout["numbers"])))
            return pa.Table.from_batches(
                _route_batches(tile.to_batches(), fitted, router), tile.schema
            )

        row_groups, layout_groups = (
            side.groupBy("cell", *TILE_KEYS)
            for side in shard_for_block_join(rows, layouts, ["cell"], _TILE_ROWS, 1)
        )
        unsplit_df = rows.join(layouts, "cell", "left_anti")
        return materialize(
            row_groups.cogroup(layout_groups)
            .applyInArrow(route_tile, schema)
            .unionByName(unsplit_df)
        )


def partition_into_cells(
    rows: DataFrame, key: str, size: int, kind: type[Layout], cell_rows: int, seed: int
) -> tuple[DataFrame, list[Level]]:
    """Partition ``size`` materialized rows, all initially in ``cell`` 0, by ``point`` into cells of about ``cell_rows``.

    Returns the rows with their assigned cells, and the levels needed to route other points. Splitting stops when no
    cell exceeds :data:`OVERSIZE_FACTOR` times the target size, or when duplicate points prevent further splits.
    """
    if size <= cell_rows:
        return rows, []
    random_draw = seeded_uniform(key, seed, "cells").alias("draw")
    num_children = F.least(F.ceil(F.col("count") / cell_rows), F.lit(FAN_OUT)).alias(
        "parts"
    )

    def sample_points(df_with_counts: DataFrame) -> DataFrame:
        fraction = (num_children * _SAMPLE_PER_CELL + _MIN_SAMPLE_SIZE) / F.col("count")
        return df_with_counts.where(random_draw < fraction).select(
            "cell", "point", random_draw, num_children
        )

    def fit_layout(points: pa.Table) -> Layout:
        return kind.fit(
            matrix(points.sort_by("draw")["point"]), points["parts"][0].as_py()
        )

    def fit_layout_as_row(points: pa.Table) -> pa.Table:
        return pa.table(
            {
                "cell": points["cell"][:1],
                "numbers": [fit_layout(points).numbers.tolist()],
            }
        )

    levels = [
        Level(
            kind,
            fit_layout(sample_points(rows.withColumn("count", F.lit(size))).toArrow()),
        )
    ]
    previous_skew = math.inf
    while True:
        rows = levels[-1].route(rows, to_home)
        oversized = (
            rows.groupBy("cell")
            .count()
            .where(F.col("count") > OVERSIZE_FACTOR * cell_rows)
        )
        skew = (
            size > OVERSIZE_FACTOR * cell_rows
            and oversized.agg(F.sum(F.pow("count", 2))).first()[0]
        )
        if not skew or skew >= previous_skew:
            return rows, levels
        samples = sample_points(
            LookupTable(oversized, "cell").join(rows, "inner")
        ).groupBy("cell")
        previous_skew = skew
        layouts = samples.applyInArrow(
            fit_layout_as_row, "cell bigint, numbers array<array<double>>"
        )
        levels.append(Level(kind, materialize(layouts)))


def matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _route_batches(
    batches: Iterator[pa.RecordBatch], layout: Layout, router: Router
) -> Iterator[pa.RecordBatch]:
    """Route rows to child cells. Cell ids are 64-bit hashes of the path, so the id space does not limit nesting depth."""
    for batch in batches:
        cell_col_idx = batch.schema.get_field_index("cell")
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
            chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
            row_indices, child_indices = router(layout, matrix(chunk["point"]), chunk)
            cell_ids = (
                chunk["cell"].to_numpy()[row_indices] * _CELL_HASH_MULTIPLIER
                + child_indices
                + 1
            )
            yield chunk.take(row_indices).set_column(
                cell_col_idx, batch.schema.field(cell_col_idx), pa.array(cell_ids)
            )
