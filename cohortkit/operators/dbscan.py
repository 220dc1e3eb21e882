"""Grid-based DBSCAN that avoids materializing neighbour pairs.

Cells are sized so that all points in a cell are neighbours (Gan and Tao, "DBSCAN revisited", 2015). Every
point in a dense cell is therefore a core point, and clusters are connected components of cells rather than
of points. Neighbour searches only run for points in sparse cells. Adjacent cells that their sample points
do not connect are subdivided until connectivity is resolved. Identical points are deduplicated and weighted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column
from cohortkit.operators.graph import connected_components
from cohortkit.operators.joins import (
    TILE_KEYS,
    lookup_join,
    shard_for_block_join,
    union_all,
)
from cohortkit.runtime import materialize

NOISE = -1
ROUNDING_TOLERANCE = 1e-9

_JOINED_AXES = 3
_PARTS = 36
_TILE_ROWS = 5_000


@dataclass(frozen=True)
class _Grid:
    """Expression builders for points ``x0, x1, ...`` and their bounding boxes ``low_x0, high_x0, ...``."""

    dimensions: int
    eps: float

    @property
    def axes(self) -> list[str]:
        return [f"x{axis}" for axis in range(self.dimensions)]

    @property
    def bounds(self) -> list[str]:
        return [f"{prefix}_{x}" for x in self.axes for prefix in ("low", "high")]

    @property
    def side(self) -> float:
        return self.eps / math.sqrt(self.dimensions)

    def cell(self) -> Column:
        return F.array(*(F.floor(F.col(x) / self.side) for x in self.axes))

    def part(self, parent: str) -> Column:
        """Return a point's subcell within the bounding box of its ``parent`` cell.

        Opposite extremes of the box always fall in different subcells.
        """
        bins = max(2, round(_PARTS ** (1 / self.dimensions)))
        offsets = (
            F.expr(f"try_divide({x} - low_{x}, high_{x} - low_{x})") for x in self.axes
        )
        return F.concat(
            parent,
            F.array(
                *(
                    F.least(F.floor(bins * offset), F.lit(bins - 1))
                    for offset in offsets
                )
            ),
        )

    def box(self) -> list[Column]:
        return [
            bound
            for x in self.axes
            for bound in (F.min(x).alias(f"low_{x}"), F.max(x).alias(f"high_{x}"))
        ]

    def shape(self) -> list[Column]:
        """Return aggregate expressions for the mean and scatter matrix of the points."""
        means = [F.avg(x).alias(f"mean_{x}") for x in self.axes]
        axis_pairs = product(self.axes, repeat=2)
        return [
            *means,
            *(
                (F.covar_pop(x, y) * F.count("*")).alias(f"scatter_{x}_{y}")
                for x, y in axis_pairs
            ),
        ]

    def central_point(self) -> Column:
        """Return an aggregate expression that selects the point nearest to its cell's centre."""
        positions = [F.col(x) / self.side for x in self.axes]
        sq_distance = sum(
            F.pow(position - F.floor(position) - 0.5, 2) for position in positions
        )
        return F.min_by(F.struct(*self.axes), F.struct(sq_distance, *self.axes))

    def within_reach(self, delta_template: str) -> Column:
        """Check whether a distance is at most eps, given a SQL template for its component along axis ``{x}``."""
        sq_distance_sql = " + ".join(
            f"pow({delta_template.format(x=x)}, 2D)" for x in self.axes
        )
        return F.expr(sq_distance_sql) <= (self.eps + ROUNDING_TOLERANCE) ** 2

    def boxes_in_reach(self) -> Column:
        return self.within_reach(
            "greatest(low_{x} - other_high_{x}, other_low_{x} - high_{x}, 0D)"
        )

    def shapes_in_reach(self) -> Column:
        """Check whether two point sets could be within eps when projected onto the line between their means.

        No point's projected offset from its mean exceeds the root sum of squares of all offsets in its set.
        Unlike a bounding box, this bound stays tight for points on a line that is not axis-aligned.
        """
        deltas = {x: f"(mean_{x} - other_mean_{x})" for x in self.axes}
        sq_distance_sql = " + ".join(f"{delta} * {delta}" for delta in deltas.values())

        def extent_sql(prefix: str) -> str:
            sum_sq = " + ".join(
                f"{deltas[x]} * {deltas[y]} * {prefix}_{x}_{y}"
                for x, y in product(deltas, repeat=2)
            )
            rounding_margin = f"1e-12 * ({sq_distance_sql}) * ({' + '.join(f'{prefix}_{x}_{x}' for x in deltas)})"
            return f"sqrt(abs({sum_sq}) + {rounding_margin})"

        scaled_separation = F.expr(
            f"{sq_distance_sql} - {extent_sql('scatter')} - {extent_sql('other_scatter')}"
        )
        return scaled_separation <= F.sqrt(F.expr(sq_distance_sql)) * (
            self.eps + 2 * ROUNDING_TOLERANCE
        )

    def samples_in_reach(self) -> Column:
        return self.within_reach("sample.{x} - other_sample.{x}")

    def adjacent(self, cells: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Self-join cells whose bounding boxes are within eps, including self-pairs.

        Right-side columns are prefixed with ``other_``.
        """
        radius = math.ceil((self.eps + ROUNDING_TOLERANCE) / self.side)
        other_cells = _with_other_prefix(cells, on)
        axis_keys = [
            f"line_{axis}" for axis in range(min(self.dimensions, _JOINED_AXES))
        ]
        for axis, axis_key in enumerate(axis_keys):
            position = F.col("cell")[axis]
            cells = cells.withColumn(
                axis_key, F.explode(F.sequence(position - radius, position + radius))
            )
            other_cells = other_cells.withColumn(axis_key, F.col("other_cell")[axis])
        return (
            cells.join(other_cells, [*on, *axis_keys])
            .where(self.boxes_in_reach())
            .drop(*axis_keys)
        )

    def neighbours(
        self,
        points: DataFrame,
        pairs: DataFrame,
        targets: DataFrame,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Join points to the targets within eps, searching only the cell pairs in ``pairs``.

        Target columns are prefixed with ``other_``. Aggregate the result instead of materializing it.
        """
        bounds = [f"other_{bound}" for bound in self.bounds]
        join_keys = [name for name in (*on, "cell") if name in pairs.columns]
        probes = (
            lookup_join(
                points,
                pairs.select(*join_keys, "other_cell", *bounds),
                join_keys,
                "inner",
            )
            .where(
                self.within_reach(
                    "greatest(other_low_{x} - {x}, {x} - other_high_{x}, 0D)"
                )
            )
            .drop(*bounds)
        )
        probes, others = shard_for_block_join(
            probes,
            _with_other_prefix(targets, on),
            [*on, "other_cell"],
            _TILE_ROWS,
            _TILE_ROWS,
        )
        candidates = probes.join(
            others.hint("shuffle_merge"), [*on, "other_cell", *TILE_KEYS]
        )
        return candidates.where(self.within_reach("{x} - other_{x}"))


def dbscan(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    eps: float,
    min_points: Sequence[int],
) -> DataFrame:
    """Run DBSCAN for each value of ``min_points``, excluding rows with missing features.

    Neighbours are at most ``eps`` apart, and a point counts as its own neighbour. Returns each numeric key's
    ``role`` (core, border or noise) and ``cluster_id``, the smallest key among the cluster's core points.
    Border points take the smallest cluster ID among their core neighbours, and noise points get -1.
    """
    if eps <= 0:
        raise ValueError("eps must be positive")
    grid = _Grid(len(features), eps)
    coordinates = (
        (as_column(name).cast("double") + 0.0).alias(x)
        for name, x in zip(features, grid.axes)
    )
    points = df.select(key, *coordinates).dropna(subset=grid.axes)
    deduplicated = points.groupBy(*grid.axes).agg(
        F.count("*").alias("weight"), F.min(key).alias("place")
    )
    binned = materialize(deduplicated.withColumn("cell", grid.cell()))
    cells = materialize(
        binned.groupBy("cell").agg(F.sum("weight").alias("crowd"), *grid.box())
    )
    sparse_pairs = materialize(
        grid.adjacent(cells).where(F.col("crowd") < max(min_points))
    )

    counts = (
        grid.neighbours(binned, sparse_pairs, binned)
        .groupBy("place")
        .agg(F.sum("other_weight").alias("near"))
    )
    candidates = materialize(binned.join(counts, "place", "left")).withColumn(
        "min_points", F.explode(F.array(*map(F.lit, sorted(set(min_points)))))
    )
    is_core = F.col("near").isNull() | (F.col("near") >= F.col("min_points"))
    core = candidates.where(is_core)
    non_core = candidates.where(~is_core)

    core = lookup_join(core, _cluster_cells(grid, core), ["min_points", "cell"])
    border = (
        grid.neighbours(non_core, sparse_pairs, core, ["min_points"])
        .groupBy("min_points", "place")
        .agg(
            F.min("other_cluster_id").alias("cluster_id"), F.lit("border").alias("role")
        )
    )
    non_core = non_core.join(border, ["min_points", "place"], "left").fillna(
        {"role": "noise", "cluster_id": NOISE}
    )
    roles = core.withColumn("role", F.lit("core")).unionByName(non_core)
    labelled = lookup_join(
        points,
        roles.select(*grid.axes, "min_points", "role", "cluster_id"),
        grid.axes,
        "inner",
    )
    return labelled.select("min_points", key, "role", "cluster_id")


def _cluster_cells(grid: _Grid, core_points: DataFrame) -> DataFrame:
    """Assign a ``cluster_id`` to each cell that contains core points."""
    cells = materialize(
        core_points.groupBy("min_points", "cell").agg(
            F.min("place").alias("cluster_id"),
            grid.central_point().alias("sample"),
            *grid.box(),
        )
    )
    cells = _merge_linked_clusters(
        cells, grid.adjacent(cells, ["min_points"]).where(grid.samples_in_reach())
    )
    unresolved_pairs = materialize(
        grid.adjacent(cells, ["min_points"]).where("cluster_id < other_cluster_id")
    )
    if links := list(_links_by_subdivision(grid, core_points, cells, unresolved_pairs)):
        cells = _merge_linked_clusters(cells, union_all(links))
    return cells.select("min_points", "cell", "cluster_id")


def _links_by_subdivision(
    grid: _Grid, points: DataFrame, cells: DataFrame, pairs: DataFrame
) -> Iterator[DataFrame]:
    """Subdivide the unresolved cell ``pairs`` and yield the linked cluster pairs found at each level.

    Subcell pairs provably more than eps apart are pruned. One pair of samples within eps resolves all cell pairs
    for those two clusters. The rest are subdivided again; a pair of single points is always resolved.
    """
    cell_keys = ["min_points", "cell"]
    link_keys = ["min_points", "cluster_id", "other_cluster_id"]
    while not pairs.isEmpty():
        active_cells = pairs.selectExpr(
            "min_points", "explode(array(cell, other_cell)) AS cell"
        )
        boxes = cells.join(active_cells, cell_keys, "left_semi").select(
            *cell_keys, *grid.bounds
        )
        members = lookup_join(
            points.select(*cell_keys, *grid.axes), boxes, cell_keys, "inner"
        ).withColumnRenamed("cell", "whole")
        points = materialize(
            members.select(
                "min_points", "whole", grid.part("whole").alias("cell"), *grid.axes
            )
        )
        agg_exprs = [grid.central_point().alias("sample"), *grid.box(), *grid.shape()]
        cells = materialize(points.groupBy("whole", *cell_keys).agg(*agg_exprs))
        subcell_pairs = materialize(
            pairs.selectExpr(*link_keys, "cell AS whole", "other_cell AS other_whole")
            .join(cells, ["min_points", "whole"])
            .join(
                _with_other_prefix(cells, ["min_points"]), ["min_points", "other_whole"]
            )
            .where(grid.boxes_in_reach() & grid.shapes_in_reach())
            .select(
                *link_keys,
                "cell",
                "other_cell",
                grid.samples_in_reach().alias("linked"),
            )
        )
        links = subcell_pairs.where("linked").select(*link_keys).distinct()
        pairs = materialize(subcell_pairs.join(links, link_keys, "left_anti"))
        yield links


def _with_other_prefix(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _merge_linked_clusters(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the clusters in each connected component of ``links``, keeping the smallest cluster ID."""

    def to_node(cluster_col: str) -> Column:
        return F.struct("min_points", F.col(cluster_col).alias("id"))

    components = connected_components(
        links.select(to_node("cluster_id"), to_node("other_cluster_id"))
    )
    id_mapping = components.selectExpr(
        "node.min_points", "node.id AS cluster_id", "component.id AS merged_id"
    )
    joined = cells.join(id_mapping, ["min_points", "cluster_id"], "left")
    return materialize(
        joined.withColumn("cluster_id", F.coalesce("merged_id", "cluster_id")).drop(
            "merged_id"
        )
    )
