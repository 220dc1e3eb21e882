"""Random forests with too many nodes for MLlib, which plans and stores every node on the driver.

1. Features are binned as in MLlib, and every tree samples from all rows.
2. The large nodes in the top levels are split level by level, using histograms aggregated across tasks.
3. The remaining nodes are assigned to subtree groups of bounded size. Their rows are shuffled by group, and one task
   fully grows each group's subtrees. The groups are stored in a DataFrame.
4. For scoring, rows traverse the top levels and are shuffled to their subtree groups, then votes are summed per row.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import zero_filled_columns_sql, quoted, zero_filled_sql
from cohortkit.operators.blocks import (
    Block,
    repartition_blocks,
    map_blocks,
    serialize_arrays,
    to_blocks,
    unpack,
)
from cohortkit.operators.splits import (
    BINS,
    TreeRouter,
    SplitRule,
    traverse_to_leaves,
    get_nodes_with_ancestors,
)
from cohortkit.runtime import local_frame, materialize

GROVE_ROWS = 200_000
BROADCAST_NODES = 250_000

_THRESHOLD_SAMPLE_ROWS = 10_000
_SUBTREE_GROUPS_PER_TASK = 4
_HISTOGRAMS_PER_TASK = 4
# Shuffling a node's rows is only worthwhile if it can split into at least this many parts.
_SHUFFLE_THRESHOLD_PARTS = 64
_DRAW_STEPS = 2**16
_MAX_DRAWS = 16


@dataclass(frozen=True)
class Resampling:
    """Per-tree row sampling. Each block's sample is seeded by its key, so sample counts need not be stored."""

    share: float
    with_replacement: bool
    seed: int

    @cached_property
    def _quantiles(self) -> np.ndarray:
        poisson = [
            math.exp(-self.share) * self.share**count / math.factorial(count)
            for count in range(_MAX_DRAWS)
        ]
        pmf = poisson if self.with_replacement else [1 - self.share, self.share]
        return np.searchsorted(
            np.cumsum(pmf), (np.arange(_DRAW_STEPS) + 0.5) / _DRAW_STEPS
        ).astype(float)

    def generator(self, *stream_key: int) -> np.random.Generator:
        """Return an independent, reproducible random generator for ``stream_key``."""
        return np.random.default_rng([self.seed % 2**64, len(stream_key), *stream_key])

    def lots(self, tree: int, key: int, rows: int) -> np.ndarray:
        """Generate a random variate for each row in a block, ensuring that at least one row is sampled."""
        rng = self.generator(tree, key)
        variates = rng.bit_generator.random_raw(rows // 4 + 1).view(np.uint16)[:rows]
        if not self.is_drawn(variates).any():
            variates[rng.integers(rows)] = min(self._blanks, _DRAW_STEPS - 1)
        return variates

    def is_drawn(self, variates: np.ndarray) -> np.ndarray:
        """Return a mask of the rows sampled at least once."""
        return variates >= self._blanks

    def draws(self, variates: np.ndarray) -> np.ndarray:
        """Return the number of times each row is sampled."""
        return self._quantiles.take(variates)

    @property
    def _blanks(self) -> int:
        return int(self._quantiles.searchsorted(1))


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted forest, stored as its top levels (``crown``) and its distributed subtree groups (``groves``).

    ``stems`` links leaves of the top levels to their subtrees, as (leaf index, group ID, root index in the group).
    Only the first ``trees`` trees vote, and nodes with less than ``split_share`` of their tree's rows act as leaves.
    """

    features: Sequence[str]
    is_classifier: bool
    trees: int
    split_share: float
    thresholds: Sequence[np.ndarray]
    crown: np.ndarray
    stems: np.ndarray
    groves: DataFrame | None
    is_boosted: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Read a forest written by :meth:`save`."""
        model_row = spark.read.parquet(f"{path}/crown").first()
        top_nodes, links, *thresholds = unpack(model_row.arrays)
        subtree_groups = spark.read.parquet(f"{path}/groves") if len(links) else None
        *settings, is_boosted = json.loads(model_row.settings)
        return cls(*settings, thresholds, top_nodes, links, subtree_groups, is_boosted)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as Parquet tables in a new directory."""
        settings = json.dumps(
            [
                list(self.features),
                self.is_classifier,
                self.trees,
                self.split_share,
                self.is_boosted,
            ]
        )
        model_rows = [
            (settings, serialize_arrays([self.crown, self.stems, *self.thresholds]))
        ]
        local_frame(spark, model_rows, "settings string, arrays binary").write.parquet(
            f"{path}/crown"
        )
        if self.groves is not None:
            self.groves.write.option(
                "maxRecordsPerFile", _SUBTREE_GROUPS_PER_TASK
            ).parquet(f"{path}/groves")

    def cut(self, trees: int, split_share: float) -> Forest:
        """Return the first ``trees`` trees, pruning splits of nodes with less than ``split_share`` of a tree's rows."""
        return replace(self, trees=trees, split_share=split_share)

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        return self._summary[0]

    def importances(self) -> list[float]:
        """Return each feature's share of the impurity decrease, weighting trees equally unless boosted."""
        gains = (
            self._summary[1].sum(axis=0, keepdims=True)
            if self.is_boosted
            else self._summary[1]
        )
        gains = gains[gains.any(axis=1)]
        return (
            (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gains), 1)
        ).tolist()

    def vote(self, df: DataFrame, name: str) -> DataFrame:
        """Add the mean tree output as an array column: class probabilities, or a single prediction or margin."""
        thresholds = self.thresholds
        num_trees = self.trees
        min_split_rows = self._least_rows
        links = self.stems[self.crown["tree"][self.stems[:, 0]] < num_trees]
        sc = df.sparkSession.sparkContext
        model_bc = sc.broadcast((self.crown, links))

        def find_leaves(bins: np.ndarray) -> Iterator[np.ndarray]:
            top_nodes = model_bc.value[0]
            left = _pruned_left_children(top_nodes, min_split_rows)
            return (
                traverse_to_leaves(top_nodes, left, np.full(bins.shape[1], tree), bins)
                for tree in range(num_trees)
            )

        def predict_batch(*columns: pa.Array) -> pa.Array:
            bins = bin_features([column.to_numpy() for column in columns], thresholds)
            return _to_list_array(
                sum(model_bc.value[0]["value"][leaves] for leaves in find_leaves(bins))
                / num_trees
            )

        if not len(links):
            inputs = (F.expr(zero_filled_sql(feature)) for feature in self.features)
            return df.withColumn(
                name, F.arrow_udf(predict_batch, "array<double>")(*inputs)
            )

        def route_rows(blocks: Iterator[Block]) -> Iterator[Block]:
            """Key rows by subtree group. Votes resolved in the top levels use negative keys to avoid collisions."""
            top_nodes, links = model_bc.value
            group_by_leaf, root_by_leaf = np.full((2, len(top_nodes)), -1, np.int32)
            group_by_leaf[links[:, 0]], root_by_leaf[links[:, 0]] = (
                links[:, 1],
                links[:, 2],
            )
            for key, _, (bins,) in blocks:
                resolved_votes = np.zeros((bins.shape[1], top_nodes["value"].shape[1]))
                for leaves in find_leaves(bins):
                    group_ids = group_by_leaf[leaves]
                    order = group_ids.argsort(kind="stable").astype(np.int32)
                    for rows in np.split(
                        order, np.flatnonzero(np.diff(group_ids[order])) + 1
                    ):
                        if (group_id := group_ids[rows[0]]) < 0:
                            resolved_votes[rows] += top_nodes["value"][leaves[rows]]
                        else:
                            yield group_id, key, (
                                rows,
                                root_by_leaf[leaves[rows]],
                                bins.take(rows, axis=1),
                            )
                yield -1 - key, key, (resolved_votes,)

        def score_subtrees(blocks: Iterator[Block]) -> Iterator[Block]:
            for group_id, key, arrays in blocks:
                if group_id < 0:
                    yield key, group_id, arrays
                elif key < 0:
                    nodes = arrays[0]
                    left = _pruned_left_children(arrays[0], min_split_rows)
                else:
                    rows, roots, bins = arrays
                    yield key, group_id, (
                        rows,
                        nodes["value"][traverse_to_leaves(nodes, left, roots, bins)],
                    )

        def average_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_votes = (
                pair
                for batch in batches
                for pair in zip(batch["key"].to_pylist(), batch["arrays"])
            )
            for key, group in groupby(partial_votes, itemgetter(0)):
                parts = (unpack(arrays.as_py()) for _, arrays in group)
                (total,) = next(parts)
                for rows, values in parts:
                    total[rows] += values
                yield pa.RecordBatch.from_pydict(
                    {
                        "_id": key + np.arange(len(total)),
                        name: _to_list_array(total / num_trees),
                    }
                )

        indexed_df = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
        inputs = indexed_df.selectExpr("_id", *zero_filled_columns_sql(self.features))
        routed_df = map_blocks(
            to_blocks(inputs, lambda columns: [bin_features(columns, thresholds)]),
            route_rows,
        )
        num_tasks = _subtree_task_count(
            df.sparkSession,
            max(links[-1, 1] + 1, indexed_df.count() * num_trees / GROVE_ROWS),
        )
        scored_df = map_blocks(
            repartition_blocks(routed_df.unionByName(self.groves), num_tasks),
            score_subtrees,
        )
        votes_df = repartition_blocks(scored_df, num_tasks).mapInArrow(
            average_votes, f"_id bigint, {quoted(name)} array<double>"
        )
        return indexed_df.join(votes_df.hint("shuffle_merge"), "_id").drop("_id")

    @property
    def _least_rows(self) -> np.ndarray:
        """The minimum row count to split a node in each fitted tree. Infinite for trees excluded from voting."""
        roots = self.crown[self.crown["depth"] == 0]
        return np.where(
            roots["tree"] < self.trees, self.split_share * roots["rows"], np.inf
        )

    @cached_property
    def _summary(self) -> tuple[int, np.ndarray]:
        min_split_rows = self._least_rows
        shape = (self.trees, len(self.features))

        def summarise(blocks: Iterator[Block]) -> Iterator[Block]:
            depth, gains = 0, np.zeros(shape)
            for _, _, (nodes,) in blocks:
                internal_nodes = nodes[_pruned_left_children(nodes, min_split_rows) > 0]
                depth = (internal_nodes["depth"] + 1).max(initial=depth)
                np.add.at(
                    gains,
                    (internal_nodes["tree"], internal_nodes["feature"]),
                    internal_nodes["gain"],
                )
            yield 0, 0, (np.array(depth), gains)

        _, _, (depth, gains) = next(summarise(iter([(0, 0, [self.crown])])))
        if self.groves is not None:
            num_tasks = self.groves.sparkSession.sparkContext.defaultParallelism
            for row in map_blocks(self.groves.coalesce(num_tasks), summarise).collect():
                partition_depth, partition_gains = unpack(row.arrays)
                depth, gains = max(depth, partition_depth), gains + partition_gains
        return int(depth), gains


def grow_forest(
    df: DataFrame,
    count: int,
    features: Sequence[str],
    label: str,
    trees: int,
    rule: SplitRule,
    sampling: Resampling,
) -> Forest:
    """Fit a forest on all ``count`` rows of ``df``."""
    thresholds = find_thresholds(
        df.selectExpr(*zero_filled_columns_sql(features)), count, sampling.seed
    )

    def encode_block(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = columns[0]
        num_classes = len(rule.weights)
        if not (
            np.isin(labels, range(num_classes)) if num_classes else np.isfinite(labels)
        ).all():
            raise ValueError(f"{label} holds a value that cannot be learnt")
        return bin_features(columns[1:], thresholds), labels.astype(
            np.min_scalar_type(num_classes) if num_classes else float
        )

    columns = [
        "monotonically_increasing_id() AS _id",
        f"double({quoted(label)})",
        *zero_filled_columns_sql(features),
    ]
    blocks = materialize(to_blocks(df.selectExpr(*columns), encode_block))
    top_nodes, deferred_leaves = _grow_top_levels(
        blocks, count, len(features), trees, rule, sampling
    )
    links = _assign_subtree_groups(top_nodes, deferred_leaves)
    subtree_groups = None
    if len(links):
        subtree_groups = _grow_subtree_groups(blocks, top_nodes, links, rule, sampling)
        if (
            subtree_groups.agg(F.sum(F.octet_length("arrays"))).first()[0]
            <= BROADCAST_NODES * top_nodes.itemsize
        ):
            top_nodes = _attach_subtrees(top_nodes, links, subtree_groups)
            links = links[:0]
            subtree_groups = None
    return Forest(
        list(features),
        bool(rule.weights),
        trees,
        0.0,
        thresholds,
        top_nodes,
        links,
        subtree_groups,
    )


def find_thresholds(points: DataFrame, count: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds: midpoints at the quantiles of a sample as large as MLlib's."""
    thresholds = []
    for column in (
        points.sample(min(_THRESHOLD_SAMPLE_ROWS / count, 1.0), seed).toArrow().columns
    ):
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        lower_indices = np.arange(len(values) - 1)
        if len(values) > BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, BINS) * counts.sum() / BINS
            )
            lower_indices = np.unique(np.minimum(quantile_indices, len(values) - 2))
        thresholds.append(values[lower_indices] / 2 + values[lower_indices + 1] / 2)
    return thresholds


def _grow_top_levels(
    blocks: DataFrame,
    count: int,
    features: int,
    trees: int,
    rule: SplitRule,
    sampling: Resampling,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow the top levels and return their nodes, roots first, and the indices of leaves deferred to subtree groups."""
    rng = sampling.generator()
    roots = np.arange(trees)
    placeholder_roots = rule.leaves(np.ones((len(rule.weights) or 2, trees)), roots, 0)
    stats = _histograms(
        blocks, placeholder_roots, roots, np.zeros((1, trees), int), rule, sampling
    )[0].sum(axis=2)
    top_nodes = rule.leaves(stats, roots, 0)
    level = roots
    deferred_leaves = []
    max_subtree_rows = (
        GROVE_ROWS
        if min(rule.split_shares) * count * _SHUFFLE_THRESHOLD_PARTS < GROVE_ROWS
        else 0
    )
    while True:
        can_split = rule.may_split(top_nodes[level], top_nodes["rows"])
        is_small = top_nodes["rows"][level] <= max_subtree_rows
        deferred_leaves.append(level[can_split & is_small])
        node_ids = level[can_split & ~is_small]
        stats = stats[:, can_split & ~is_small]
        if not len(node_ids):
            return top_nodes, np.concatenate(deferred_leaves)
        feature_ids = rule.draw_features(rng, len(node_ids), features)
        candidates = []
        for feature, histogram in zip(
            feature_ids,
            _histograms(blocks, top_nodes, node_ids, feature_ids, rule, sampling),
        ):
            cell_stats = histogram.reshape(len(stats), -1)
            cells = np.flatnonzero(rule.rows(cell_stats))
            candidates.append((feature, cells, cell_stats[:, cells]))
        children, stats = rule.split(
            top_nodes, node_ids, stats, candidates, len(top_nodes)
        )
        top_nodes, level = np.concatenate([top_nodes, children]), len(
            top_nodes
        ) + np.arange(len(children))


def _histograms(
    blocks: DataFrame,
    top_nodes: np.ndarray,
    node_ids: np.ndarray,
    feature_ids: np.ndarray,
    rule: SplitRule,
    sampling: Resampling,
) -> np.ndarray:
    """Compute label histograms for the given leaves, indexed by candidate feature, statistic, leaf and bin."""
    tree_ids = top_nodes["tree"][node_ids]
    num_stats = len(rule.weights) or 2

    def build_partial_histograms(blocks: Iterator[Block]) -> Iterator[Block]:
        totals = np.zeros((len(node_ids), len(feature_ids), num_stats, BINS))
        path = get_nodes_with_ancestors(top_nodes, node_ids)
        trees = np.unique(tree_ids).tolist()
        index_by_node = {node: index for index, node in enumerate(node_ids.tolist())}
        for key, _, (bins, labels) in blocks:
            router, cells = TreeRouter(top_nodes, bins, path), bins
            if rule.weights:
                cells = (
                    labels.astype(np.min_scalar_type(num_stats * BINS)) * BINS + bins
                )
            for tree in trees:
                variates = sampling.lots(tree, key, len(labels))
                for node, rows in router.rows_at(tree, sampling.is_drawn(variates)):
                    index, weights = index_by_node[node], sampling.draws(
                        variates.take(rows)
                    )
                    cell_ids = (
                        cells[feature].take(rows) for feature in feature_ids[:, index]
                    )
                    if rule.weights:
                        stats = [
                            np.bincount(ids, weights, num_stats * BINS)
                            for ids in cell_ids
                        ]
                    else:
                        weighted_labels = weights * labels.take(rows)
                        stats = [
                            np.bincount(ids, values, BINS)
                            for ids in cell_ids
                            for values in (weights, weighted_labels)
                        ]
                    totals[index] += np.concatenate(stats).reshape(-1, num_stats, BINS)
        return ((tree, 0, [totals[tree_ids == tree]]) for tree in trees)

    def merge_histograms(blocks: Iterator[Block]) -> Iterator[Block]:
        for tree, group in groupby(blocks, itemgetter(0)):
            yield tree, 0, [sum(arrays[0] for _, _, arrays in group)]

    num_tasks = min(
        blocks.rdd.getNumPartitions(),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    partials_df = map_blocks(blocks.coalesce(num_tasks), build_partial_histograms)
    if num_tasks > _HISTOGRAMS_PER_TASK:
        partials_df = map_blocks(
            repartition_blocks(partials_df, num_tasks // _HISTOGRAMS_PER_TASK),
            merge_histograms,
        )
    totals = np.zeros((len(node_ids), len(feature_ids), num_stats, BINS))
    for row in partials_df.collect():
        totals[tree_ids == row.key] += unpack(row.arrays)[0]
    return totals.transpose(1, 2, 0, 3)


def _assign_subtree_groups(
    top_nodes: np.ndarray, deferred_leaves: np.ndarray
) -> np.ndarray:
    """Link the deferred leaves, in tree order, to subtree groups of at most :data:`GROVE_ROWS` sampled rows."""
    links, group_id, root, group_rows = [], 0, 0, 0
    for leaf in deferred_leaves[
        top_nodes["tree"][deferred_leaves].argsort(kind="stable")
    ]:
        if group_rows + top_nodes["rows"][leaf] > GROVE_ROWS:
            group_id, root, group_rows = group_id + 1, 0, 0
        links.append((leaf, group_id, root))
        root = root + 1
        group_rows = group_rows + top_nodes["rows"][leaf]
    return np.array(links, int).reshape(-1, 3)


def _grow_subtree_groups(
    blocks: DataFrame,
    top_nodes: np.ndarray,
    links: np.ndarray,
    rule: SplitRule,
    sampling: Resampling,
) -> DataFrame:
    """Grow each subtree group into one block of nodes, roots first. Its part is -1 to sort before the rows to score."""

    def route_rows(blocks: Iterator[Block]) -> Iterator[Block]:
        path = get_nodes_with_ancestors(top_nodes, links[:, 0])
        subtree_by_leaf = {leaf: subtree for leaf, *subtree in links.tolist()}
        for key, _, (bins, labels) in blocks:
            router = TreeRouter(top_nodes, bins, path)
            for tree in np.unique(top_nodes["tree"][links[:, 0]]).tolist():
                variates = sampling.lots(tree, key, len(labels))
                parts_by_group = defaultdict(list)
                for leaf, rows in router.rows_at(tree, sampling.is_drawn(variates)):
                    group_id, root = subtree_by_leaf[leaf]
                    parts_by_group[group_id].append(
                        (rows, np.full(len(rows), root, np.int32))
                    )
                for group_id, group_parts in parts_by_group.items():
                    rows, roots = map(np.concatenate, zip(*group_parts))
                    weights = sampling.draws(variates[rows]).astype(np.uint8)
                    yield group_id, key, (
                        roots,
                        bins.take(rows, axis=1),
                        labels[rows],
                        weights,
                    )

    def grow_subtrees(blocks: Iterator[Block]) -> Iterator[Block]:
        for group_id, group in groupby(blocks, itemgetter(0)):
            node, bins, labels, weights = (
                np.concatenate(arrays, axis=-1)
                for arrays in zip(*map(itemgetter(2), group))
            )
            level = top_nodes[links[links[:, 1] == group_id, 0]]
            rng = sampling.generator(group_id)
            rows = np.arange(len(node))
            weights = weights.astype(float)
            levels = [level]
            stats = rule.tally(node, len(level), labels, weights)
            while (can_split := rule.may_split(level, top_nodes["rows"])).any():
                node_ids = np.flatnonzero(can_split)
                is_active = can_split[node]
                rows, node = rows[is_active], node[is_active]
                feature_ids = rule.draw_features(rng, len(node_ids), len(bins))
                candidates = _sparse_histograms(
                    rule,
                    feature_ids,
                    (can_split.cumsum() - 1)[node],
                    rows,
                    bins,
                    labels[rows],
                    weights[rows],
                )
                num_nodes = sum(map(len, levels))
                children, stats = rule.split(
                    level, node_ids, stats[:, node_ids], candidates, num_nodes
                )
                is_active = level["left"][node] > 0
                rows, node = rows[is_active], node[is_active]
                node = (
                    level["left"][node]
                    - num_nodes
                    + (bins[level["feature"][node], rows] > level["cut"][node])
                )
                levels.append(level := children)
            yield group_id, -1, [np.concatenate(levels)]

    num_tasks = _subtree_task_count(blocks.sparkSession, links[-1, 1] + 1)
    return materialize(
        map_blocks(
            repartition_blocks(map_blocks(blocks, route_rows), num_tasks), grow_subtrees
        )
    )


def _sparse_histograms(
    rule: SplitRule,
    feature_ids: np.ndarray,
    node: np.ndarray,
    rows: np.ndarray,
    bins: np.ndarray,
    *labels_and_weights: np.ndarray,
) -> Iterator[tuple]:
    """Yield histograms for one level of a subtree group. Small nodes fill few bins, so empty cells are skipped."""
    cell_offsets = node * BINS
    num_cells = feature_ids.shape[1] * BINS
    index_by_cell = np.empty(num_cells, np.intp)
    for feature in feature_ids:
        cell = cell_offsets + bins.take((feature * bins.shape[1]).take(node) + rows)
        is_nonempty = np.zeros(num_cells, bool)
        is_nonempty[cell] = True
        cells = np.flatnonzero(is_nonempty)
        index_by_cell[cells] = np.arange(len(cells))
        yield feature, cells, rule.tally(
            index_by_cell.take(cell), len(cells), *labels_and_weights
        )


def _attach_subtrees(
    top_nodes: np.ndarray, links: np.ndarray, groves: DataFrame
) -> np.ndarray:
    """Merge a small forest into one node array, so that rows can be scored without a shuffle."""
    parts = [top_nodes.copy()]
    num_nodes = len(top_nodes)
    for row in sorted(groves.collect(), key=itemgetter(0)):
        (nodes,) = unpack(row.arrays)
        leaves = links[links[:, 1] == row.key, 0]
        nodes["left"][nodes["left"] > 0] += num_nodes - len(leaves)
        parts[0][leaves] = nodes[: len(leaves)]
        parts.append(nodes[len(leaves) :])
        num_nodes += len(parts[-1])
    return np.concatenate(parts)


def _subtree_task_count(spark: SparkSession, groves: float) -> int:
    return math.ceil(
        max(
            min(2 * groves, spark.sparkContext.defaultParallelism),
            groves / _SUBTREE_GROUPS_PER_TASK,
        )
    )


def _pruned_left_children(nodes: np.ndarray, min_split_rows: np.ndarray) -> np.ndarray:
    return np.where(nodes["rows"] >= min_split_rows[nodes["tree"]], nodes["left"], 0)


def bin_features(
    columns: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's thresholds that it exceeds."""
    if any(np.isnan(column).any() for column in columns):
        raise ValueError("a feature holds NaN")
    return np.stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for column, edges in zip(columns, thresholds)
        ]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
