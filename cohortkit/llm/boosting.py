"""Gradient-boosted trees, trained with DataFrame aggregations and scored as a single SQL expression.

Trees use second-order gains on binned features (Chen and Guestrin, 2016). Each tree level takes one aggregation that
returns a row per node, feature and bin, regardless of the number of training examples.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.functions.columns import double_sql, quoted
from cohortkit.functions.numeric import sigmoid
from cohortkit.runtime import FULL_TASK_ROWS, materialize

# Gradients are summed as integer multiples of this unit so that trees don't depend on row order.
_FIXED_POINT_UNIT = 2.0**-30
_TREES_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class Tree:
    """A decision tree rooted at node 1. Node ``n`` routes values <= its threshold to ``2n``, others to ``2n + 1``."""

    splits: Mapping[int, tuple[str, float]]
    leaves: Mapping[int, float]

    def sql(self, leaf_sql: Callable[[int], str] | None = None, node: int = 1) -> str:
        """Return SQL for a row's leaf value, or for ``leaf_sql`` applied to the leaf's node id if provided."""
        if node not in self.splits:
            return leaf_sql(node) if leaf_sql else double_sql(self.leaves[node])
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"if({quoted(feature)} <= {double_sql(threshold)}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. The log odds of label 1 are ``base`` plus the leaf value from each tree."""

    base: float
    trees: Sequence[Tree]

    def probability(self) -> Column:
        """Predict the probability of label 1 from the feature columns."""
        return sigmoid(
            F.expr(
                " + ".join(
                    [double_sql(self.base), *(tree.sql() for tree in self.trees)]
                )
            )
        )


@dataclass(frozen=True)
class Booster:
    """Boosting hyperparameters. Training stops early once no split reduces the total log loss by ``min_gain``."""

    trees: int = 12
    depth: int = 3
    rate: float = 0.5
    bins: int = 32
    l2: float = 1.0
    min_gain: float = 1.0

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> BoostedTrees:
        """Fit on a bounded sample with non-null features and 0/1 labels. With no rows, the model predicts 0.5."""
        train_df = materialize(
            train_df.select(*features, F.col(label).cast("int").alias("label"))
        )
        quantiles = [i / self.bins for i in range(1, self.bins + 1)]
        num_rows, num_positives, *edges = train_df.agg(
            F.count("*"),
            F.sum("label"),
            *(F.percentile(name, quantiles) for name in features),
        ).first()
        if not num_rows:
            return BoostedTrees(0.0, [])
        base = math.log((num_positives + 1) / (num_rows - num_positives + 1))
        binned = [
            F.expr(_upper_edge_sql(name, sorted(set(cuts)))).alias(name)
            for name, cuts in zip(features, edges)
        ]
        binned_df = train_df.groupBy(*binned).agg(
            F.count("*").alias("rows"), F.sum("label").alias("ones")
        )
        binned_df = binned_df.withColumn("margin", F.lit(base))
        num_partitions = math.ceil(num_rows / FULL_TASK_ROWS)
        trees = []
        while len(trees) < self.trees:
            if len(trees) % _TREES_PER_CHECKPOINT == 0:
                binned_df = materialize(binned_df.coalesce(num_partitions)).coalesce(
                    num_partitions
                )
            tree = self._grow(binned_df, features)
            if not tree.splits:
                break
            trees.append(tree)
            binned_df = binned_df.withColumn("margin", F.expr(f"margin + {tree.sql()}"))
        return BoostedTrees(base, trees)

    def _grow(self, binned_df: DataFrame, features: Sequence[str]) -> Tree:
        splits, leaves, frontier = {}, {}, [1]
        for _ in range(self.depth):
            histograms = _histograms(binned_df, features, Tree(splits, leaves))
            for node in frontier:
                candidates = (
                    (*self._best_cut(histograms[node, i]), name)
                    for i, name in enumerate(features)
                )
                gain, threshold, left, right, name = max(
                    candidates, key=lambda candidate: candidate[0]
                )
                if gain >= self.min_gain:
                    splits[node], leaves[2 * node], leaves[2 * node + 1] = (
                        (name, threshold),
                        left,
                        right,
                    )
            frontier = [
                2 * node + side
                for node in frontier
                if node in splits
                for side in (0, 1)
            ]
            if not frontier:
                break
        return Tree(splits, leaves)

    def _best_cut(self, bins: Sequence[Row]) -> tuple[float, float, float, float]:
        """Return the gain, threshold, and left and right leaf values of the best split over the sorted bins."""
        gradient, hessian = (
            sum(row[name] for row in bins) * _FIXED_POINT_UNIT
            for name in ("gradient", "hessian")
        )
        best = (-math.inf, 0.0, 0.0, 0.0)
        left_gradient = 0.0
        left_hessian = 0.0
        for row in bins[:-1]:
            left_gradient = left_gradient + row.gradient * _FIXED_POINT_UNIT
            left_hessian = left_hessian + row.hessian * _FIXED_POINT_UNIT
            right_gradient = gradient - left_gradient
            left = left_gradient / (left_hessian + self.l2)
            right = right_gradient / (hessian - left_hessian + self.l2)
            gain = (
                left * left_gradient
                + right * right_gradient
                - gradient**2 / (hessian + self.l2)
            ) / 2
            if gain > best[0]:
                best = gain, row.edge, -self.rate * left, -self.rate * right
        return best


def _histograms(
    binned_df: DataFrame, features: Sequence[str], tree: Tree
) -> dict[tuple[int, int], list[Row]]:
    """Return the sorted bins for each leaf and feature, with the summed gradient and hessian of the log loss."""
    bin_stats_df = (
        binned_df.withColumn("chance", sigmoid("margin"))
        .selectExpr(
            f"{tree.sql(str)} AS node",
            f"bigint((rows * chance - ones) / {double_sql(_FIXED_POINT_UNIT)}) AS gradient",
            f"bigint(rows * chance * (1 - chance) / {double_sql(_FIXED_POINT_UNIT)}) AS hessian",
            f"array({', '.join(map(quoted, features))}) AS edges",
        )
        .selectExpr("*", "posexplode(edges) AS (feature, edge)")
        .groupBy("node", "feature", "edge")
        .agg(F.sum("gradient").alias("gradient"), F.sum("hessian").alias("hessian"))
    )
    histograms = defaultdict(list)
    for row in sorted(bin_stats_df.collect()):
        histograms[row.node, row.feature].append(row)
    return histograms


def _upper_edge_sql(name: str, edges: Sequence[float]) -> str:
    """Return SQL for the smallest bin edge >= the value. A tree routes a value and its edge to the same leaf."""
    if len(edges) == 1:
        return double_sql(edges[0])
    mid = len(edges) // 2
    left = _upper_edge_sql(name, edges[:mid])
    right = _upper_edge_sql(name, edges[mid:])
    return f"if({quoted(name)} <= {double_sql(edges[mid - 1])}, {left}, {right})"
