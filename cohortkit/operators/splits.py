"""Vectorized split finding and traversal for decision trees on binned features.

``bins`` has one row per feature. ``sums`` has one row per class or, for regression, rows for the sample count and
the label sum. For weighted samples, a row with the weight sum sits between those two.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

BINS = 32

_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SplitRule:
    """Node splitting criteria, with a weight per class (none for regression) and a minimum split fraction per tree."""

    impurity: str
    weights: tuple[float, ...]
    tried: int
    max_depth: int
    min_leaf: int
    split_shares: tuple[float, ...]

    def tally(
        self,
        bin_ids: np.ndarray,
        size: int,
        labels: np.ndarray,
        sample_counts: np.ndarray,
    ) -> np.ndarray:
        """Build a histogram of sums over ``size`` bins, weighting each row by the number of times it was sampled."""
        if not self.weights:
            return np.stack(
                [
                    np.bincount(bin_ids, sample_counts, size),
                    np.bincount(bin_ids, sample_counts * labels, size),
                ]
            )
        return np.bincount(
            labels * np.intp(size) + bin_ids, sample_counts, size * len(self.weights)
        ).reshape(-1, size)

    def rows(self, sums: np.ndarray) -> np.ndarray:
        """Return the number of sampled rows that ``sums`` represents."""
        return sums.sum(axis=0) if self.weights else sums[0]

    def leaves(
        self, sums: np.ndarray, tree_ids: np.ndarray, depth: np.ndarray | int
    ) -> np.ndarray:
        """Create leaf nodes. After a split, ``left`` is the left child's index and ``left + 1`` the right child's."""
        fields = [
            ("tree", "i4"),
            ("depth", "u1"),
            ("rows", "i8"),
            ("feature", "i4"),
            ("cut", "u1"),
            ("left", "i4"),
        ]
        nodes = np.zeros(
            len(tree_ids),
            [*fields, ("gain", "f4"), ("value", "f8", (len(self.weights) or 1,))],
        )
        nodes["tree"], nodes["depth"], nodes["rows"] = tree_ids, depth, self.rows(sums)
        weighted_sums, total_weight = self._weighed(sums)
        nodes["value"] = (weighted_sums / total_weight).T
        return nodes

    def may_split(self, nodes: np.ndarray, tree_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that meet the depth, size and impurity requirements for splitting."""
        min_rows = np.maximum(
            np.take(self.split_shares, nodes["tree"]) * tree_rows[nodes["tree"]],
            2 * self.min_leaf,
        )
        is_impure = nodes["value"].max(axis=1) < 1 if self.weights else True
        return (
            (nodes["depth"] < self.max_depth) & (nodes["rows"] >= min_rows) & is_impure
        )

    def draw_features(
        self, rng: np.random.Generator, n_nodes: int, n_features: int
    ) -> np.ndarray:
        """Sample candidate features without replacement, with one row per candidate and one column per node."""
        return (
            rng.random((n_nodes, n_features)).argsort(axis=1)[:, : self.tried].T.copy()
        )

    def split(
        self,
        nodes: np.ndarray,
        node_ids: np.ndarray,
        sums: np.ndarray,
        candidates: Iterable[tuple],
        first_child: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the best split with positive gain, if any, to each of ``node_ids``. Return the children and their sums.

        A candidate holds a feature per node, the sorted non-empty bin IDs (node * :data:`BINS` + bin) and their sums.
        """
        parent_purity = self._purity(sums)
        best = parent_purity + _ROUNDING_TOLERANCE * np.maximum(
            np.abs(parent_purity), 1
        )
        feature = np.full(len(node_ids), -1)
        threshold = np.zeros(len(node_ids), int)
        best_left = np.zeros_like(sums)
        for feature_ids, bin_ids, bin_sums in candidates:
            bin_nodes = bin_ids // BINS
            starts = np.flatnonzero(np.diff(bin_nodes, prepend=-1))
            left = bin_sums.cumsum(axis=1)
            left -= (left[:, starts] - bin_sums[:, starts]).take(bin_nodes, axis=1)
            purity = self._purity_after(left, sums.take(bin_nodes, axis=1) - left)
            maxima = np.maximum.reduceat(purity, starts)
            better = np.flatnonzero(maxima > best)
            max_indices = np.flatnonzero(purity == maxima[bin_nodes])
            best_idx = max_indices[np.searchsorted(max_indices, starts[better])]
            best[better], feature[better], best_left[:, better] = (
                maxima[better],
                feature_ids[better],
                left[:, best_idx],
            )
            threshold[better] = (
                (bin_ids[best_idx] + bin_ids[best_idx + 1] - 1) // 2 % BINS
            )
        has_split = feature >= 0
        parents = node_ids[has_split]
        nodes["feature"][parents], nodes["cut"][parents] = (
            feature[has_split],
            threshold[has_split],
        )
        nodes["gain"][parents] = (best - parent_purity)[has_split]
        nodes["left"][parents] = first_child + 2 * np.arange(len(parents))
        child_sums = np.stack(
            [best_left[:, has_split], (sums - best_left)[:, has_split]], axis=2
        ).reshape(len(sums), -1)
        return (
            self.leaves(
                child_sums,
                nodes["tree"][parents].repeat(2),
                nodes["depth"][parents].repeat(2) + 1,
            ),
            child_sums,
        )

    def best_attempt(self, histograms: np.ndarray) -> tuple:
        """Return the candidate with each node's best feature, from regression sums by (feature, stat, node, bin)."""
        left = histograms.swapaxes(0, 1).cumsum(axis=3)
        best_features = (
            self._purity_after(left, left[..., -1:] - left).max(axis=2).argmax(axis=0)
        )
        bin_sums = histograms[best_features, :, np.arange(len(best_features))].swapaxes(
            0, 1
        )
        return best_features, np.flatnonzero(bin_sums[0]), bin_sums[:, bin_sums[0] > 0]

    def _purity_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.minimum(self.rows(left), self.rows(right)) >= self.min_leaf
        return np.where(is_valid, self._purity(left) + self._purity(right), -np.inf)

    def _weighed(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weighted_sums = (
            sums * np.array(self.weights)[:, None] if self.weights else sums[-1:]
        )
        return weighted_sums, np.maximum(
            weighted_sums.sum(axis=0) if self.weights else sums[-2], _ROUNDING_TOLERANCE
        )

    def _purity(self, sums: np.ndarray) -> np.ndarray:
        """Return the negative weighted impurity, omitting terms that are constant across splits."""
        weighted_sums, total_weight = self._weighed(sums)
        if self.impurity == "entropy":
            return (
                weighted_sums
                * np.log2(np.maximum(weighted_sums / total_weight, _ROUNDING_TOLERANCE))
            ).sum(axis=0)
        return (weighted_sums * weighted_sums).sum(axis=0) / total_weight


class TreeRouter:
    """Routes a block's rows through many trees. Row sets are stored as bitmaps, and comparisons are cached."""

    def __init__(self, nodes: np.ndarray, bins: np.ndarray, path: Collection[int]):
        self._left, self._feature, self._cut = (
            nodes[field].tolist() for field in ("left", "feature", "cut")
        )
        self._above = cache(
            lambda feature, threshold: np.packbits(bins[feature] > threshold)
        )
        self._path = path

    def rows_at(
        self, root: int, is_sampled: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf of one tree with the indices of its sampled rows, visiting only the nodes in ``path``."""
        stack = [(root, np.packbits(is_sampled))]
        while stack:
            node, bitmap = stack.pop()
            if not (left_child := self._left[node]):
                yield node, np.unpackbits(bitmap).view(bool).nonzero()[0]
                continue
            right_bitmap = bitmap & self._above(self._feature[node], self._cut[node])
            if left_child + 1 in self._path:
                stack.append((left_child + 1, right_bitmap))
            if left_child in self._path:
                stack.append((left_child, bitmap ^ right_bitmap))


def get_nodes_with_ancestors(nodes: np.ndarray, node_ids: np.ndarray) -> set[int]:
    """Return the indices of the given nodes and all their ancestors."""
    internal_ids = np.flatnonzero(nodes["left"])
    parent_ids = np.arange(len(nodes))
    parent_ids[nodes["left"][internal_ids]] = parent_ids[
        nodes["left"][internal_ids] + 1
    ] = internal_ids
    visited: set[int] = set()
    while not visited.issuperset(node_ids.tolist()):
        visited.update(node_ids.tolist())
        node_ids = parent_ids[node_ids]
    return visited


def traverse_to_leaves(
    nodes: np.ndarray, left: np.ndarray, start_ids: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return the index of each row's terminal node. Traversal stops at nodes where ``left`` is 0."""
    node_ids = start_ids.astype(np.intp)
    active = np.flatnonzero(left[node_ids])
    while len(active):
        current = node_ids[active]
        node_ids[active] = current = left[current] + (
            bins[nodes["feature"][current], active] > nodes["cut"][current]
        )
        active = active.compress(left[current] > 0)
    return node_ids
