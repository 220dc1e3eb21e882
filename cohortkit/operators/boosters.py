"""MLlib-style gradient boosting with log loss, for datasets where MLlib's row-at-a-time passes are too slow.

Each tree level takes one pass that aggregates histograms over cached blocks. Features are bit-packed into *bundles*,
using only the bits their bins need. Two bundles and the label share one code, so a single count covers all their
features. The larger child's histogram is derived by subtracting the smaller child's from the parent's.

The root pass also speculatively computes the child histograms of the most likely split. A correct prediction saves a
pass; speculation never changes the resulting tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cohortkit.functions.columns import zero_filled_columns_sql, quoted
from cohortkit.operators.blocks import cache_blocks, to_blocks
from cohortkit.operators.forests import Forest, bin_features, find_thresholds
from cohortkit.operators.splits import BINS, SplitRule

_BUNDLE_BITS = 6
_BUNDLE_VALUES = 2**_BUNDLE_BITS
_CODES = 2 * _BUNDLE_VALUES**2
_ROUNDS_PER_REFRESH = 8
_ESTIMATE_SAMPLE_ROWS = 10_000


class BundleLayout(NamedTuple):
    """Bit-packing layout: the bundle index, bit offset and bit width of each feature's bin."""

    bundle: np.ndarray
    shift: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, thresholds: Sequence[np.ndarray]) -> BundleLayout:
        """Assign features to bundles using first-fit decreasing on bit width."""
        bits = np.array([len(cuts).bit_length() for cuts in thresholds])
        bundle, shift, used_bits = np.zeros((3, len(bits)), int)
        for feature in np.argsort(-bits, kind="stable"):
            bundle[feature] = first_fit = np.argmax(
                used_bits + bits[feature] <= _BUNDLE_BITS
            )
            shift[feature] = used_bits[first_fit]
            used_bits[first_fit] += bits[feature]
        return cls(bundle, shift, bits)

    def encode(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Pack bins and labels into a code matrix of shape ``(num_bundle_pairs, num_rows)``."""
        codes = np.tile(
            labels.astype(np.uint16) << 2 * _BUNDLE_BITS,
            (self.bundle.max() // 2 + 1, 1),
        )
        for feature, values in enumerate(bins):
            pair_idx, shift = self._place(feature)
            codes[pair_idx] |= values.astype(np.uint16) << shift
        return codes

    def exceeds(self, codes: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
        """Return a boolean mask of the rows whose bin for ``feature`` is greater than ``split_bin``."""
        pair_idx, shift = self._place(feature)
        return (
            codes[pair_idx] & (2 ** int(self.bits[feature]) - 1) << shift
        ) > split_bin << shift

    def bin_indicators(self) -> np.ndarray:
        """Return a one-hot mapping from bundle values to bins, indexed by feature, bundle value and bin."""
        bins = (np.arange(_BUNDLE_VALUES) >> self.shift[:, None]) % 2 ** self.bits[
            :, None
        ]
        return np.eye(BINS)[bins]

    def _place(self, feature: int) -> tuple[int, int]:
        pair_idx, is_second = divmod(int(self.bundle[feature]), 2)
        return pair_idx, int(self.shift[feature]) + (0 if is_second else _BUNDLE_BITS)


class Booster:
    """Incremental boosting trainer for the ``count`` rows of ``df``, excluding those matching the SQL predicate ``held_out``.

    ``weights`` holds the two class weights. ``earlier`` is a warm-start forest trained with the same settings and rows on
    a superset of the features; its leading trees are reused as long as retraining would reproduce them. Call
    :meth:`close` to unpersist the cached blocks.
    """

    def __init__(
        self,
        df: DataFrame,
        count: int,
        features: Sequence[str],
        label: str,
        rule: SplitRule,
        rate: float,
        weights: Sequence[float],
        seed: int,
        held_out: str = "false",
        earlier: Forest | None = None,
    ):
        thresholds = find_thresholds(
            df.selectExpr(*zero_filled_columns_sql(features)), count, seed
        )
        packing = BundleLayout.of(thresholds)
        trees = list(_leading_trees(earlier, features)) if earlier else []

        def encode_block(columns: np.ndarray) -> tuple[np.ndarray, ...]:
            """Return the codes (training rows first), the training row count and the margins."""
            if not np.isin(columns[1], (0, 1)).all():
                raise ValueError(f"{label} holds a value that cannot be learnt")
            codes = packing.encode(bin_features(columns[2:], thresholds), columns[1])
            order = columns[0].argsort(kind="stable")
            block = (
                codes.take(order, axis=1),
                np.sum(columns[0] == 0),
                np.zeros(len(order)),
            )
            return _apply_trees(packing, trees, block)

        columns = [
            "0L AS _id",
            f"double({held_out}) AS _out",
            f"double({quoted(label)})",
        ]
        blocks = to_blocks(
            df.selectExpr(*columns, *zero_filled_columns_sql(features)), encode_block
        )
        self._blocks = cache_blocks(blocks, count * len(features))
        self._features = list(features)
        self._thresholds = thresholds
        self._rule = rule
        self._rate = rate
        self._weights = np.array(weights)
        self._packing = packing
        self._indicators = packing.bin_indicators()[:, None]
        self._stride = count // _ESTIMATE_SAMPLE_ROWS + 1
        self._start(trees)

    @property
    def rounds(self) -> int:
        """The number of trees trained so far."""
        return len(self._trees)

    def on_all_rows(self) -> Booster:
        """Return a new booster with no holdout set, without rescanning the source. It must be closed separately."""
        booster = copy(self)
        booster._blocks = self._blocks.map(
            lambda block: (block[0], len(block[2]), np.zeros_like(block[2]))
        )
        booster._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        booster._start([])
        return booster

    def advance(self) -> float:
        """Train one more tree and return the mean loss on the held-out rows."""
        rule, histograms = self._rule, self._root
        sums = histograms[0].sum(axis=2)
        nodes = rule.leaves(sums, np.array([len(self._trees)]), 0)
        frontier = np.arange(1)
        for depth in range(1, rule.max_depth + 1):
            children, sums = rule.split(
                nodes, frontier, sums, [rule.best_attempt(histograms)], len(nodes)
            )
            parent_histograms = histograms[:, :, nodes["left"][frontier] > 0]
            nodes, frontier = np.concatenate([nodes, children]), len(nodes) + np.arange(
                len(children)
            )
            if depth == rule.max_depth or not len(frontier):
                break
            smaller_children = np.arange(0, len(frontier), 2) + children[
                "rows"
            ].reshape(-1, 2).argmin(axis=1)
            if (
                depth > 1
                or (node_histograms := self._guessed.get(_first_split(nodes))) is None
            ):
                node_histograms, _ = self._pass(
                    nodes, frontier[smaller_children].tolist()
                )
            histograms = (parent_histograms - node_histograms).repeat(2, axis=2)
            histograms[:, :, smaller_children] = node_histograms
        nodes["value"] *= self._rate if self._trees else 1.0
        self._trees.append(nodes)
        previous_blocks = self._blocks
        if len(self._trees) - self._applied >= _ROUNDS_PER_REFRESH:
            self._blocks = previous_blocks.map(
                partial(_apply_trees, self._packing, self._trees[self._applied :])
            )
            self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
            self._applied = len(self._trees)
        stump = self._likeliest_stump()
        node_ids = (
            [0, 1 + int(stump["rows"][1:].argmin())]
            if len(stump) > 1 and rule.max_depth > 1
            else [0]
        )
        node_histograms, loss = self._pass(stump, node_ids)
        self._root[:, -1] = node_histograms[:, -1, :1]
        self._guessed = (
            {_first_split(stump): node_histograms[:, :, 1:]}
            if len(node_ids) > 1
            else {}
        )
        if previous_blocks is not self._blocks:
            previous_blocks.unpersist()
        return loss

    def forest(self, rounds: int | None = None) -> Forest:
        """Build a forest from the first ``rounds`` trees (default: all), scaled so that their mean is the margin."""
        trees = [tree.copy() for tree in self._trees[:rounds]]
        offset = len(trees)
        for tree in trees:
            tree["left"][tree["left"] > 0] += offset - 1
            tree["value"] *= len(trees)
            offset += len(tree) - 1
        nodes = np.concatenate(
            [tree[:1] for tree in trees] + [tree[1:] for tree in trees]
        )
        return Forest(
            self._features,
            True,
            len(trees),
            0.0,
            self._thresholds,
            nodes,
            np.zeros((0, 3), int),
            None,
            True,
        )

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _start(self, trees: list[np.ndarray]) -> None:
        """Compute root histograms and collect a bounded sample for split prediction. Margins must already include ``trees``."""
        self._trees, self._applied, self._guessed, stride = (
            trees,
            len(trees),
            {},
            self._stride,
        )
        self._root, _ = self._pass(None, [0])
        sample_rdd = self._blocks.map(
            lambda block: [block[i][..., : int(block[1]) : stride] for i in (0, 2)]
        )
        codes, margins = (
            np.concatenate(chunks, axis=-1) for chunks in zip(*sample_rdd.collect())
        )
        self._sample = codes, len(margins), margins
        self._sampled = self._mean_residuals()

    def _likeliest_stump(self) -> np.ndarray:
        """Predict the next root split, assuming the last tree shifted each bin's residuals as it did in the sample."""
        self._sample = _apply_trees(self._packing, self._trees[-1:], self._sample)
        previous_residuals, self._sampled = self._sampled, self._mean_residuals()
        estimated_histograms = self._root.copy()
        estimated_histograms[:, -1] += estimated_histograms[:, -2] * (
            self._sampled - previous_residuals
        )
        best_split = self._rule.best_attempt(estimated_histograms)
        sums = best_split[-1].sum(axis=1, keepdims=True)
        root_idx = np.arange(1)
        root = self._rule.leaves(sums, root_idx, 0)
        children, _ = self._rule.split(root, root_idx, sums, [best_split], 1)
        return np.concatenate([root, children])

    def _mean_residuals(self) -> np.ndarray:
        sums = self._by_feature(
            next(
                _compute_histograms(
                    self._packing, [], not self._trees, None, [0], [self._sample]
                )
            )[0]
        )
        return sums[:, -1] / np.where(sums[:, 0], sums[:, -2], 1)

    def _pass(
        self, nodes: np.ndarray | None, places: list[int]
    ) -> tuple[np.ndarray, float]:
        """Aggregate histograms for the node indices in ``places``, plus the held-out loss if they include the root."""
        aggregate_partition = partial(
            _compute_histograms,
            self._packing,
            self._trees[self._applied :],
            not self._trees,
            nodes,
            places,
        )
        totals, losses = map(
            sum, zip(*self._blocks.mapPartitions(aggregate_partition).collect())
        )
        weight, loss = losses @ self._weights
        return self._by_feature(totals), loss / weight if weight else 0.0

    def _by_feature(self, totals: np.ndarray) -> np.ndarray:
        """Unpack bundle histograms into row count, weight and weighted residual, indexed by feature, statistic, node and bin."""
        counts, residuals = (
            totals[:, self._packing.bundle] @ self._indicators
        ).swapaxes(3, 4)
        return np.stack(
            [counts.sum(axis=-1), counts @ self._weights, residuals @ self._weights],
            axis=1,
        )


def _leading_trees(forest: Forest, features: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield trees as they were before :meth:`Booster.forest`, stopping at the first to use a feature outside ``features``."""
    feature_indices = np.array(
        [features.index(name) if name in features else -1 for name in forest.features]
    )
    for tree_id in range(forest.trees):
        tree = forest.crown[forest.crown["tree"] == tree_id]
        is_internal = tree["left"] > 0
        tree["feature"][is_internal] = feature_indices[tree["feature"][is_internal]]
        if (tree["feature"] < 0).any():
            return
        tree["left"][is_internal] -= tree["left"][0] - 1
        tree["value"] /= forest.trees
        yield tree


def _first_split(nodes: np.ndarray) -> tuple[int, int]:
    return int(nodes["feature"][0]), int(nodes["cut"][0])


def _compute_histograms(
    packing: BundleLayout,
    pending: Sequence[np.ndarray],
    is_first: bool,
    nodes: np.ndarray | None,
    places: list[int],
    blocks: Iterable,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row counts and residual sums by bundle, node, class and value, plus held-out counts and loss by class.

    The root's row counts never change, so they are computed only when ``nodes`` is ``None``.
    """
    totals, losses = None, np.zeros((2, 2))
    for codes, num_train, margins in map(
        partial(_apply_trees, packing, pending), blocks
    ):
        if totals is None:
            totals = np.zeros((2, len(codes), 2, len(places), 2, _BUNDLE_VALUES))
        labels = codes[0] >> 2 * _BUNDLE_BITS
        if 0 in places:
            loss = 2 * np.logaddexp(
                0, (2 - 4.0 * labels[num_train:]) * margins[num_train:]
            )
            losses += np.bincount(labels[num_train:], minlength=2), np.bincount(
                labels[num_train:], loss, 2
            )
        leaf_ids = (
            _leaf_indices(packing, nodes, codes[:, :num_train]) if any(places) else None
        )
        for i, node_id in enumerate(places):
            rows = np.flatnonzero(leaf_ids == node_id) if node_id else slice(num_train)
            signs = 2.0 * labels[rows] - 1
            residuals = signs if is_first else 2 * (signs - np.tanh(margins[rows]))
            node_codes = np.empty(len(signs), np.intp)
            for pair_idx, pair_codes in enumerate(codes):
                node_codes[:] = pair_codes.take(rows) if node_id else pair_codes[rows]
                if node_id or nodes is None:
                    totals[0, pair_idx, :, i] += _marginalize_by_bundle(
                        np.bincount(node_codes, minlength=_CODES)
                    )
                totals[1, pair_idx, :, i] += _marginalize_by_bundle(
                    np.bincount(node_codes, residuals, _CODES)
                )
    if totals is not None:
        yield totals.reshape(2, -1, len(places), 2, _BUNDLE_VALUES), losses


def _marginalize_by_bundle(code_histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    joint = code_histogram.reshape(2, _BUNDLE_VALUES, -1).astype(float, copy=False)
    ones = np.ones(_BUNDLE_VALUES)
    return joint @ ones, ones @ joint


def _apply_trees(
    packing: BundleLayout, trees: Sequence[np.ndarray], block: Sequence[np.ndarray]
) -> tuple:
    codes, num_train, margins = block
    for tree in trees:
        margins = margins + tree["value"][:, 0].take(
            _leaf_indices(packing, tree, codes)
        )
    return codes, int(num_train), margins


def _leaf_indices(
    packing: BundleLayout, nodes: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index. Trees have few splits, so vectorized whole-column comparisons are fastest."""
    leaf_ids = np.zeros(codes.shape[1], np.min_scalar_type(len(nodes)))
    for node_id, (feature, split_bin, left) in enumerate(
        nodes[["feature", "cut", "left"]].tolist()
    ):
        if left:
            leaf_ids += (leaf_ids == node_id) * (
                packing.exceeds(codes, feature, split_bin)
                + leaf_ids.dtype.type(left - node_id)
            )
    return leaf_ids
