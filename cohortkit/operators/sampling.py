"""Exact-size random samples, train/test splits and folds.

Rows are ranked by a seeded hash of their key, so a sample doesn't depend on row order, partitioning or task
retries. The data is never sorted: histograms of hash prefixes locate the hash at each split boundary, and each
row is then assigned by comparing its hash with those boundaries.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.functions.rowwise import case_when, flag, row_sum
from cohortkit.runtime import collect_bounded

SEED = 42
MAX_CLASSES = 200

_BITS_PER_PASS = 10
_MAX_COLLECT_ROWS = 2**_BITS_PER_PASS

Share = float | Fraction


def seeded_hash(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit hash per key. Each ``salt`` gives independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), as_column(key))


def seeded_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) per key."""
    return F.shiftrightunsigned(seeded_hash(key, seed, salt), 11) / float(2**53)


def to_fraction(value: Share) -> Fraction:
    """Convert a value to the exact fraction it was written as, so 0.3 of 10 rows is 3 and never rounds up to 4."""
    return Fraction(str(value))


class RandomOrder:
    """A seeded random ordering of rows, either global or within each class of ``by``. ``key`` must be unique.

    The key and class columns are scanned two or three times, plus once per thousandfold increase in row count.
    """

    def __init__(
        self, df: DataFrame, key: str, seed: int, salt: str, by: str | None = None
    ):
        self._hash = seeded_hash(key, seed, salt)
        self._class = as_column(by) if by else F.lit(0)
        self._rows = df.select(self._class.alias("class"), self._hash.alias("hash"))
        self._top_counts = self._count_prefixes(
            self._rows, 64 - _BITS_PER_PASS, MAX_CLASSES
        )
        self.sizes: dict[Any, int] = {
            label: counts.total() for label, counts in self._top_counts.items()
        }

    def part(self, cutoffs_fn: Callable[[int], Sequence[int]]) -> Column:
        """Return each row's zero-based split index. ``cutoffs_fn`` maps a class size to cumulative row cutoffs."""
        cutoffs = {label: list(cutoffs_fn(size)) for label, size in self.sizes.items()}
        interior = {
            (label, rank)
            for label, ranks in cutoffs.items()
            for rank in ranks
            if 0 < rank < self.sizes[label]
        }
        boundaries = self._hashes_at(interior)

        def flag_after_cutoff(label: Any, rank: int) -> Column:
            return (
                flag(self._hash > boundaries[label, rank])
                if (label, rank) in interior
                else F.lit(int(rank <= 0))
            )

        branches = (
            (
                self._class.eqNullSafe(label),
                row_sum(
                    [flag_after_cutoff(label, rank) for rank in ranks], skip_null=False
                ),
            )
            for label, ranks in cutoffs.items()
        )
        return case_when(branches).cast("int")

    def first(self, count_fn: Callable[[int], int]) -> Column:
        """Return a mask selecting the first ``count_fn(size)`` rows of each class, or all if it has fewer."""
        return self.part(lambda size: [count_fn(size)]) == 0

    def _hashes_at(self, targets: set[tuple[Any, int]]) -> dict[tuple[Any, int], int]:
        """Find the hash at each (class, one-based rank) by radix selection on successively longer prefixes."""
        shift, counts = 64 - _BITS_PER_PASS, self._top_counts
        matches = {
            (label, rank): _locate_hash_prefix(counts[label], rank)
            for label, rank in targets
        }
        while matches and shift:
            max_bucket_size = max(
                counts[label][prefix] for (label, _), (prefix, _) in matches.items()
            )
            n_bits = (
                shift
                if max_bucket_size <= _MAX_COLLECT_ROWS
                else min(shift, _BITS_PER_PASS)
            )
            prefixes = {prefix for prefix, _ in matches.values()}
            candidates_df = self._rows.where(F.shiftright("hash", shift).isin(prefixes))
            shift -= n_bits
            counts = self._count_prefixes(
                candidates_df, shift, MAX_CLASSES * len(prefixes)
            )
            for (label, rank), (parent, local_rank) in matches.items():
                children = {
                    prefix: size
                    for prefix, size in counts[label].items()
                    if prefix >> n_bits == parent
                }
                matches[label, rank] = _locate_hash_prefix(children, local_rank)
        if any(
            counts[label][hash_value] != local_rank
            for (label, _), (hash_value, local_rank) in matches.items()
        ):
            raise ValueError("an exact sample needs a unique key")
        return {target: hash_value for target, (hash_value, _) in matches.items()}

    @staticmethod
    def _count_prefixes(
        df: DataFrame, shift: int, max_ranges: int
    ) -> dict[Any, Counter]:
        histogram_df = df.groupBy("class", F.shiftright("hash", shift)).count()
        counts = defaultdict(Counter)
        for label, prefix, size in collect_bounded(
            histogram_df, max_ranges * 2**_BITS_PER_PASS, "hash ranges"
        ):
            counts[label][prefix] = size
        return counts


def _locate_hash_prefix(counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the hash prefix of the row at a one-based rank, and the row's rank within that prefix."""
    for prefix in sorted(counts):
        if rank <= counts[prefix]:
            return prefix, rank
        rank -= counts[prefix]
    raise RuntimeError("the table changed while it was being sampled")


def sample_n(df: DataFrame, n: int, key: str, seed: int = SEED) -> Column:
    """Return a mask selecting exactly ``n`` rows of ``df``, or all rows if it has fewer."""
    return RandomOrder(df, key, seed, "sample").first(lambda size: n)


def split_holdout(
    df: DataFrame, test_fraction: Share, key: str, seed: int = SEED
) -> Column:
    """Assign ``test_fraction`` of the rows, rounded up, to ``test`` and the rest to ``train``."""
    is_test = RandomOrder(df, key, seed, "holdout").first(
        lambda size: math.ceil(to_fraction(test_fraction) * size)
    )
    return F.when(is_test, "test").otherwise("train")


def split_stratified(
    df: DataFrame,
    label: str,
    test_fraction: Share,
    key: str,
    seed: int = SEED,
    rounding: Callable[[Fraction], int] = math.ceil,
) -> Column:
    """Split each class as in :func:`split_holdout`, preserving class proportions in both splits."""
    order = RandomOrder(df, key, seed, "stratified holdout", label)
    return F.when(
        order.first(lambda size: rounding(to_fraction(test_fraction) * size)), "test"
    ).otherwise("train")


def stratified_folds(
    df: DataFrame, label: str, n_folds: int, key: str, seed: int = SEED
) -> Column:
    """Assign zero-based fold numbers. Within each class, fold sizes differ by at most 1."""
    order = RandomOrder(df, key, seed, "folds", label)
    return order.part(
        lambda size: [size * fold // n_folds for fold in range(1, n_folds)]
    )


def balance_classes(
    df: DataFrame, label: str, key: str, per_class: int | None = None, seed: int = SEED
) -> Column:
    """Return a mask selecting ``per_class`` rows of each class, defaulting to the minority class size."""
    order = RandomOrder(df, key, seed, f"balance {per_class}", label)
    sample_size = minority_size(order.sizes) if per_class is None else per_class
    return order.first(lambda size: sample_size)


def undersample(
    df: DataFrame, label: str, key: str, ratio: Share = 0.35, seed: int = SEED
) -> Column:
    """Return a mask selecting all minority rows and up to ``floor(minority / ratio)`` rows of each larger class."""
    if not 0 < ratio <= 1:
        raise ValueError(
            "the ratio of minority to majority must be above 0 and at most 1"
        )
    order = RandomOrder(df, key, seed, "undersample", label)
    sample_size = math.floor(minority_size(order.sizes) / to_fraction(ratio))
    return order.first(lambda size: sample_size)


def class_sizes(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count of each class."""
    return dict(
        collect_bounded(
            df.groupBy(as_column(label)).count(), MAX_CLASSES, f"classes of {label}"
        )
    )


def minority_size(sizes: Mapping[Any, int]) -> int:
    """Return the size of the smallest class, or 0 if there is only one, since the minority is then absent."""
    return min(sizes.values()) if len(sizes) > 1 else 0
