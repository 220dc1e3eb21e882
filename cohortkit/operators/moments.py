"""Full-table aggregates for computing statistics and fitting small models.

Rows stay on the executors. The size of the collected results depends on the column count, never the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import quoted
from cohortkit.operators.blocks import serialize_arrays, unpack
from cohortkit.operators.reshape import melt
from cohortkit.runtime import materialize

BlockAggregator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ColumnStats:
    """Count, mean, population standard deviation, min and max of a column's non-null values; ``None`` if undefined."""

    records: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None

    @property
    def is_constant(self) -> bool:
        """Whether the column has at most one distinct non-null value."""
        return self.low == self.high


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Summarise numeric columns in one pass. Constant columns get an exact mean and a standard deviation of 0."""
    agg_exprs = (
        agg_fn("value") for agg_fn in (F.count, F.avg, F.stddev_pop, F.min, F.max)
    )
    stats = dict.fromkeys(columns, ColumnStats(0, None, None, None, None))
    for name, count, mean, stddev, min_value, max_value in (
        melt(df, columns).groupBy("feature").agg(*agg_exprs).collect()
    ):
        if count and min_value == max_value:
            mean, stddev = min_value, 0.0
        stats[name] = ColumnStats(count, mean, stddev, min_value, max_value)
    return stats


def sum_blocks(
    df: DataFrame, columns: Sequence[str], aggregator: BlockAggregator
) -> np.ndarray:
    """Sum ``aggregator(block)`` over all row blocks. Each block is a matrix of doubles with nulls as NaN.

    Intended for sums of outer products, where one matrix product replaces hundreds of SQL aggregates.
    Each task sums the blocks in its partition, and Spark combines the partial sums.
    """
    return _sum_matrices(
        _as_doubles(df, columns),
        lambda batch: [_batch_to_matrix(batch)],
        len(columns),
        aggregator,
    )


def make_cached_block_aggregator(
    df: DataFrame, columns: Sequence[str]
) -> Callable[[BlockAggregator], np.ndarray]:
    """Return a :func:`sum_blocks` equivalent for repeated passes. Rows are converted to matrices once and cached."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"matrix": [serialize_arrays([_batch_to_matrix(batch)])]})
            for batch in batches
        )

    def read_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (unpack(matrix.as_py())[0] for matrix in batch["matrix"])

    cached_blocks = materialize(
        _as_doubles(df, columns).mapInArrow(serialize_batches, "matrix binary")
    )
    return lambda aggregator: _sum_matrices(
        cached_blocks, read_blocks, len(columns), aggregator
    )


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns))
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )


def _sum_matrices(
    df: DataFrame,
    read_blocks: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_columns: int,
    aggregator: BlockAggregator,
) -> np.ndarray:
    total = np.array(aggregator(np.empty((0, num_columns))), dtype=float)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.ravel(
            sum(aggregator(block) for batch in batches for block in read_blocks(batch))
        ).astype(float)
        yield pa.record_batch({"slot": np.arange(len(values)), "value": values})

    partial_sums = df.mapInArrow(aggregate_partition, "slot bigint, value double")
    for index, value in partial_sums.groupBy("slot").agg(F.sum("value")).collect():
        total.flat[index] += value
    return total


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred cross products of columns with nulls filled."""

    columns: tuple[str, ...]
    records: int
    means: np.ndarray
    centred: np.ndarray

    @property
    def raw(self) -> np.ndarray:
        """The uncentred cross products."""
        return self.centred + self.records * np.outer(self.means, self.means)

    def subset(self, columns: Sequence[str]) -> Moments:
        """Return the moments for a subset of the columns without rescanning the data."""
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.records,
            self.means[indices],
            self.centred[np.ix_(indices, indices)],
        )


def cross_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the columns, treating nulls as 0.

    The first row is subtracted from every row. This preserves precision for columns far from zero and
    makes a constant column's products exactly 0, without an extra pass to compute the means.
    """
    first_row = df.selectExpr(
        *(f"double({quoted(name)})" for name in columns)
    ).first() or [0.0] * len(columns)
    shift = np.array([value or 0.0 for value in first_row])

    def compute_cross_products(block: np.ndarray) -> np.ndarray:
        shifted = np.column_stack([np.ones(len(block)), np.nan_to_num(block) - shift])
        return shifted.T @ shifted

    sums = sum_blocks(df, columns, compute_cross_products)
    row_count = int(sums[0, 0])
    offset = sums[0, 1:] / max(row_count, 1)
    return Moments(
        tuple(columns),
        row_count,
        shift + offset,
        sums[1:, 1:] - row_count * np.outer(offset, offset),
    )
