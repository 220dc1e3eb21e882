"""Shuffle rows into size-balanced shards using histogram sort (Kale and Krishnan, 1993) and only DataFrame functions.

Each row gets a pseudo-random sort key. Each iteration aggregates exact byte and row counts between candidate boundaries
across all partitions, then adds probes wherever a boundary is still outside the tolerance. Only these counts are
collected to the driver. The rows are shuffled once, in key ranges (slices) small enough for one task each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import unnest_columns, nest_columns, text_or_empty
from cohortkit.runtime import materialize

SLICES_PER_TASK = 4
MIN_SLICE_BYTES = 2**16
PROBES_PER_CELL = 16

_GROUP_BITS, _ROW_BITS = 42, 20


def text_size() -> Column:
    """Return the text length in UTF-8 bytes (0 for null), plus one byte for a separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    *,
    tolerance: float = 0.002,
    size: Column | None = None,
    group: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index within the shard.

    Each boundary is within ``tolerance`` times the shard size of its target offset, or within half the largest row.
    ``size`` defaults to :func:`text_size` and is clamped to at least 1. Rows in the same ``group`` (by default, the
    document id) get adjacent slots and are split across shards only when needed to meet a boundary.

    The result is deterministic for the given data and seed. Every row gets a unique slot; rows with the same group and
    id (including null) always share a shard. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    group_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id" if group is None else group), 64 - _GROUP_BITS
    )
    key = F.shiftleft(group_hash, _ROW_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - _ROW_BITS
    )
    size = F.greatest((text_size() if size is None else size).cast("bigint"), F.lit(1))
    keyed_df = nest_columns(docs, key=key, size=size, doc_id=F.col("doc_id"))

    slices = _slices(materialize(keyed_df.select("key", "size")), shards, tolerance)
    keyed_df = keyed_df.withColumn(
        "slice", _interval_index([key_range.first_key for key_range in slices])
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("slice").orderBy("key", "doc_id", "size")
        )
        - 1
    )
    return unnest_columns(
        keyed_df,
        shard=F.get(
            _array_literal([key_range.shard for key_range in slices]), "slice"
        ).cast("int"),
        slot=F.get(
            _array_literal([key_range.first_slot for key_range in slices]), "slice"
        )
        + row_index,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with each file sorted by ``slot``. ``path`` must not already exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _KeyRange:
    """A slice of the key space, from ``first_key`` up to the first key of the next slice."""

    first_key: int
    shard: int
    first_slot: int


def _slices(keys: DataFrame, shards: int, tolerance: float) -> list[_KeyRange]:
    """Split the key space at the shard boundaries, then subdivide each shard into task-sized slices."""
    cells, slice_bytes = _build_key_histogram(keys, shards, tolerance)
    split_points = _choose_split_points(cells, shards, tolerance)
    slices = [_KeyRange(0, 0, 0)]
    slot = 0
    current_bytes = 0
    for cell_index, cell in enumerate(cells):
        shard = bisect_left(split_points, cell_index + 1)
        if shard != slices[-1].shard:
            slot = 0
        if shard != slices[-1].shard or current_bytes + cell.bytes > slice_bytes:
            slices.append(_KeyRange(cell.first_key, shard, slot))
            current_bytes = 0
        slot = slot + cell.rows
        current_bytes = current_bytes + cell.bytes
    return slices


def _build_key_histogram(
    keys: DataFrame, shards: int, tolerance: float
) -> tuple[list[Row], float]:
    """Return the histogram cells in key order and the target slice size in bytes.

    Cells are refined until every target boundary has an edge nearby and no cell exceeds the slice size. The cell count
    scales with the number of shards and shuffle partitions, not with the number of rows.
    """
    num_slices = SLICES_PER_TASK * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = _probe_boundaries(
        0,
        2 ** (_GROUP_BITS + _ROW_BITS) - 1,
        max(2 * num_slices, 8 * PROBES_PER_CELL * shards),
    ) | {0}
    aggregations = [
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    ]
    while True:
        cells = sorted(
            keys.groupBy(_interval_index(sorted(probes)).alias("cell"))
            .agg(*aggregations)
            .collect()
        )
        byte_offsets = [0, *accumulate(cell.bytes for cell in cells)]
        shard_bytes, slice_bytes = byte_offsets[-1] / shards, max(
            byte_offsets[-1] / num_slices, MIN_SLICE_BYTES
        )
        cells_to_refine = {
            bisect_left(byte_offsets, shard_bytes * shard) - 1
            for shard in range(1, shards)
            if abs(
                byte_offsets[_nearest_index(byte_offsets, shard_bytes * shard)]
                - shard_bytes * shard
            )
            > tolerance * shard_bytes
        }
        new_probes = {
            probe
            for cell_index, cell in enumerate(cells)
            if cell_index in cells_to_refine or cell.bytes > slice_bytes
            for probe in _probe_boundaries(
                cell.first_key,
                cell.last_key,
                PROBES_PER_CELL + int(2 * cell.bytes / slice_bytes),
            )
        }
        if not new_probes:
            return cells, slice_bytes
        probes |= new_probes


def _choose_split_points(
    cells: Sequence[Row], shards: int, tolerance: float
) -> list[int]:
    """Return the starting cell index of each shard after the first, preferring group boundaries within tolerance."""
    byte_offsets = [0, *accumulate(cell.bytes for cell in cells)]
    max_error = max(
        [tolerance * byte_offsets[-1] / shards, *(cell.largest / 2 for cell in cells)]
    )
    group_changes = [
        (left.last_key ^ right.first_key) >> _ROW_BITS
        for left, right in pairwise(cells)
    ]
    group_boundaries = list(compress(byte_offsets, [True, *group_changes, True]))
    split_points = []
    for shard in range(1, shards):
        target = byte_offsets[-1] * shard / shards
        boundary = group_boundaries[_nearest_index(group_boundaries, target)]
        split_points.append(
            _nearest_index(
                byte_offsets,
                boundary if abs(boundary - target) <= max_error else target,
            )
        )
    return sorted(split_points)


def _probe_boundaries(first_key: int, last_key: int, num_parts: int) -> set[int]:
    """Return evenly spaced boundaries for a key range, aligned to groups unless the range lies within one group."""
    unit = 2**_ROW_BITS if first_key >> _ROW_BITS != last_key >> _ROW_BITS else 1
    first, last = first_key // unit, last_key // unit
    step = (last - first) // num_parts + 1
    return {index * unit for index in range(first + step, last + 1, step)}


def _nearest_index(offsets: Sequence[int], target: float) -> int:
    upper = min(bisect_left(offsets, target), len(offsets) - 1)
    return (
        upper - 1
        if upper and target - offsets[upper - 1] < offsets[upper] - target
        else upper
    )


def _interval_index(boundaries: Sequence[int]) -> Column:
    """Binary search the sorted boundaries for the index of the last one that is less than or equal to ``key``."""
    sorted_keys = _array_literal(boundaries)
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_keys, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(numbers: Sequence[int]) -> Column:
    """Build an array literal from a string, which reaches the JVM in one call and is constant-folded by Catalyst."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")
