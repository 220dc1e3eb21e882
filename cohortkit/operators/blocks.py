"""DataFrames that store one block of NumPy arrays per row, for iterative algorithms that rescan the same data."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 100_000

_VALUES_PER_TASK = 4_000_000
_SCHEMA = "key bigint, part bigint, arrays binary"

Block = tuple[int, int, Sequence[np.ndarray]]


def to_blocks(
    numbers: DataFrame, convert: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> DataFrame:
    """Pack consecutive rows into blocks of about :data:`BLOCK_ROWS` rows, each keyed by its first id.

    The first column is the id. ``convert`` receives the others as a matrix of shape ``(num_columns, num_rows)``.
    """

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, *columns = pa.Table.from_batches(batches).columns
        return _to_record_batch(
            ids[0].as_py(),
            0,
            convert(np.stack([column.to_numpy() for column in columns])),
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= BLOCK_ROWS:
                yield build_block(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield build_block(buffer)

    return numbers.mapInArrow(pack_partition, _SCHEMA)


def map_blocks(
    blocks: DataFrame, func: Callable[[Iterator[Block]], Iterable[Block]]
) -> DataFrame:
    """Stream each partition's blocks through ``func``."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for block in func(
            (key.as_py(), part.as_py(), unpack(arrays.as_py()))
            for key, part, arrays in rows
        ):
            yield _to_record_batch(*block)

    return blocks.mapInArrow(map_partition, _SCHEMA)


def repartition_blocks(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition blocks by ``key`` and sort each partition by ``key`` and ``part``."""
    return blocks.repartition(num_partitions, "key").sortWithinPartitions("key", "part")


def cache_blocks(blocks: DataFrame, values: int) -> RDD[list[np.ndarray]]:
    """Cache the deserialized blocks as an RDD to avoid query planning overhead on short passes.

    Task startup is costly too, so coalesce based on ``values`` (the total value count), to at most one task per core.
    """
    num_partitions = min(
        math.ceil(values / _VALUES_PER_TASK),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        blocks.coalesce(num_partitions)
        .rdd.map(lambda row: unpack(row.arrays))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize a block's arrays."""
    stream, arrays = io.BytesIO(payload), []
    while stream.tell() < len(payload):
        arrays.append(np.load(stream))
    return arrays


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays as concatenated records in NumPy's ``.npy`` format."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def _to_record_batch(
    key: int, part: int, arrays: Sequence[np.ndarray]
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"key": [int(key)], "part": [int(part)], "arrays": [serialize_arrays(arrays)]}
    )
