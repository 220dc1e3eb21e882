"""Packed shuffle that partitions billions of small entries into buckets, with many entries per row.

With one row per shingle or window, row overhead would exceed the data size. Instead, each task packs its entries for a
destination into a block, stored as one compressed row. Packing is only efficient with few destinations, so above
:data:`FAN_OUT` buckets, blocks are routed to tasks, which partition the entries into buckets locally. If the task count
also exceeds that limit, blocks are first routed to groups of tasks and repacked there for the next stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from enum import Enum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import (
    Columns,
    map_buckets,
    map_local_buckets,
    map_texts,
    chunk_slices,
    shuffle_width,
)
from cohortkit.llm.words import counts_to_offsets, find_runs

FAN_OUT = 4_096
PACK_BATCH_SIZE = 2**22


class ColumnEncoding(Enum):
    """Encoding of a packed column: raw 32-bit hashes, delta-encoded 64-bit integers or newline-delimited strings."""

    HASHES, NUMBERS, LINES = range(3)

    def pack(
        self, values: np.ndarray | pa.Array, offsets: np.ndarray
    ) -> Iterable[bytes]:
        """Serialise the values between consecutive offsets in a byte layout that compresses well."""
        if self is ColumnEncoding.LINES:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets.astype(np.int32), values), b"\n"
            ).to_pylist()
        if self is ColumnEncoding.NUMBERS:
            deltas = np.diff(values, prepend=0)
            deltas[offsets[:-1]] = values[offsets[:-1]]
            values = deltas.view(np.uint8).reshape(-1, 8)
        return (
            values[start:stop].T.tobytes() for start, stop in pairwise(offsets.tolist())
        )

    def unpack(self, buffers: Iterable[bytes]) -> np.ndarray | pa.Array:
        """Decode and concatenate the values from multiple blocks."""
        if self is ColumnEncoding.LINES:
            return pa.array(b"\n".join(buffers).split(b"\n"), pa.binary())
        if self is ColumnEncoding.HASHES:
            return np.frombuffer(b"".join(buffers), np.uint32)
        byte_planes = (
            np.frombuffer(buffer, np.uint8).reshape(8, -1) for buffer in buffers
        )
        return np.concatenate(
            [planes.T.copy().view(np.int64).cumsum() for planes in byte_planes]
        )


def pack(
    bucket_ids: np.ndarray, entries: Columns, encodings: Mapping[str, ColumnEncoding]
) -> Columns:
    """Pack entries into one compressed block per non-empty bucket, preserving their order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(bucket_ids[order])
    compress = zstandard.ZstdCompressor(1).compress
    blocks = {"bucket": bucket_ids[order[starts]]}
    for name, encoding in encodings.items():
        blocks[name] = pa.array(
            map(
                compress,
                encoding.pack(entries[name].take(order), counts_to_offsets(counts)),
            ),
            pa.binary(),
        )
    return blocks


def unpack(
    blocks: pa.Table | pa.RecordBatch, encodings: Mapping[str, ColumnEncoding]
) -> Columns:
    """Decompress and decode blocks into columns of entries."""
    decompress = zstandard.ZstdDecompressor().decompress
    return {
        name: encoding.unpack(map(decompress, blocks[name].to_pylist()))
        for name, encoding in encodings.items()
    }


def shuffle_packed(
    docs: DataFrame,
    map_fn: Callable[[np.ndarray, list[bytes]], Iterable[Columns]],
    encodings: Mapping[str, ColumnEncoding],
    num_buckets: int,
    reduce_fn: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle entries into buckets and return the rows produced by applying ``reduce_fn`` to each bucket.

    ``map_fn`` generates entries from the IDs and texts of a chunk of documents. Its output must contain the columns in
    ``encodings`` and a partitioning hash named ``route``. Entries with the same ``route`` go to the same bucket.
    """
    num_tasks = shuffle_width(docs.sparkSession)
    buckets_per_task = math.ceil(num_buckets / num_tasks)
    route_by_task = num_buckets > FAN_OUT and buckets_per_task > 1
    # Number of buckets covered by one block at each stage, from the last stage to the first.
    spans = [1, buckets_per_task] if route_by_task else [1]
    while spans[-1] * FAN_OUT < num_buckets:
        spans.append(spans[-1] * FAN_OUT)

    def stage_encodings(span: int) -> Mapping[str, ColumnEncoding]:
        return (
            {**encodings, "destination": ColumnEncoding.NUMBERS}
            if span > 1
            else encodings
        )

    def stage_schema(span: int) -> str:
        return ", ".join(
            ["bucket bigint", *(f"{name} binary" for name in stage_encodings(span))]
        )

    def map_and_pack(ids: np.ndarray, texts: list[bytes]) -> Iterator[Columns]:
        for entries in map_fn(ids, texts):
            destination = entries["route"] % num_buckets
            yield pack(
                destination // spans[-1],
                {**entries, "destination": destination},
                stage_encodings(spans[-1]),
            )

    def shuffle_and_repack(
        blocks_df: DataFrame, span: int, next_span: int
    ) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_slices(
                    sum(pc.binary_length(batch[name]).to_numpy() for name in encodings),
                    PACK_BATCH_SIZE,
                ):
                    entries = unpack(batch[chunk], stage_encodings(span))
                    yield pa.record_batch(
                        pack(
                            entries["destination"] // next_span,
                            entries,
                            stage_encodings(next_span),
                        )
                    )

        # Distribute each bucket group across all the tasks assigned to it.
        tasks_per_group = span // buckets_per_task
        task_id = (
            F.col("bucket") * tasks_per_group + F.spark_partition_id() % tasks_per_group
        ).cast("int")
        shuffled_df = (
            blocks_df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions("bucket")
        )
        return shuffled_df.mapInArrow(repack, stage_schema(next_span))

    def reduce_bucket(blocks: pa.Table) -> Columns:
        return reduce_fn(unpack(blocks, encodings))

    # Sort so that a retried task sees the same chunks; otherwise some entries could be routed differently.
    sorted_df = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    df = map_texts(sorted_df, map_and_pack, stage_schema(spans[-1]), PACK_BATCH_SIZE)
    for span, next_span in pairwise(reversed(spans)):
        df = shuffle_and_repack(df, span, next_span)
    return (
        map_local_buckets(df, reduce_bucket, schema)
        if route_by_task
        else map_buckets(df, num_buckets, reduce_bucket, schema)
    )
