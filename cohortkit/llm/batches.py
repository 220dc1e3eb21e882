"""Helpers for running NumPy code inside Spark tasks on chunks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cohortkit.llm.corpus import text_or_empty
from cohortkit.llm.words import counts_to_offsets, find_runs

CHUNK_BYTES = 2**19

# Avoid buckets so small that task startup overhead outweighs the work.
_MIN_FILL_RATIO = 1 / 32

Columns = Mapping[str, Any]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous chunks. Each chunk's total size, excluding its last item, is less than ``limit``."""
    starts, _ = find_runs(counts_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and UTF-8 encoded texts for each chunk of about ``limit`` bytes. Texts are never split."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for row_slice in chunk_slices(pc.binary_length(binary).to_numpy() + 1, limit):
        yield row_slice, binary[row_slice].to_pylist()


def apply_text_udf(func: Callable[[list[bytes]], Any], result_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF, producing one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for _, chunk in text_chunks(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser doesn't copy it into filters and evaluate it twice.
    return F.arrow_udf(process_texts, spark_type).asNondeterministic()(text_or_empty())


def map_texts(
    docs: DataFrame,
    func: Callable[[np.ndarray, list[bytes]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over the ids and texts of each chunk of documents, skipping documents with a null id.

    Columns in ``schema`` that ``func`` doesn't return are filled with null.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row_slice, texts in text_chunks(batch["text"], chunk_bytes):
                for columns in func(ids[row_slice], texts):
                    yield from _to_arrow_table(columns, arrow_schema).to_batches()

    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return input_df.where("doc_id IS NOT NULL").mapInArrow(process_batches, schema)


def map_buckets(
    df: DataFrame, num_buckets: int, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Repartition by ``bucket``, an integer less than ``num_buckets``, and apply ``func`` to each bucket.

    Buckets are assigned to partitions round-robin, which causes less skew than hashing. Callers must keep them small.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _to_arrow_table(func(bucket), arrow_schema)

    num_partitions = min(num_buckets, shuffle_width(df.sparkSession))
    partitioned_df = df.withColumn(
        "bucket", F.col("bucket").cast("int")
    ).repartitionById(num_partitions, "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def map_local_buckets(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_buckets`, but without a shuffle. Each ``bucket`` must already be in a single partition."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.slice(*run)
            for batch in batches
            for run in zip(*find_runs(batch["bucket"].to_numpy()))
        )
        for _, bucket in groupby(parts, key=lambda part: part["bucket"][0].as_py()):
            yield from _to_arrow_table(
                func(pa.Table.from_batches(bucket)), arrow_schema
            ).to_batches()

    return df.sortWithinPartitions("bucket").mapInArrow(process_batches, schema)


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a bucket count that limits buckets to about ``bucket_size`` and divides evenly across partitions."""
    num_partitions = min(
        shuffle_width(spark),
        math.ceil((total_size + 1) / (bucket_size * _MIN_FILL_RATIO)),
    )
    return num_partitions * math.ceil((total_size + 1) / (bucket_size * num_partitions))


def shuffle_width(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    table = pa.table(dict(columns))
    arrays = [
        table[name] if name in columns else pa.nulls(table.num_rows)
        for name in schema.names
    ]
    return pa.table(arrays, schema.names).cast(schema)
