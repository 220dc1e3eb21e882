"""Job execution helpers: checkpointing to truncate lineage, bounded collects and concurrent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.session import ensure_checkpoint_dir

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
MIN_TASK_ROWS = 4_000
FULL_TASK_ROWS = 100_000
SMALL_FIT_TASKS = 8


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}, found more")
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted values, with a size known to the optimiser."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(spark: SparkSession, rows: int, concurrent_jobs: int = 1) -> int:
    """Return the number of tasks to use for CPU-bound work, such as pairwise point comparisons.

    Adaptive query execution sizes partitions by bytes, so it would run such work on only a few cores. This count grows
    with the rows, first to use the job's share of the cores and then up to ``spark.sql.shuffle.partitions``.
    """
    tasks_by_cores = min(
        spark.sparkContext.defaultParallelism / concurrent_jobs, rows / MIN_TASK_ROWS
    )
    tasks_by_size = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows / FULL_TASK_ROWS
    )
    return math.ceil(max(tasks_by_cores, tasks_by_size, 1))


def fit_task_count(rows: int, concurrent_fits: int = 1) -> int:
    """Return the number of tasks to use for fitting a model.

    MLlib's random sampling depends on partitioning, so the count ignores cluster size to keep fits reproducible.
    """
    return math.ceil(
        max(
            min(SMALL_FIT_TASKS / concurrent_fits, rows / MIN_TASK_ROWS),
            rows / FULL_TASK_ROWS,
            1,
        )
    )


def model_memory(spark: SparkSession) -> int:
    """Return the maximum size in bytes of the driver JVM heap, which must hold MLlib's models."""
    return spark._jvm.Runtime.getRuntime().maxMemory()


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark action per item concurrently, so short stages can use cores that other jobs leave idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
