"""Shared test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from cohortkit.sources.tables import SCHEMAS
from cohortkit.sources.workspace import Workspace

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a source table into a pandas DataFrame."""
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def to_indexed_pandas(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``key_columns``, raising on duplicate keys."""
    return (
        df.toPandas().set_index(list(key_columns), verify_integrity=True).sort_index()
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    rel: float = 1e-9,
) -> None:
    """Assert that rows match regardless of order, comparing floats with relative tolerance ``rel``."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(map(tuple, actual))
    )
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(a, b, rel) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of a DuckDB query over the same tables."""
    expected = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {list(zip(expected.columns, types))}"
    assert_rows_equal(df, expected.fetchall())


def read_csv_output(
    workspace: Workspace, name: str, subdir: str = "", **options
) -> pd.DataFrame:
    """Read a CSV output, or one of its subdirectories, in filename order as a downstream consumer would."""
    files = sorted((Path(workspace.location(name)) / subdir).rglob("*.csv"))
    parts = [pd.read_csv(file, **options) for file in files]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_report(workspace: Workspace, name: str) -> pd.DataFrame:
    """Read a job report into a pandas DataFrame."""
    return read_csv_output(workspace, f"reports/{name}")


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left, right, rel: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=rel, abs_tol=1e-9)
    return left == right


@contextmanager
def counted_jobs(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def collect_shuffle_metrics(df: DataFrame) -> list[dict[str, int]]:
    """Run a query and return ``rows``, ``bytes`` and ``largest`` (max partition size in bytes) for each shuffle."""

    def walk_plan(node) -> Iterator[dict[str, int]]:
        if node.nodeName() == "ShuffleQueryStage":
            sizes = list(node.mapStats().get().bytesByPartitionId())
            rows = node.getRuntimeStatistics().rowCount().get()
            yield {"rows": int(str(rows)), "bytes": sum(sizes), "largest": max(sizes)}
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))
