"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from cohortkit.runtime import local_frame
from cohortkit.session import CHECKPOINT_SETTING, build_session
from cohortkit.sources.workspace import Workspace
from tests.tables import write_dirty_copy, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with partition coalescing disabled, so even tiny inputs span multiple tasks."""
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny queries, so skip checksum files and limit query plan history.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root) -> str:
    """Return the directory of the 1,000-person sample dataset."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_root, tmp_path_factory) -> str:
    """Copy the smallest sample, adding nulls, duplicates, malformed text and hot keys covering a third of the rows."""
    return write_dirty_copy(sample_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes source tables to a temporary directory from rows given as dictionaries."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    """Create an empty workspace."""
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column expression over values loaded into column ``x``."""

    def evaluate_expression(expression, values, dtype="string"):
        return [
            row[0]
            for row in frame([(value,) for value in values], f"x {dtype}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression
