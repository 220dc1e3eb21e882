"""Versioned storage for a job's tables, CSV exports, reports, models and resumable stages."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortkit.runtime import map_concurrently
from cohortkit.session import ensure_checkpoint_dir
from cohortkit.sources.delimited import write_csv
from cohortkit.sources.files import StoragePath

logger = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v\d{6}")


class Workspace:
    """Named outputs under one root, stored as ``<root>/<name>/v000001``, ``v000002`` and so on.

    Each write creates a new version and adds a completion marker on success. Readers use the latest
    complete version, so a rerun replaces an output atomically and a failed run leaves the previous
    version current. Versions are never deleted. Only one run at a time may write to a root.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use ``root``, or a new directory under ``spark.checkpoint.dir`` if none is given."""
        self.spark = spark
        self.root = str(
            root or f"{ensure_checkpoint_dir(spark)}/cohortkit/{uuid.uuid4().hex}"
        )

    def location(self, name: str) -> str | None:
        """Return the path of an output's latest complete version, or ``None`` if there is none."""
        complete = (
            version
            for version in reversed(self._versions(name))
            if (version / _COMPLETE).exists()
        )
        return next((version.path for version in complete), None)

    def publish(self, name: str, write: Callable[[str], Any]) -> str:
        """Call ``write`` with a new version's path, mark the version complete and return the path."""
        versions = self._versions(name)
        version_number = int(versions[-1].path[-6:]) + 1 if versions else 1
        version = StoragePath(self.spark, self.root) / name / f"v{version_number:06d}"
        write(version.path)
        (version / _COMPLETE).touch()
        logger.info("wrote %s", version.path)
        return version.path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so downstream steps don't recompute it."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of a table."""
        path = self.location(name)
        if path is None:
            raise FileNotFoundError(f"{self.root} holds no complete {name}")
        return self.spark.read.parquet(path)

    def stage(
        self, name: str, depends_on: Any, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse a completed stage with the same ``depends_on``, or build and save it."""
        stage = stage_name(name, depends_on)
        if path := self.location(stage):
            logger.info("resuming from %s", path)
            return self.read(stage)
        return self.save(stage, build())

    def export(self, name: str, df: DataFrame, **options: Any) -> str:
        """Write ``df`` as CSV with a header, passing ``options`` to :func:`write_csv`."""
        return self.publish(name, lambda path: write_csv(df, path, **options))

    def report(self, **reports: DataFrame | Callable[[], DataFrame]) -> None:
        """Write summary tables concurrently as CSV under ``reports/``.

        Pass a callable for any table whose construction triggers Spark jobs.
        """

        def write_report(name: str) -> None:
            table = reports[name]
            self.export(
                f"reports/{name}", table if isinstance(table, DataFrame) else table()
            )

        map_concurrently(self.spark, write_report, reports)

    def _versions(self, name: str) -> list[StoragePath]:
        output_dir = StoragePath(self.spark, self.root) / name
        return [
            output_dir / entry
            for entry in output_dir.names()
            if _VERSION_PATTERN.fullmatch(entry)
        ]


def stage_name(name: str, depends_on: Any) -> str:
    """Return a stage's output name, including a hash of ``depends_on`` so stale results are not reused."""
    return f"stages/{name}-{hashlib.sha256(repr(depends_on).encode()).hexdigest()[:16]}"
