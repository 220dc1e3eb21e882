"""Spark session defaults and shared checkpoint directory setup."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Skip whole-stage codegen for wide projections whose generated methods are too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many short queries. Disable class loader isolation so they can share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # MLlib's shuffles and all checkpoints go through the serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("cohortkit").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session, and unset them on exit."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a shared directory is configured for ``DataFrame.checkpoint`` and return its path.

    Uses ``spark.checkpoint.dir``, or else the context's current checkpoint directory. Only local mode
    falls back to a temporary directory, because on a cluster a node-local directory would lose data.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = context.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not checkpoint_dir:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cohortkit-")
        if not current_dir:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
