"""Stream files from a directory and upsert them into a table with one current row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators.ranking import top_k_per_group
from cohortkit.session import unless_set
from cohortkit.sources.files import StoragePath
from cohortkit.sources.tables import SCHEMAS
from cohortkit.sources.workspace import Workspace

SNAPSHOT_INTERVAL = 20

# Feeds accept arbitrarily late rows, so keep streaming state on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


class UpsertTable:
    """A Parquet-backed table that supports streaming upserts by key.

    Each batch writes only its changed rows, so its cost doesn't grow with the table. Every ``snapshot_every``
    batches, changes are compacted into a snapshot; older directories are then no longer read and may be expired.
    A replayed batch supersedes its previous attempt.
    """

    def __init__(
        self,
        workspace: Workspace,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.workspace = workspace
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def follow(
        self,
        updates: DataFrame,
        interval: str | None = None,
        changes: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch, first transforming it with ``changes`` if given.

        The query resumes from its checkpoint and triggers every ``interval``. Without an interval, it processes
        all available files and stops.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(changes(batch_df) if changes else batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            updates.writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
            .trigger(**trigger)
        )
        with unless_set(updates.sparkSession, STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.workspace.root}/progress")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write one batch's inserted and updated rows, and a snapshot if one is due."""
        self.workspace.save(
            f"changes/{batch_id:012d}",
            updates.withColumn("_batch", F.lit(batch_id).cast("bigint")),
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self.workspace.save(f"snapshots/{batch_id:012d}", self._newest_rows())

    def read(self) -> DataFrame:
        """Read the table as of the last complete batch."""
        return self._newest_rows().drop("_batch")

    def _newest_rows(self) -> DataFrame:
        root = StoragePath(self.workspace.spark, self.workspace.root)
        locate = self.workspace.location
        snapshot = next(
            (
                name
                for name in reversed((root / "snapshots").names())
                if locate(f"snapshots/{name}")
            ),
            "",
        )
        deltas = (
            f"changes/{name}" for name in (root / "changes").names() if name > snapshot
        )
        paths = [
            path for path in map(locate, [f"snapshots/{snapshot}", *deltas]) if path
        ]
        if not paths:
            raise FileNotFoundError(f"{root.path} holds no complete batch yet")
        df = self.workspace.spark.read.parquet(*paths)
        return top_k_per_group(df, self.keys, [F.desc("_batch")], 1, "_rank").drop(
            "_rank"
        )
