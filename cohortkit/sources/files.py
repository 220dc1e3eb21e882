"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A path on local disk, HDFS or an object store. No method deletes or overwrites data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def touch(self) -> None:
        """Create an empty marker file at the path."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def signature(self) -> str:
        """Hash the path, size and modification time of every file under this path, to detect rewritten files."""
        fs, path = self._resolve()
        listing, files = fs.listFiles(path, True), []
        while listing.hasNext():
            status = listing.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
