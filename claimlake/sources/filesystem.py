"""File utilities for any Hadoop-compatible filesystem, such as HDFS or object storage."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def matching_names(self) -> list[str]:
        """Expand the path as a glob and return the matching file and folder names."""
        return [
            match.getPath().getName()
            for match in self._storage.globStatus(self._path) or ()
        ]

    def set_modified(self, epoch_seconds: float) -> None:
        self._storage.setTimes(self._path, int(1000 * epoch_seconds), -1)

    def read_text(self) -> str:
        with closing(self._storage.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, content: str) -> bool:
        """Create the file by renaming a temp file, so readers never see a partial write.

        Returns False if the file already exists.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(bytearray(content.encode()))
        return not self.exists() and self._storage.rename(temp_path, self._path)


class TempFolder(HadoopPath):
    """A randomly named folder owned by this process. No other kind of path may be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self._storage.mkdirs(self._path)

    def remove(self) -> None:
        self._storage.cancelDeleteOnExit(self._path)
        self._storage.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        self._storage.delete(self._path.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._path)
