"""Hadoop file system helpers for small files such as manifests, previews and markers."""

from __future__ import annotations

import uuid
from collections.abc import Container

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on the cluster's file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, so that non-Spark clients resolve the same directory."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Never overwrites an existing file."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class HadoopTempDirectory(HadoopDirectory):
    """A uniquely named directory under `parent`. Only these directories are ever deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "", suffix: str = ""
    ) -> None:
        self.name = "-".join(filter(None, [prefix, uuid.uuid4().hex, suffix]))
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_files(self, names: Container[str]) -> None:
        """Delete the files directly under this directory whose names are in `names`."""
        for name in self.names():
            if name in names:
                self._fs.delete(self._child(name), False)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._fs.deleteOnExit(self._root)
