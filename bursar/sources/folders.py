"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. All `name` arguments are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def stamp(self, name: str) -> str:
        """Return a signature of the path, size and modification time, for detecting changes to an entry."""
        path = self._locate(name)
        size = self._files.getContentSummary(path).getLength()
        return f"{self.path(name)} {size} {self._files.getFileStatus(path).getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.path(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
