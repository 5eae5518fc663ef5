"""Small-file I/O and directory listing on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def locate(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.locate(name))

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """List the names of a subdirectory's immediate children."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        ]

    def matching(self, pattern: str) -> list[str]:
        """List the names matching a glob, including hidden files that a Spark scan would skip."""
        statuses = self._system.globStatus(self._at(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(self.locate(name))
