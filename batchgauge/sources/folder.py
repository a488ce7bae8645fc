"""Small-file I/O and directory listing on any file system configured for Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(self._path_type(path))

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves consistently across machines and libraries."""
        return self._root.toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, fetched as one string to avoid a JVM call per path."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{self._root.toString()}/")[1:])

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` instead of overwriting an existing file."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def set_modified(self, name: str, epoch_seconds: float) -> None:
        """Set a file's modification time, which determines its processing order in a streaming file source."""
        self._files.setTimes(self._path(name), round(1000 * epoch_seconds), -1)

    def _path(self, name: str):
        return self._path_type(self._root, name)
