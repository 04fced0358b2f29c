"""Manage small text files and subdirectories through Spark's configured Hadoop file system."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory of write-once text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_subfolders: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(self.path, name)

    def absolute(self, paths: Iterable[str]) -> list[str]:
        """Return fully qualified URIs, resolving paths without a scheme relative to this directory."""
        base_uri = self._files.makeQualified(self._hadoop_path(self.path)).toString()
        return [path if ":" in path else f"{base_uri}/{path}" for path in paths]

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, prefix: str) -> str:
        """Allocate a unique subdirectory name for Spark to write to."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_subfolders.add(name)
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a subdirectory only if this instance allocated it. Return whether it was deleted."""
        return name in self._own_subfolders and self._files.delete(
            self._child(name), True
        )
