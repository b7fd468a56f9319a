"""File operations missing from the DataFrame API, for any file system that Spark can resolve."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TemporaryFolder:
    """A temporary folder created by this run. These are the only paths that this module can delete."""

    path: str
    remove: Callable[[], object]


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """The sorted names directly inside a folder; none if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a uniquely named folder under `parent`. It is deleted on application exit unless removed earlier."""
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        hadoop_path = self._path(path)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)
        return TemporaryFolder(path, remove=lambda: self._fs.delete(hadoop_path, True))

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
