"""Utilities for small files and directories on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, so it is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. An existing ``target`` is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"cannot move {source} to {target}")
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def new_folder(self, parent: str, prefix: str, keep: bool = True) -> Iterator[str]:
        """Create a uniquely named directory. It is deleted on exit if the block raises or ``keep`` is false."""
        path = make_unique_path(parent, prefix)
        self.make_folder(path)
        succeeded = False
        try:
            yield path
            succeeded = True
        finally:
            if not (succeeded and keep):
                self._fs.delete(self._path(path), True)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named temporary directory that is deleted when the application exits."""
        path = make_unique_path(parent, prefix)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs and attempts."""
    return posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex[:16]}")
