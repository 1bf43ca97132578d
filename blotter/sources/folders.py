"""Hadoop FileSystem helpers for small files stored alongside Spark output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._files = self._child(".").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths of the entries matching a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def require_only(self, pattern: str) -> None:
        """Raise if the path is a file or has non-hidden entries that do not match, so an overwrite cannot delete them."""
        is_file = self._files.isFile(self._child("."))
        if is_file or len(self._matches("[^_.]*")) > len(self._matches(pattern)):
            raise FileExistsError(
                f"refusing to overwrite {self.path}: it holds something other than {pattern} files"
            )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
