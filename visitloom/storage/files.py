"""File utilities for any file system that Spark supports.

PySpark has no API for these operations, so this is the only module that calls Hadoop via the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A path or URI of a file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(self._location)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, independent of the session and working directory."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._system.isFile(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        return [self._relative(status, pattern) for status in self._glob(pattern)]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file.

        Raises:
            FileExistsError: If the file already exists.
        """
        temp_path = self._to_path(f"{self}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._location)

    def _glob(self, pattern: str):
        return (
            self._system.globStatus(
                self._to_path(f"{escape_glob(str(self))}/{pattern}")
            )
            or []
        )

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory in ``parent`` and delete only that directory on exit."""
    temp_dir = SharedPath(spark, parent) / uuid4().hex
    temp_dir._system.mkdirs(temp_dir._path)
    try:
        yield str(temp_dir)
    finally:
        temp_dir._system.delete(temp_dir._path, True)
