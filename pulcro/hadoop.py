"""Lightweight file operations using the Spark session's Hadoop file systems and credentials."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopFileSystem:
    """File access for any path the session can read or write. Driver-only; do not use inside tasks."""

    spark: SparkSession

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so Spark and Python tasks resolve it identically on every node."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def names(self, directory: str) -> Iterator[str]:
        """Yield the names of the direct children of ``directory`` in descending order, fetching each lazily."""
        filesystem, pattern = self._locate(f"{escape_glob(str(directory))}/*")
        for status in reversed(filesystem.globStatus(pattern) or []):
            yield status.getPath().getName()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file by writing and renaming a temporary file, so partial writes are never visible."""
        filesystem, target_path = self._locate(path)
        _, temp_path = self._locate(
            f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        )
        stream = filesystem.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not filesystem.rename(temp_path, target_path):
            raise OSError(f"could not create {path}")

    def remove(self, path: str) -> None:
        """Recursively delete a temporary directory created by this run."""
        filesystem, hadoop_path = self._locate(path)
        filesystem.delete(hadoop_path, True)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)
