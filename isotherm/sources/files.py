"""File utilities for any Hadoop-compatible file system.

Delete and overwrite are deliberately unsupported because jobs are append-only.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def make_staging_path(path: str) -> str:
    """Return a unique, hidden staging path in the same directory as ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.{uuid.uuid4().hex}"


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require_absent(self, path: str) -> None:
        """Raise ``FileExistsError`` if ``path`` already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted, non-hidden names in a directory, or ``[]`` if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern without fetching each name from the JVM."""
        fs, hadoop_path = self._locate(pattern)
        return len(fs.globStatus(hadoop_path) or ())

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to ``path``, so readers never see a partial write."""
        self.require_absent(path)
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(staging_path), hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically."""
        staging_path = make_staging_path(path)
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_path, path)

    def write_json(self, path: str, content: Any) -> None:
        self.write_bytes(path, json.dumps(content, indent=1).encode())

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
