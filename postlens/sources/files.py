"""Lightweight metadata operations on any file system accessible to Spark."""

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder on HDFS, an object store or local disk. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root_path).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def make(self, name: str = "") -> None:
        """Create this folder or a subfolder if it does not exist."""
        self._fs.mkdirs(self._at(name))

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a hidden temporary folder, yield its name and delete it on exit."""
        name = f"_workspace-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/part-*``."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def usage(self, name: str = "") -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a file or folder."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or folder. Return False without changes if the target exists."""
        target = self._at(new_name)
        with _RENAME_LOCK:
            if not self._fs.exists(target) and self._fs.rename(self._at(name), target):
                return True
        if self._fs.exists(target):
            return False
        raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def create(self, name: str, text: str) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def read(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def settle(self, name: str, default: str) -> str:
        """Return a small file's contents, creating it with ``default`` if it does not exist."""
        if not self.exists(name) and self.create(name, default):
            return default
        return self.read(name)

    def write(self, name: str, text: str) -> None:
        """Write a new small file. Raise ``FileExistsError`` instead of overwriting."""
        if not self.create(name, text):
            raise FileExistsError(f"{self.path}/{name}")

    def write_json(self, name: str, value: Any) -> None:
        """Write ``value`` to a new small file as pretty-printed JSON."""
        self.write(name, json.dumps(value, indent=2) + "\n")
