"""File and directory operations on any file system accessible to the Spark session.

This module never deletes data: tables are replaced by writing new directories next to the old ones.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, for libraries other than Spark."""
        return self._hadoop_path.toUri().toASCIIString()

    def qualified(self) -> Location:
        """Return this location as a fully qualified path, including its scheme."""
        return Location(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes, or 0 if it does not exist."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[Location]:
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def last_number(self) -> int:
        """Return the highest of the consecutively numbered entries (1, 2, ...), or 0 if none exist.

        Uses exponential search to avoid listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not (self / str(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def make_folder(self) -> Location:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")
        return self

    def move_to(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> None:
        """Create a small file if it does not exist. Readers never see a partial write."""
        if self.exists():
            return
        temp_file = self.parent / f".{self.name}.draft"
        stream = self._file_system.create(temp_file._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def remember(self, default_factory: Callable[[], Any]) -> Any:
        """Return this file's JSON value, creating the file from ``default_factory`` if missing."""
        if not self.exists():
            self.write_once(json.dumps(default_factory()))
        return json.loads(self.read_text())
