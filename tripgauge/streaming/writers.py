"""Row-level ``foreach`` writers for destinations with no built-in Spark sink."""

from __future__ import annotations

import json
import sys
import uuid
from typing import Protocol

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Row

_BUFFER_BYTES = 2**20


class RowWriter(Protocol):
    """A ``foreach`` writer. A copy runs on an executor for each partition of each micro-batch."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        """Open the connection and return whether the partition's rows should be processed."""

    def process(self, row: Row) -> None:
        """Write one row."""

    def close(self, error: Exception | None) -> None:
        """Close the connection. ``error`` is the exception raised during processing, if any."""


class FolderWriter:
    """Writes each row's ``payload`` string as a JSON Lines message under a directory URI.

    A partition's file is only visible once complete. A retry after that duplicates its messages.
    """

    SCHEMA = "partition_key string, payload string"

    def __init__(self, folder_uri: str, partition_key: str) -> None:
        self.folder_uri = folder_uri
        self.partition_key = partition_key

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, output_dir = FileSystem.from_uri(self.folder_uri)
        filename = f"batch-{epoch_id}-part-{partition_id}-{uuid.uuid4().hex}.json"
        self._draft, self._target = (
            f"{output_dir}/.{filename}",
            f"{output_dir}/{filename}",
        )
        self._files.create_dir(output_dir)
        self._stream = self._files.open_output_stream(
            self._draft, buffer_size=_BUFFER_BYTES
        )
        return True

    def process(self, row: Row) -> None:
        message = {"partition_key": self.partition_key, "payload": row.payload}
        self._stream.write(json.dumps(message).encode() + b"\n")

    def close(self, error: Exception | None) -> None:
        self._stream.close()
        if error is None:
            self._files.move(self._draft, self._target)


# Pickle by value so executors can run the writer without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
