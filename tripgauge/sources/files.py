"""Sources that support both batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tripgauge.storage import Location

# Each row group is read by a single task, so use small ones when rows are expensive to process.
SMALL_ROW_GROUPS = {"parquet.block.size": str(2**20)}


class Source(Protocol):
    @property
    def identity(self) -> str:
        """An identifier that is stable across runs while this source's checkpoints remain valid."""

    def read(self) -> DataFrame:
        """Read the currently available rows as a batch."""

    def stream(self) -> DataFrame:
        """Stream the existing rows, oldest first, followed by new rows as they arrive."""


@dataclass(frozen=True)
class FileSource:
    """A single file or an append-only directory, read with an explicit schema."""

    location: Location
    schema: str
    file_format: str = "parquet"

    @property
    def identity(self) -> str:
        return self.location.qualified().path

    def read(self) -> DataFrame:
        return self.location.spark.read.load(
            self.location.path, self.file_format, self.schema
        )

    def stream(self) -> DataFrame:
        reader = self.location.spark.readStream
        return reader.load(
            to_streaming_path(self.location), self.file_format, self.schema
        )


def bind_checkpoint_to_sources(folder: Location, *sources: Source | str) -> None:
    """Record the sources of the checkpoint in ``folder`` and raise if they have changed.

    Resuming with a different source, such as a moved or reset one, would treat old rows as new.
    """
    source_ids = [
        source if isinstance(source, str) else source.identity for source in sources
    ]
    if (
        saved_ids := (folder / "sources.json").remember(lambda: source_ids)
    ) != source_ids:
        raise ValueError(
            f"{folder.path} was filled from {saved_ids}; reset it to read {source_ids}"
        )


def to_streaming_path(location: Location) -> str:
    """Return the path, as a glob for a single file, since file streams need a directory or glob."""
    return (
        (location.parent / f"{{{location.name}}}").path
        if location.is_file()
        else location.path
    )
