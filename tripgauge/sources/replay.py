"""Replay historical data to streaming queries in its original delivery batches."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tripgauge.sources.files import SMALL_ROW_GROUPS, Source, bind_checkpoint_to_sources
from tripgauge.storage import Location
from tripgauge.streaming.queries import start_query

# By default, a task sorts its whole split to write one partition at a time. With a concurrent
# writer per delivery, it buffers only small row groups and falls back to sorting above this limit.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Replay:
    """Replays historical data one delivery at a time, to reproduce a job that ran after each.

    Rows not yet seen by a replay in ``folder`` are staged unchanged, partitioned by the integer
    ``delivery``. Releasing a delivery moves its partition into the streaming input directory, for
    all sources at once. Columns with the same name must have the same type across sources.
    """

    def __init__(
        self, sources: Mapping[str, Source], delivery: Column, folder: Location
    ) -> None:
        bind_checkpoint_to_sources(folder, *sources.values())
        self._sources = sources
        self._folder = folder
        self._waiting = (folder / "waiting").make_folder()
        self._released = (folder / "released").make_folder()
        labelled_streams = [
            source.stream().withColumns({"delivery": delivery, "source": lit(name)})
            for name, source in sources.items()
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_streams
        )
        writer = combined_df.writeStream.foreachBatch(self._copy)
        start_query(
            writer, folder / "checkpoint", file_settings=_COPY_SETTINGS
        ).awaitTermination()
        self.deliveries = sorted(
            {
                int(delivery_dir.name.partition("=")[2])
                for delivery_dir in self._waiting.glob("*/delivery=*")
            }
        )

    def __getitem__(self, name: str) -> Source:
        return _ReplayedSource(
            self._sources[name].read(), self._released / f"*/source={name}"
        )

    def release(self, delivery: int) -> None:
        """Make a delivery visible to the streams. The delivery may be empty."""
        for delivery_dir in self._waiting.glob(f"*/delivery={delivery}"):
            delivery_dir.move_to(
                self._released / f"{delivery_dir.parent.name}_{delivery}"
            )

    def _copy(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = self._waiting / f"batch_{batch_id}"
        temp_dir = self._folder / uuid.uuid4().hex
        if not batch_dir.exists():
            writer = batch_df.write.options(**SMALL_ROW_GROUPS).partitionBy(
                "delivery", "source"
            )
            writer.parquet(temp_dir.path)
            temp_dir.move_to(batch_dir)


@dataclass(frozen=True, eq=False)
class _ReplayedSource:
    history: DataFrame
    released: Location

    @property
    def identity(self) -> str:
        return self.released.path

    def read(self) -> DataFrame:
        """Return the full history, so that hot keys can be detected before a stream starts."""
        return self.history

    def stream(self) -> DataFrame:
        reader = self.released.spark.readStream
        return reader.schema(self.history.schema).parquet(self.released.path)
