"""Input tables and output warehouse for the ride jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit

from tripgauge.functions.times import DAY, period_index
from tripgauge.session import new_scratch_dir
from tripgauge.sources.feeds import ENVELOPE_SCHEMA
from tripgauge.sources.files import FileSource, Source
from tripgauge.sources.replay import Replay
from tripgauge.storage import Location
from tripgauge.streaming.queries import StateSettings
from tripgauge.tables.warehouse import Warehouse

START_SCHEMA = "start_ts timestamp, ride_id bigint, estimate_mins int, city string"
END_SCHEMA = "end_ts timestamp, ride_id bigint"
CITY_SCHEMA = "city string, market string, utc_offset_mins int"

START_COLUMNS = ("ride_id", "start_ts", "estimate_mins", "city")
END_COLUMNS = ("ride_id", "end_ts")

_EVENT_TABLES = ("ride_starts", "ride_ends", "start_messages", "end_messages")


class RideInputs:
    """Input tables in ``data_dir``, each a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._folder = Location(spark, data_dir)

    @property
    def starts(self) -> FileSource:
        """Raw start events, with their ingestion time in ``landed_ts``."""
        return FileSource(
            self._table("ride_starts"), f"{START_SCHEMA}, landed_ts timestamp"
        )

    @property
    def ends(self) -> FileSource:
        return FileSource(
            self._table("ride_ends"), f"{END_SCHEMA}, landed_ts timestamp"
        )

    @property
    def start_messages(self) -> FileSource:
        return FileSource(self._table("start_messages"), ENVELOPE_SCHEMA)

    @property
    def end_messages(self) -> FileSource:
        return FileSource(self._table("end_messages"), ENVELOPE_SCHEMA)

    @property
    def cities(self) -> FileSource:
        return FileSource(self._table("cities"), CITY_SCHEMA)

    def raw_events(self) -> DataFrame:
        """Union both raw tables as ``source``, ``ride_id``, ``event_ts`` and ``landed_ts``."""

        def read_events(name: str, table: FileSource, time_col: str) -> DataFrame:
            source = lit(name).alias("source")
            event_ts = col(time_col).alias("event_ts")
            return table.read().select(source, "ride_id", event_ts, "landed_ts")

        starts = read_events("ride_starts", self.starts, "start_ts")
        return starts.unionByName(read_events("ride_ends", self.ends, "end_ts"))

    def warehouse(
        self,
        output_dir: str | None = None,
        namespace: str | None = None,
        file_format: str = "parquet",
    ) -> Warehouse:
        """Open a warehouse with streaming state sized for these inputs.

        Reusing an ``output_dir`` resumes the job where it stopped. Without one, the job starts in
        a new scratch directory on the cluster's shared storage.
        """
        spark = self._folder.spark
        input_size = sum(self._table(name).size() for name in _EVENT_TABLES)
        return Warehouse.open(
            spark,
            new_scratch_dir(spark).path if output_dir is None else output_dir,
            namespace=namespace,
            state=StateSettings.for_growing_input(spark, input_size),
            file_format=file_format,
        )

    def _table(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"


@dataclass(frozen=True, eq=False)
class IncrementalBatch:
    """The ingestion date and sources for one run of an incremental job."""

    date: Column
    sources: Mapping[str, Source]


def replay_by_day(
    warehouse: Warehouse, **sources: Source
) -> Iterator[IncrementalBatch]:
    """Replay the raw rows that are new to ``warehouse``, one batch per UTC date of ``landed_ts``.

    If there are no new rows, yields one empty batch dated 1970 so the job still opens its tables.
    """
    replay = Replay(
        sources, period_index("landed_ts", DAY), warehouse.root / "deliveries"
    )
    for day in replay.deliveries or [0]:
        replay.release(day)
        yield IncrementalBatch(
            date_from_unix_date(lit(day)), {name: replay[name] for name in sources}
        )


def deliveries(
    warehouse: Warehouse, resume: bool, **sources: Source
) -> Iterable[Mapping[str, Source]]:
    """Return the sources for each run of a job whose result does not depend on batch boundaries.

    With ``resume``, one run reads all new rows in place. Otherwise the history is replayed by day.
    """
    return (
        [sources]
        if resume
        else (batch.sources for batch in replay_by_day(warehouse, **sources))
    )
