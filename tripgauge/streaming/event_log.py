"""Incrementally join two streams with no limit on event lateness.

A join without a watermark must retain every event. A state store would write them individually and
reload them all on each restart. Instead, events are appended to Parquet files partitioned by side,
key range and run. New events are joined only with the partitions and row groups that may contain
their keys, so the cost of a run scales with the new data rather than the full history.

Each pair is emitted by the event from the later run, or by the start event if both share a run.
A run is immutable once its join has begun, so a retry emits exactly the same pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tripgauge.operators.keys import KeyRanges, key_range
from tripgauge.operators.pairing import IntervalJoinSpec, pair_events
from tripgauge.operators.skew import HotKeys, estimate_sort_partitions
from tripgauge.session import session_defaults
from tripgauge.sources.files import SMALL_ROW_GROUPS
from tripgauge.streaming.queries import await_all, start_query
from tripgauge.tables.table import Table

START_RUN, END_RUN = "start_run", "end_run"

Sides = tuple[DataFrame, DataFrame]

_SIDE = "event_side"
_RANGE = "key_range"
_RUN = "log_run"

# A scan feeding over 200 tasks buffers its whole split in memory, at eight times its on-disk size.
# This setting is read at run time from the caller's session, not from the query's cloned session.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}

# By default, a task sorts its events to write one partition at a time. Its keys are contiguous and
# span few partitions, so keep a writer open for each and fall back to sorting only above this limit.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class EventLog:
    """Append-only log of all events ingested for ``target``. It is reset with that table.

    The join key of ``pairing`` must be an integer. Run IDs start at 1.
    """

    def __init__(
        self,
        starts: DataFrame,
        ends: DataFrame,
        pairing: IntervalJoinSpec,
        target: Table,
    ) -> None:
        self._start_columns = starts.columns
        self._end_columns = ends.columns
        events = starts.withColumn(_SIDE, lit("start")).unionByName(
            ends.withColumn(_SIDE, lit("end")), allowMissingColumns=True
        )
        data_cols = [name for name in events.columns if name != _SIDE]
        partition_cols = [
            _SIDE,
            key_range(pairing.key).alias(_RANGE),
            lit(0).alias(_RUN),
        ]
        self._events = events.select(*data_cols, *partition_cols)
        self._pairing = pairing
        self._state = target.warehouse.state
        self._folder = target.folder / "event_log"
        self._path = (self._folder / "events").path

    def append(self) -> int:
        """Append new events from both streams to the log and return the run ID."""
        run_id = (self._folder / "runs").last_number() + 1
        (self._folder / f"runs/{run_id}").make_folder()
        # Salting spreads a hot key across several tasks, even if its rows are exact duplicates.
        salt = F.hash(*self._events.columns, spark_partition_id())
        writer = (
            self._events.withColumns({_RUN: lit(run_id), "_tie_break": salt})
            .repartitionByRange(_SIDE, self._pairing.key, "_tie_break")
            .drop("_tie_break")
            .writeStream.format("parquet")
            .partitionBy(_SIDE, _RANGE, _RUN)
            .option("path", self._path)
        )
        start_writer = partial(
            start_query, state=self._state, file_settings=SMALL_ROW_GROUPS
        )
        with session_defaults(self._folder.spark, _SMALL_SPLITS | _UNSORTED_WRITE):
            await_all([start_writer(writer, self._folder / "checkpoint")])
        return run_id

    def events_after(self, run_id: int) -> Sides:
        """Return the start and end events logged after ``run_id``, each with its own run ID."""
        return self._sides(self._stored().where(col(_RUN) > run_id))

    def events_near(self, run_id: int) -> Sides:
        """Return keyed events after ``run_id``, plus at least all older events with those keys."""
        events = self._stored().where(col(_RANGE).isNotNull())
        if run_id:
            new_keys = KeyRanges.of(events.where(col(_RUN) > run_id), self._pairing.key)
            events = events.where(
                col(_RANGE).isin(new_keys.ranges) & new_keys.holds_key()
            )
        return self._sides(events)

    def pairs_after(self, run_id: int, ordered: bool = False) -> DataFrame:
        """Return a batch DataFrame of the pairs completed by events logged after ``run_id``."""
        return self._pair(self.events_after(run_id), self.events_near(run_id), ordered)

    @contextmanager
    def new_pairs(self, ordered: bool = False) -> Iterator[DataFrame]:
        """Log new events and yield a stream of the pairs they complete.

        The ``with`` block must run the target's query on that stream until all input is processed.
        """
        run_id = last_paired_run = self.append()
        while (
            last_paired_run
            and not (self._folder / f"runs/{last_paired_run}/paired").exists()
        ):
            last_paired_run -= 1
        new_events = self._folder.spark.readStream.schema(self._events.schema).parquet(
            self._path
        )
        with session_defaults(self._folder.spark, _SMALL_SPLITS):
            yield self._pair(
                self._sides(new_events), self.events_near(last_paired_run), ordered
            )
        (self._folder / f"runs/{run_id}/paired").make_folder()

    def _pair(self, new_events: Sides, candidates: Sides, ordered: bool) -> DataFrame:
        (new_starts, new_ends), (starts, ends) = new_events, candidates
        # A few outlier keys can pull in much of the history, so size the join by the data scanned.
        tasks = estimate_sort_partitions(starts, ends)
        hot_keys = HotKeys.find(
            starts, ends, self._pairing.key, max(tasks, self._state.partitions)
        )
        join_events = partial(
            pair_events,
            pairing=self._pairing,
            ordered=ordered,
            hot_keys=hot_keys,
            tasks=tasks,
        )
        start_run = col(START_RUN)
        end_run = col(END_RUN)

        # These two filters enable partition pruning without dropping any pairs.
        last_run = (self._folder / "runs").last_number()
        new_end_pairs = join_events(
            starts.where(start_run < last_run), new_ends.where(end_run > 1)
        )
        return (
            join_events(new_starts, ends)
            .where(end_run <= start_run)
            .unionByName(new_end_pairs.where(start_run < end_run))
            .drop(START_RUN, END_RUN)
        )

    def _stored(self) -> DataFrame:
        return self._folder.spark.read.schema(self._events.schema).parquet(self._path)

    def _sides(self, events: DataFrame) -> Sides:
        side, run_id = col(_SIDE), col(_RUN)
        return (
            events.where(side == "start").select(
                *self._start_columns, run_id.alias(START_RUN)
            ),
            events.where(side == "end").select(
                *self._end_columns, run_id.alias(END_RUN)
            ),
        )
