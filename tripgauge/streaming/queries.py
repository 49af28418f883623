"""Start streaming queries with trigger and state store settings, and await their termination."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripgauge.functions.times import format_interval
from tripgauge.session import PARTITIONS_SETTING, is_single_machine, shuffle_partitions
from tripgauge.storage import Location

_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_DEFAULT_PARTITIONS_PER_CORE = 2
_MAX_PARTITIONS_PER_CORE = 16
_MAX_SUMMARY_PARTITIONS = 64
_POLL_SECONDS = 0.05

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevent short-lived queries from retaining state on the heap long after they terminate.
_HEAP_STATE_SETTINGS = {"spark.sql.streaming.maxBatchesToRetainInMemory": "0"}

# Each query runs in a cloned session. With artifact isolation enabled, it would recompile all of
# its code and start its own Python workers.
_SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# The local file system already provides atomic renames and checksums. Spark's default
# implementation of both spawns several shell processes per checkpoint file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StateSettings:
    """State store settings for new queries. Uses RocksDB unless ``on_disk`` is false.

    An existing checkpoint retains the settings it was created with.
    """

    partitions: int
    on_disk: bool = True

    @classmethod
    def for_growing_input(
        cls, spark: SparkSession, backlog_bytes: int = 0
    ) -> StateSettings:
        """Use the session's shuffle partitions, up to two per core, or more for a large backlog."""
        cores = spark.sparkContext.defaultParallelism
        default_partitions = min(
            shuffle_partitions(spark), cores * _DEFAULT_PARTITIONS_PER_CORE
        )
        needed_partitions = math.ceil(backlog_bytes / _INPUT_BYTES_PER_PARTITION)
        return cls(
            max(
                default_partitions,
                min(needed_partitions, cores * _MAX_PARTITIONS_PER_CORE),
            )
        )

    def for_summaries(self) -> StateSettings:
        """Cap partitions for state that does not grow with input volume, as each costs a commit."""
        return replace(self, partitions=min(self.partitions, _MAX_SUMMARY_PARTITIONS))


def start_query(
    writer: DataStreamWriter,
    checkpoint: Location,
    *,
    every: timedelta | None = None,
    state: StateSettings | None = None,
    table: str | None = None,
    file_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start ``writer``, or resume it from ``checkpoint``.

    ``every`` is the processing-time trigger interval. If omitted, the query processes the available
    input and terminates. Streaming options already set on the session take precedence, and the
    session config is restored afterwards. ``file_settings`` are file format options that a file
    sink reads from the session rather than from its writer.
    """
    spark = checkpoint.spark
    state = state or StateSettings.for_growing_input(spark)
    defaults = _SHARED_WORKER_SETTINGS | (
        _ROCKSDB_STATE_SETTINGS if state.on_disk else _HEAP_STATE_SETTINGS
    )
    if is_single_machine(spark) and checkpoint.is_local():
        defaults = defaults | _LOCAL_CHECKPOINT_SETTINGS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    settings |= {PARTITIONS_SETTING: str(state.partitions), **(file_settings or {})}

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint.path)
    with _session_settings(spark, settings):
        return writer.toTable(table) if table else writer.start()


def process_available_input(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call can return early if a trigger polled for input before it was made.
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries, stopping them on exit or if a later one fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, the others are stopped too."""
    with running(queries) as started:
        for query in started:
            query.awaitTermination()


def await_any(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> bool:
    """Wait for ``until`` to be true. Return False if a query stops first, or raise if one fails."""
    while not until():
        if any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            return False
    return True


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` temporarily. A query retains them by cloning the session at startup."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
