"""Streaming table sinks. Each resumes from the table's checkpoint with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripgauge.operators.quality import WARN, Rule, count_rules, expect
from tripgauge.operators.skew import SaltCounts
from tripgauge.storage import Location
from tripgauge.streaming.queries import await_all, start_query
from tripgauge.streaming.rule_counts import (
    is_missing_counts,
    record_progress,
    record_totals,
)
from tripgauge.tables.merge import create_partitioned, insert_missing
from tripgauge.tables.table import StreamTable, Table, VersionedTable


def append_to_table(
    stream: DataFrame,
    table: StreamTable,
    every: timedelta | None = None,
    rules: Sequence[Rule] = (),
    writers: SaltCounts | None = None,
) -> StreamingQuery:
    """Start a query that appends rows passing ``rules`` to a table, creating it if needed.

    For a partitioned table, ``writers`` optionally sets the number of write tasks per partition
    value. Rules run in those tasks, since a stage retried after shuffle loss would double-count.
    """
    validated_df = reduce(expect, rules, table.arrange(stream, writers or {}))
    table.create(validated_df.schema)
    writer = validated_df.writeStream.format(table.warehouse.file_format)
    return _start(
        writer.partitionBy(table.partition_columns), table, every, into=table.name
    )


def split_into_tables(
    stream: DataFrame,
    routing_col: str,
    tables: Mapping[str, StreamTable],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends each row to the table selected by ``routing_col``, in one write.

    The tables must exist and be unpartitioned. Each exposes only the columns in its own schema,
    and the first holds the checkpoint.
    """
    first_table = next(iter(tables.values()))
    targets = {f"{routing_col}={value}": table.files for value, table in tables.items()}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = batch_df.write.format(first_table.warehouse.file_format).partitionBy(
            routing_col
        )
        _write_and_move(
            writer, first_table.folder / "staged" / f"batch_{batch_id}", targets
        )

    return _start(stream.writeStream.foreachBatch(write_batch), first_table, every)


def reduce_new_rows(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], folder: Location
) -> DataFrame:
    """Aggregate each new micro-batch into ``folder`` and return a stream of its contents.

    Unlike a streaming aggregation, this is stateless and emits its results immediately.
    """
    data_dir = (folder / "data").make_folder()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = aggregate(batch_df).write.format("parquet")
        _write_and_move(
            writer, folder / "staged" / f"batch_{batch_id}", {".": data_dir}
        )

    await_all(
        [
            start_query(
                stream.writeStream.foreachBatch(write_batch), folder / "checkpoint"
            )
        ]
    )
    return folder.spark.readStream.schema(aggregate(stream).schema).parquet(
        data_dir.path
    )


def replace_table(
    aggregate: DataFrame, table: VersionedTable, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that overwrites a table with the complete output of a streaming aggregation."""
    table.create(aggregate.schema)
    return for_each_new_batch(
        aggregate, table, table.publish, every, output_mode="complete"
    )


def for_each_new_batch(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch ID.

    As its last step, ``write_batch`` must publish the batch ID as a version of ``table``. Retries
    of an already published micro-batch skip the callback.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # The batch must still run so that upstream stateful operators commit their state.
            batch_df.write.save(format="noop", mode="append")
        else:
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_if_new)
    return _start(writer, table, every)


def refresh_table(
    stream: DataFrame,
    table: StreamTable,
    rules: Sequence[Rule] = (),
    *,
    full_refresh: bool = False,
    writers: SaltCounts | None = None,
    all_rows: Callable[[], DataFrame] | None = None,
) -> None:
    """Append the new rows of a stream that pass ``rules``, and record the rule counts.

    ``all_rows`` returns the stream's full history as a batch and is only used to recompute counts
    after a crash. It is not needed if all rules only warn. ``full_refresh`` resets the table and
    replays the stream from the beginning. Downstream streaming tables must then be reset as well.
    """
    if full_refresh:
        table.reset()
    if all(rule.action == WARN for rule in rules):
        all_rows = table.read
    needs_recount = rules and all_rows and is_missing_counts(table)
    await_all([query := append_to_table(stream, table, rules=rules, writers=writers)])
    if needs_recount:
        record_totals(table, count_rules(all_rows(), rules))
    elif rules:
        record_progress(table, query)


def refresh_snapshot(aggregate: DataFrame, table: VersionedTable) -> None:
    """Refresh a table from a streaming aggregation, blocking until the write completes."""
    await_all([replace_table(aggregate, table)])


def refresh_distinct(
    stream: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> None:
    """Append distinct rows whose ``keys`` are not in the table, however late duplicates arrive.

    Rows are deduplicated against the table itself, so no state store is needed. Duplicates within
    a micro-batch are combined before the shuffle. Each micro-batch becomes one partition.
    """

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        insert_missing(table, batch_df, keys, batch_id)

    create_partitioned(table, stream.schema)
    await_all([for_each_new_batch(stream, table, insert_batch)])


def _write_and_move(
    writer: DataFrameWriter, staging_dir: Location, targets: Mapping[str, Location]
) -> None:
    """Stage output once, then move each subdirectory's files to its target. Retries resume moving."""

    def stage_files() -> str:
        attempt_id = uuid.uuid4().hex
        writer.save((staging_dir / attempt_id).path)
        return attempt_id

    attempt_dir = staging_dir / (staging_dir / "written.json").remember(stage_files)
    for subdir, target in targets.items():
        for file in attempt_dir.glob(f"{subdir}/part-*"):
            file.move_to(target / file.name)


def _start(
    writer: DataStreamWriter,
    table: Table,
    every: timedelta | None,
    into: str | None = None,
) -> StreamingQuery:
    named_writer = writer.queryName(table.name)
    state = table.warehouse.state
    return start_query(
        named_writer, table.checkpoint, every=every, state=state, table=into
    )
