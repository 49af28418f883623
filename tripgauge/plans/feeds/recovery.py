"""Ingest recovery jobs: resume, replay, backfill, redrive and audit."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from tripgauge.functions.text import decode_any
from tripgauge.functions.times import HOUR, floor_time
from tripgauge.operators.messages import flatten
from tripgauge.plans.feeds.ingest import (
    ENDS,
    QUARANTINE_COLUMNS,
    STARTS,
    Ingest,
    create_ingests,
    refresh_ingests,
)
from tripgauge.plans.inputs import START_COLUMNS, RideInputs
from tripgauge.session import materialize
from tripgauge.sources.replay import Replay
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.merge import append_partition, insert_missing
from tripgauge.tables.table import StreamTable, VersionedTable

DEFAULT_STOP = datetime(2025, 3, 11, 12, tzinfo=UTC)


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, stopped_at: datetime = DEFAULT_STOP
) -> DataFrame:
    """Stop the ride end ingest and restart it twice, processing every message exactly once.

    Run 1 reads the messages that arrived before ``stopped_at``, run 2 reads the rest, and run 3
    has no new input. Returns the raw table with the ``run_no`` that ingested each row.
    """
    inputs = RideInputs(spark, data_dir)
    assigned_run = when(col("arrival_ts") < stopped_at, 1).otherwise(2)
    warehouse = inputs.warehouse()
    replay = Replay(
        {"feed": inputs.end_messages}, assigned_run, warehouse.root / "deliveries"
    )
    ingest = Ingest(warehouse, ENDS, replay["feed"])
    for run_no in (1, 2, 3):
        replay.release(run_no)
        refresh_ingests(ingest, labels={"run_no": lit(run_no)})
    return ingest.raw.read().select("sequence_no", "run_no", "end_ts", "ride_id")


def ingest_replay_from_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds, then replay them from the earliest message without duplicating raw rows.

    Returns, per feed and shard, the message count and the raw row counts before the reset and
    after the replay.
    """
    inputs = RideInputs(spark, data_dir)
    ingests = create_ingests(inputs, inputs.warehouse(output_dir))

    def tag_rows(ingest: Ingest, df: DataFrame, metric: str) -> DataFrame:
        feed = lit(ingest.events.name).alias("feed")
        return df.select(feed, "shard", lit(metric).alias("counted_as"))

    tagged_dfs = [
        tag_rows(ingest, ingest.messages.read(), "messages") for ingest in ingests
    ]
    refresh_ingests(*ingests)
    for ingest in ingests:
        tagged_dfs.append(tag_rows(ingest, ingest.raw.read(), "rows_before"))
        ingest.reset()
    refresh_ingests(*ingests)
    tagged_dfs += [
        tag_rows(ingest, ingest.raw.read(), "rows_after") for ingest in ingests
    ]

    counts = [
        count_if(col("counted_as") == name).alias(name)
        for name in ("messages", "rows_before", "rows_after")
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("feed", "shard").agg(*counts)
    )


def merge_start_feed(
    messages: DataFrame, starts: VersionedTable, quarantine: VersionedTable
) -> None:
    """Insert the feed events missing from ``starts`` and quarantine invalid messages.

    Events are deduplicated, with the earliest arrival time used as ``landed_ts``.
    """
    is_valid = col("reason").isNull()
    parsed = materialize(
        STARTS.parse(messages).select(
            when(is_valid, struct("record.*", "arrival_ts")).alias("event"),
            when(~is_valid, struct(*QUARANTINE_COLUMNS)).alias("rejection"),
        )
    )
    events = flatten(parsed.where(col("event").isNotNull()), "event")
    incoming_starts = events.select(
        *START_COLUMNS, col("arrival_ts").alias("landed_ts")
    )
    insert_missing(starts, incoming_starts, START_COLUMNS)
    rejections = flatten(parsed.where(col("rejection").isNotNull()), "rejection")
    insert_missing(quarantine, rejections, ("sequence_no", "shard"))


def replay_merge_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the raw starts from the retained start feed after the ingest checkpoint is lost.

    Runs an insert-only merge into a stored copy of the raw table. Returns that copy, with
    ``inserted`` true for events found only in the feed.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    starts = VersionedTable(
        warehouse,
        "merged_starts",
        "Raw ride starts, completed from the feed",
        "raw",
        "merge_no",
    )
    quarantine = VersionedTable(
        warehouse,
        "merge_quarantine",
        "Start messages that hold no event",
        partition_by="merge_no",
    )
    append_partition(
        starts, inputs.starts.read().select(*START_COLUMNS, "landed_ts"), version=0
    )
    merge_start_feed(inputs.start_messages.read(), starts, quarantine)
    return starts.read().withColumn("inserted", col("merge_no") > 0).drop("merge_no")


def redrive_quarantined_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover starts quarantined only for compression, Latin-1 encoding or quoted integers.

    Refreshes the ingest, then reprocesses newly quarantined messages with a lenient parser.
    Returns the recovered events with the original rejection reason in ``rejected_for``.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    ingest = Ingest(warehouse, STARTS, inputs.start_messages)
    refresh_ingests(ingest)

    lenient_parser = replace(STARTS, decoder=decode_any, quoted_integers=True)
    table = StreamTable(
        warehouse, "starts_recovered", "Starts won back from quarantine", "raw"
    )
    rejected = table.follow(ingest.quarantine).withColumnRenamed(
        "reason", "rejected_for"
    )
    recovered = lenient_parser.parse(rejected).where(col("reason").isNull())
    refresh_table(
        recovered.select("sequence_no", "record.*", "rejected_for", "codec"), table
    )
    return table.read()


def audit_landed_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the retained start feed against the raw table by arrival hour.

    Counts each distinct event in the hour of its first arrival. ``missing_events`` are those that
    ``replay_merge_starts`` would insert, and ``surplus_rows`` are raw rows beyond the number sent.
    """
    inputs = RideInputs(spark, data_dir)
    valid_messages = STARTS.parse(inputs.start_messages.read()).where(
        col("reason").isNull()
    )
    sent_count = col("sent")
    landed_count = col("landed")
    return (
        flatten(valid_messages, "record", "arrival_ts")
        .unionByName(inputs.starts.read(), allowMissingColumns=True)
        .groupBy(*START_COLUMNS)
        .agg(
            floor_time(F.min("arrival_ts"), HOUR).alias("arrival_hour"),
            count("arrival_ts").alias("sent"),
            count("landed_ts").alias("landed"),
        )
        .where(sent_count > 0)
        .groupBy("arrival_hour")
        .agg(
            count("*").alias("events"),
            count_if(landed_count == 0).alias("missing_events"),
            F.sum(greatest(landed_count - sent_count, lit(0))).alias("surplus_rows"),
        )
    )
