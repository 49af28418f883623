"""Ingestion of the ride start and end message feeds into raw tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripgauge.functions.text import try_decode_text
from tripgauge.operators.messages import (
    ENCODING,
    MALFORMED,
    MALFORMED_ERROR,
    Decoder,
    flatten,
    has_reason,
    parse_messages,
)
from tripgauge.plans.inputs import END_SCHEMA, START_SCHEMA, RideInputs
from tripgauge.session import materialize
from tripgauge.sources.feeds import ENVELOPE, Feed
from tripgauge.sources.files import Source
from tripgauge.streaming.queries import await_all
from tripgauge.streaming.sinks import refresh_table, split_into_tables
from tripgauge.tables.catalog import describe_table
from tripgauge.tables.table import StreamTable
from tripgauge.tables.warehouse import Warehouse, to_catalog_name


@dataclass(frozen=True)
class EventFormat:
    """Payload parsing options and quarantine reasons for a feed.

    Messages that are not quarantined are ingested with nulls for any unparseable fields.
    """

    name: str
    ddl: str
    rejected_for: tuple[str, ...]
    decoder: Decoder = try_decode_text
    quoted_integers: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def parse(self, messages: DataFrame, strict: bool = False) -> DataFrame:
        return parse_messages(
            messages,
            self.schema,
            decoder=self.decoder,
            strict=strict,
            quoted_integers=self.quoted_integers,
        )


STARTS = EventFormat("starts", START_SCHEMA, rejected_for=MALFORMED)
ENDS = EventFormat("ends", END_SCHEMA, rejected_for=(ENCODING,))

QUARANTINE_COLUMNS = (*ENVELOPE, "reason", "bad_fields")


class Ingest:
    """Ingests one feed into a raw table, named after the event format by default, and a quarantine.

    A single query reads and parses each message once and writes it to exactly one of the two tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        event_format: EventFormat,
        messages: Source,
        table: str | None = None,
    ) -> None:
        self.events = event_format
        self.messages = messages
        self.raw = raw_table(warehouse, event_format, table)
        self.quarantine = StreamTable(
            warehouse,
            f"{table or event_format.name}_quarantine",
            f"Rejected messages of the feed of {event_format.name}",
        )

    def start(
        self, every: timedelta | None = None, labels: Mapping[str, Column] | None = None
    ) -> StreamingQuery:
        """Start the query. ``labels`` adds columns to the raw table, such as the run number."""
        self.raw.bind_to(self.messages, self.quarantine)
        parsed = self.events.parse(self.messages.stream())
        label_columns = [value.alias(name) for name, value in (labels or {}).items()]
        raw_columns = ["record.*", *_lineage_columns(), *label_columns]
        raw_schema = parsed.select(*raw_columns).schema
        self.raw.create(raw_schema)
        self.quarantine.create(parsed.select(*QUARANTINE_COLUMNS).schema)

        is_rejected = has_reason(*self.events.rejected_for)
        quarantine_only_columns = [
            name for name in QUARANTINE_COLUMNS if name not in raw_schema.names
        ]
        classified = parsed.select(
            *raw_columns,
            *(
                when(is_rejected, col(name)).alias(name)
                for name in quarantine_only_columns
            ),
            when(is_rejected, "rejected").otherwise("landed").alias("verdict"),
        )
        tables = {"landed": self.raw, "rejected": self.quarantine}
        return split_into_tables(classified, "verdict", tables, every)

    def reset(self) -> None:
        """Delete the data and the checkpoint, so that the next refresh replays the feed."""
        self.quarantine.reset()
        self.raw.reset()


def raw_table(
    warehouse: Warehouse, event_format: EventFormat, name: str | None = None
) -> StreamTable:
    comment = f"Ride {event_format.name} as they were sent"
    return StreamTable(warehouse, name or event_format.name, comment, "raw")


def refresh_ingests(
    *ingests: Ingest, labels: Mapping[str, Column] | None = None
) -> None:
    """Ingest the messages received since the last refresh, running all feeds concurrently."""
    await_all(ingest.start(labels=labels) for ingest in ingests)


def create_ingests(
    inputs: RideInputs,
    warehouse: Warehouse,
    quoted_ids: bool = False,
    start_feed: Source | None = None,
    end_feed: Source | None = None,
) -> tuple[Ingest, Ingest]:
    """Create the start and end ingests. Each feed defaults to its message table in ``inputs``."""
    end_format = replace(ENDS, quoted_integers=quoted_ids)
    return (
        Ingest(warehouse, STARTS, start_feed or inputs.start_messages),
        Ingest(warehouse, end_format, end_feed or inputs.end_messages),
    )


def read_landed_events(
    starts: Ingest,
    ends: Ingest,
    metadata_columns: Callable[[StreamTable], list[Column]] = lambda table: [],
) -> DataFrame:
    """Union the events of both raw tables, with ``feed``, ``metadata_columns`` and ``event_ts``."""

    def read_events(ingest: Ingest) -> DataFrame:
        time_col, *fields = ingest.events.schema.names
        feed = lit(ingest.events.name).alias("feed")
        event_ts = col(time_col).alias("event_ts")
        return ingest.raw.read().select(
            feed, *metadata_columns(ingest.raw), event_ts, *fields
        )

    return read_events(starts).unionByName(read_events(ends), allowMissingColumns=True)


def union_feeds(
    inputs: RideInputs, read_feed: Callable[[EventFormat, Source], DataFrame]
) -> DataFrame:
    """Apply ``read_feed`` to both feeds and union the results, prepending a ``feed`` name column."""
    starts, ends = (
        read_feed(event_format, feed).select(lit(event_format.name).alias("feed"), "*")
        for event_format, feed in (
            (STARTS, inputs.start_messages),
            (ENDS, inputs.end_messages),
        )
    )
    return starts.unionByName(ends)


def ingest_or_fail(
    event_format: EventFormat, messages: Source, target: StreamTable
) -> None:
    """Ingest new messages, failing on the first malformed one without committing its batch."""
    parsed = event_format.parse(target.follow(messages), strict=True)
    refresh_table(flatten(parsed, "record", *_lineage_columns()), target)


def ingest_ride_starts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    namespace: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Ingest the start feed strictly, quarantining any message with an unparseable field.

    Returns the events in the raw table. A blank message is ingested as a row of nulls.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, namespace, file_format)
    return _refresh_and_read(
        Ingest(warehouse, STARTS, feed or inputs.start_messages, table)
    )


def ingest_ride_ends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    namespace: str | None = None,
    file_format: str = "parquet",
    table: str | None = None,
) -> DataFrame:
    """Ingest the end feed permissively, setting unparseable fields to null and keeping the rest.

    Returns the events in the raw table. Only messages that are not valid UTF-8 are quarantined.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, namespace, file_format)
    return _refresh_and_read(
        Ingest(warehouse, ENDS, feed or inputs.end_messages, table)
    )


def ingest_from_connector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_feed: Feed | None = None,
    end_feed: Feed | None = None,
    namespace: str = "landing",
    file_format: str = "orc",
    start_table: str | None = None,
    end_table: str | None = None,
) -> DataFrame:
    """Ingest both feeds from any Spark connector into the given namespace and file format.

    Default table names are prefixed with the warehouse directory name, so that several jobs can
    share the namespace. Returns the events with the namespace and format recorded in the catalog.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, namespace, file_format)

    def build_ingest(
        event_format: EventFormat, messages: Source, table: str | None
    ) -> Ingest:
        default_name = f"{to_catalog_name(warehouse.root)}_{event_format.name}"
        return Ingest(warehouse, event_format, messages, table or default_name)

    def get_catalog_columns(table: StreamTable) -> list[Column]:
        metadata = describe_table(spark, table.name)
        details = {
            "table_namespace": metadata.namespace,
            "table_format": metadata.file_format,
        }
        return [lit(value.lower()).alias(name) for name, value in details.items()]

    starts = build_ingest(STARTS, start_feed or inputs.start_messages, start_table)
    ends = build_ingest(ENDS, end_feed or inputs.end_messages, end_table)
    refresh_ingests(starts, ends)
    return read_landed_events(starts, ends, get_catalog_columns)


def strict_ingest_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Ingest ride starts in fail-fast mode and report the malformed messages blocking each shard.

    The report covers every message whether or not ingestion failed. ``clean_messages`` counts
    the messages before the shard's first malformed one.
    """
    inputs = RideInputs(spark, data_dir)
    messages = feed or inputs.start_messages
    try:
        ingest_or_fail(
            STARTS, messages, raw_table(inputs.warehouse(output_dir), STARTS)
        )
    except StreamingQueryException as error:
        if MALFORMED_ERROR not in str(error):
            raise
    return find_blocked_shards(STARTS, messages.read())


def find_blocked_shards(event_format: EventFormat, messages: DataFrame) -> DataFrame:
    """Count each shard's malformed messages and the messages before the first malformed one."""
    malformed_stats = materialize(
        event_format.parse(messages)
        .where(has_reason(*MALFORMED))
        .groupBy("shard")
        .agg(count("*").alias("malformed"), F.min("sequence_no").alias("first_bad"))
    )
    is_clean = col("first_bad").isNull() | (col("sequence_no") < col("first_bad"))
    return (
        messages.join(malformed_stats, "shard", "left")
        .groupBy("shard")
        .agg(
            count("*").alias("messages"),
            zeroifnull(F.max("malformed")).alias("malformed"),
            F.max("first_bad").alias("first_bad_sequence_no"),
            count_if(is_clean).alias("clean_messages"),
        )
        .withColumn("blocked", col("malformed") > 0)
    )


def _lineage_columns() -> list[Column]:
    return [col("arrival_ts").alias("landed_ts"), col("shard"), col("sequence_no")]


def _refresh_and_read(ingest: Ingest) -> DataFrame:
    refresh_ingests(ingest)
    return ingest.raw.read().select(ingest.events.schema.names)
