"""Message feeds with a common envelope schema over any Spark source or sink."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tripgauge.functions.columns import ColumnOrName
from tripgauge.operators.messages import encode_messages
from tripgauge.sources.files import SMALL_ROW_GROUPS, to_streaming_path
from tripgauge.storage import Location
from tripgauge.streaming.queries import start_query
from tripgauge.streaming.writers import RowWriter

ENVELOPE = {
    "sequence_no": "bigint",
    "shard": "string",
    "partition_key": "string",
    "arrival_ts": "timestamp",
    "data": "binary",
}
ENVELOPE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENVELOPE.items()
)

# Maps envelope fields to the column names of Spark's Kafka connector.
KAFKA_COLUMNS = {
    "sequence_no": "offset",
    "shard": "partition",
    "partition_key": "key",
    "arrival_ts": "timestamp",
    "data": "value",
}


# Options that identify the source in common connectors. Others may change or contain secrets.
_SOURCE_NAME_OPTIONS = {
    "assign",
    "streamname",
    "subscribe",
    "subscribepattern",
    "topic",
    "topics",
}


@dataclass(frozen=True)
class Feed:
    """A Spark connector and its options. ``columns`` maps envelope fields to connector columns."""

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    @classmethod
    def files(cls, location: Location, file_format: str = "parquet") -> Feed:
        """Create a feed backed by a file or directory. Missing envelope fields are read as null."""
        options = {"path": to_streaming_path(location.qualified()), **SMALL_ROW_GROUPS}
        return cls(location.spark, file_format, options, schema=ENVELOPE_SCHEMA)

    @classmethod
    def kafka(
        cls,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> Feed:
        """Create a feed that reads a topic from the earliest offset. Needs Spark's Kafka package."""
        defaults = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "topic": topic,
            "startingOffsets": "earliest",
        }
        return cls(spark, "kafka", {**defaults, **(options or {})}, KAFKA_COLUMNS)

    @classmethod
    def parse(cls, spark: SparkSession, spec: str) -> Feed:
        """Parse a command-line feed spec of the form ``connector?option=value&...``."""
        connector, _, query_string = spec.partition("?")
        options = dict(parse_qsl(query_string))
        if connector == "kafka":
            return cls.kafka(
                spark, options["kafka.bootstrap.servers"], options["topic"], options
            )
        if "path" in options:
            file_feed = cls.files(Location(spark, options.pop("path")), connector)
            return replace(file_feed, options={**file_feed.options, **options})
        return cls(spark, connector, options)

    @property
    def identity(self) -> str:
        identity_options = sorted(
            item
            for item in self.options.items()
            if item[0].lower() in _SOURCE_NAME_OPTIONS
        )
        return self.options.get("path") or " ".join(
            [self.connector, *map("=".join, identity_options)]
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        raw_df = reader.options(**self.options).load(
            format=self.connector, schema=self.schema
        )
        return raw_df.select(
            [
                col(self.columns.get(name, name)).cast(data_type).alias(name)
                for name, data_type in ENVELOPE.items()
            ]
        )


def publish_messages(
    df: DataFrame,
    key: ColumnOrName,
    feed: Feed,
    checkpoint: Location,
    *,
    repeat_as: str | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes each row to ``feed`` as a keyed JSON message."""
    messages = encode_messages(df, key, repeat_as).withColumnsRenamed(
        dict(feed.columns)
    )
    writer = messages.writeStream.format(feed.connector).options(**feed.options)
    parquet_options = {
        name: value
        for name, value in feed.options.items()
        if name.startswith("parquet.")
    }
    return start_query(writer, checkpoint, every=every, file_settings=parquet_options)


def publish_with_writer(
    df: DataFrame,
    writer: RowWriter,
    checkpoint: Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that passes each row to ``writer`` on the executors, at least once."""
    return start_query(df.writeStream.foreach(writer), checkpoint, every=every)
