"""Payload validation, recovery and schema drift detection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tripgauge.functions.text import decode_any
from tripgauge.operators.messages import (
    FIELD_TYPE,
    Decoder,
    decode_messages,
    list_fields,
)
from tripgauge.plans.feeds.ingest import (
    ENDS,
    QUARANTINE_COLUMNS,
    EventFormat,
    union_feeds,
)
from tripgauge.plans.inputs import RideInputs
from tripgauge.sources.files import Source
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.table import StreamTable


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both feeds against their schemas and quarantine each invalid message with a reason.

    The quarantine table preserves the envelope and the original bytes. Returns the quarantined
    messages with their payload size and the names of any fields with type mismatches.
    """
    inputs = RideInputs(spark, data_dir)
    table = StreamTable(
        inputs.warehouse(output_dir),
        "bad_messages",
        "Messages that hold no clean ride event",
    )

    def read_bad_messages(event_format: EventFormat, feed: Source) -> DataFrame:
        parsed = event_format.parse(feed.stream())
        return parsed.where(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)

    table.bind_to(inputs.start_messages, inputs.end_messages)
    refresh_table(union_feeds(inputs, read_bad_messages), table)
    payload_size = length("data").cast("bigint").alias("data_bytes")
    return table.read().select(
        "feed", "sequence_no", "reason", "bad_fields", payload_size
    )


def parse_ends_quoted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ride ends, including those with quoted ids that would otherwise fail to join.

    Returns one row per message with a JSON object. ``recovered`` flags ids parsed from a string.
    """
    messages = RideInputs(spark, data_dir).end_messages.read()
    parsed = replace(ENDS, quoted_integers=True).parse(messages)
    json_objects = parsed.where(col("reason").isNull() | (col("reason") == FIELD_TYPE))
    return json_objects.select("sequence_no", "record.*", "recovered")


def decode_with_custom_decoder(
    spark: SparkSession, data_dir: str, decoder: Decoder = decode_any
) -> DataFrame:
    """Decode each start message to text. The default decoder also supports gzip and Latin-1.

    A custom ``decoder`` must return a struct of ``codec`` and ``text``.
    """
    decoded = decode_messages(
        RideInputs(spark, data_dir).start_messages.read(), decoder
    )
    return decoded.select("sequence_no", "codec", col("text").alias("payload"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed top-level fields and JSON types, with when each was first and last seen.

    A field that is not ``declared``, or that has multiple types, indicates that producers have
    drifted from the ingestion schema.
    """

    def list_observed_fields(event_format: EventFormat, feed: Source) -> DataFrame:
        is_declared = col("field_name").isin(event_format.schema.names)
        return list_fields(feed.read()).withColumn("declared", is_declared)

    return (
        union_feeds(RideInputs(spark, data_dir), list_observed_fields)
        .groupBy("feed", "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
            F.max("declared").alias("declared"),
        )
    )
