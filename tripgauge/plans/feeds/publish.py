"""Jobs that publish ride events as JSON messages and return the resulting contents of the sink."""

from __future__ import annotations

from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripgauge.functions.payloads import encode_json
from tripgauge.functions.text import decode_text
from tripgauge.functions.times import SECOND
from tripgauge.operators.messages import parse_messages
from tripgauge.plans.feeds.ingest import STARTS, create_ingests, read_landed_events
from tripgauge.plans.inputs import START_SCHEMA, RideInputs, deliveries
from tripgauge.sources.feeds import Feed, publish_messages, publish_with_writer
from tripgauge.sources.files import Source, bind_checkpoint_to_sources
from tripgauge.storage import Location
from tripgauge.streaming.queries import (
    await_any,
    process_available_input,
    await_all,
    running,
)
from tripgauge.streaming.writers import FolderWriter, RowWriter

NULL_ID_PARTITION_KEY = "none"
CONSTANT_PARTITION_KEY = "partitionkey"
REPEATED_FIELDS = "json"

SENT_END_SCHEMA = "end_ts timestamp, ride_id string"


class Publisher:
    """Publishes the ``ddl`` fields of each source row to ``feed`` (default: files in ``folder``).

    The ride id is the partition key, so that messages are distributed across shards.
    """

    def __init__(
        self, rows: Source, ddl: str, folder: Location, feed: Feed | None = None
    ) -> None:
        bind_checkpoint_to_sources(folder, rows)
        self.feed = feed or Feed.files(folder / "messages")
        self._rows = rows
        self._schema = StructType.fromDDL(ddl)
        self._folder = folder

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        fields = [col(field.name).cast(field.dataType) for field in self._schema]
        return publish_messages(
            self._rows.stream().select(*fields),
            coalesce(col("ride_id").cast("string"), lit(NULL_ID_PARTITION_KEY)),
            self.feed,
            self._folder / "checkpoint",
            repeat_as=REPEATED_FIELDS,
            every=every,
        )

    def run(self, every: timedelta | None = None) -> DataFrame:
        """Publish new rows once, or at interval ``every`` until stopped, and read the feed back."""
        await_all([self.start(every)])
        return _parse_published_messages(self.feed.read(), self._schema)


def publish_ride_starts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Publish each raw ride start as a keyed JSON message to ``feed``, or to files by default.

    If ``every`` is set, the job publishes new rows at that trigger interval until it is stopped.
    """
    inputs = RideInputs(spark, data_dir)
    folder = inputs.warehouse(output_dir).root / "start_feed"
    return Publisher(inputs.starts, START_SCHEMA, folder, feed).run(every)


def publish_ride_ends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Publish each raw ride end as a keyed JSON message, serializing the ride id as a string.

    If ``every`` is set, the job publishes new rows at that trigger interval until it is stopped.
    """
    inputs = RideInputs(spark, data_dir)
    folder = inputs.warehouse(output_dir).root / "end_feed"
    return Publisher(inputs.ends, SENT_END_SCHEMA, folder, feed).run(every)


def continuous_feed_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_feed: Feed | None = None,
    end_feed: Feed | None = None,
    every: timedelta = SECOND / 10,
    forever: bool = False,
) -> DataFrame:
    """Run both publishers and both ingests concurrently, routing every event through its feed.

    Without an ``output_dir`` to resume from, the history is replayed one day at a time. The queries
    stop once all rows are ingested, unless ``forever`` is set. Returns both new raw tables' events.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    batches = iter(
        deliveries(warehouse, bool(output_dir), starts=inputs.starts, ends=inputs.ends)
    )
    sources = next(batches)
    starts = Publisher(
        sources["starts"], START_SCHEMA, warehouse.root / "start_feed", start_feed
    )
    ends = Publisher(
        sources["ends"], SENT_END_SCHEMA, warehouse.root / "end_feed", end_feed
    )
    ingests = create_ingests(inputs, warehouse, True, starts.feed, ends.feed)

    with running(stage.start(every) for stage in (starts, ends, *ingests)) as queries:
        for _ in chain([sources], batches):
            for query in queries:
                process_available_input(query)
        if forever:
            await_any(queries)
    return read_landed_events(*ingests)


def publish_with_custom_writer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = CONSTANT_PARTITION_KEY,
    writer: RowWriter | None = None,
) -> DataFrame:
    """Publish each raw ride start through a row writer, which by default writes to a directory.

    ``writer`` receives rows with the JSON text in ``payload``. Returns that directory's messages.
    """
    inputs = RideInputs(spark, data_dir)
    folder = inputs.warehouse(output_dir).root / "written_starts"
    bind_checkpoint_to_sources(folder, inputs.starts)
    sink_dir = (folder / "messages").make_folder()
    rows = inputs.starts.stream().select(
        encode_json(*STARTS.schema.names).alias("payload")
    )
    await_all(
        [
            publish_with_writer(
                rows, writer or FolderWriter(sink_dir.uri, key), folder / "checkpoint"
            )
        ]
    )

    published = spark.read.json(sink_dir.path, FolderWriter.SCHEMA)
    messages = published.select(
        "partition_key", col("payload").cast("binary").alias("data")
    )
    return _parse_published_messages(messages, STARTS.schema).drop("payload")


def _parse_published_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    parsed = parse_messages(messages, schema, decoder=decode_text)
    return parsed.select("partition_key", col("text").alias("payload"), "record.*")
