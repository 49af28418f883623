"""End-to-end jobs from the message feeds to the registered feature table, one-off or continuous."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import closing
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripgauge.functions.times import MINUTE
from tripgauge.operators.windows import NO_DELAY
from tripgauge.plans.bias.tables import BiasTables
from tripgauge.plans.feeds.ingest import Ingest, create_ingests, refresh_ingests
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import BIAS_DESCRIPTION, WINDOW_KEY
from tripgauge.sources.feeds import Feed
from tripgauge.streaming.queries import await_any, running
from tripgauge.tables.catalog import register_features


class FeaturePipeline:
    """The two ingests and the six derived tables that stream from their raw tables."""

    def __init__(
        self, starts: Ingest, ends: Ingest, delay: timedelta = NO_DELAY
    ) -> None:
        self.ingests = starts, ends
        self.derived = BiasTables(
            starts.raw.warehouse, starts.raw, ends.raw, delay=delay
        )
        self.features = self.derived["window_bias"]

    def refresh(self) -> None:
        """Process the new messages through every table, then return."""
        refresh_ingests(*self.ingests)
        self.derived.refresh()

    def reset(self) -> None:
        """Delete all rows and checkpoints so that the feeds are replayed from the beginning."""
        self.derived.reset()
        for ingest in self.ingests:
            ingest.reset()

    def register(self) -> None:
        register_features(
            self.features.spark, self.features.name, WINDOW_KEY, BIAS_DESCRIPTION
        )

    def updates(self, every: timedelta = MINUTE) -> Iterator[DataFrame]:
        """Run the ingests on a processing-time trigger and yield the gold table after each refresh.

        The derived tables are refreshed as soon as a trigger has ingested data, so a message
        waits for only one trigger. The ingests stop when the iterator is closed.
        """
        with running(ingest.start(every) for ingest in self.ingests) as queries:
            is_running = await_any(
                queries, lambda: None not in _get_source_offsets(queries)
            )
            while is_running:
                offsets = _get_source_offsets(queries)
                self.derived.refresh()
                yield self.derived["latest_bias"].read()
                is_running = _await_new_rows(queries, offsets, every)


def messages_to_bias_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay: timedelta = NO_DELAY,
    quoted_ids: bool = False,
    full_refresh: bool = False,
    start_feed: Feed | None = None,
    end_feed: Feed | None = None,
    namespace: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Build and register a table of estimate bias per city and minute from the two message feeds.

    Ingests the messages, quarantines invalid ones, refreshes the bronze, silver and gold tables,
    and validates the feature table's key. Returns the closed windows. When rerun with the same
    ``output_dir``, every stage resumes from its checkpoint, unless ``full_refresh`` is set to
    replay the feeds. ``quoted_ids`` also accepts end events whose ride id was sent as a string.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, namespace, file_format)
    ingests = create_ingests(inputs, warehouse, quoted_ids, start_feed, end_feed)
    pipeline = FeaturePipeline(*ingests, delay)
    if full_refresh:
        pipeline.reset()
    pipeline.refresh()
    pipeline.register()
    return pipeline.features.read().select(*WINDOW_KEY, "bias")


def continuous_bias_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forever: bool = False,
    every: timedelta = MINUTE,
    delay: timedelta = NO_DELAY,
    quoted_ids: bool = False,
    start_feed: Feed | None = None,
    end_feed: Feed | None = None,
    namespace: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest on a processing-time trigger and refresh all derived tables as messages arrive.

    Writes the same tables as ``messages_to_bias_features``, pairing events regardless of lateness.
    With ``forever``, the job runs until a query fails or it is interrupted. Otherwise it returns
    the gold table once it reflects the messages from the first trigger.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir, namespace, file_format)
    ingests = create_ingests(inputs, warehouse, quoted_ids, start_feed, end_feed)
    pipeline = FeaturePipeline(*ingests, delay)
    with closing(pipeline.updates(every)) as updates:
        for update_index, _ in enumerate(updates):
            if update_index == 0:
                pipeline.register()
            if not forever:
                break
    return pipeline.derived["latest_bias"].read()


def _get_source_offsets(queries: Sequence[StreamingQuery]) -> list[list[str] | None]:
    """Return each query's source end offsets, or ``None`` until its first trigger completes."""
    reports = [query.lastProgress for query in queries]
    return [
        report and [source.endOffset for source in report.sources] for report in reports
    ]


def _await_new_rows(
    queries: Sequence[StreamingQuery], last_offsets: list, every: timedelta
) -> bool:
    """Wait for new rows, then up to one more interval for the other feed's trigger to complete."""
    if not await_any(queries, lambda: _get_source_offsets(queries) != last_offsets):
        return False
    deadline = time.monotonic() + every.total_seconds()

    def is_idle_or_timed_out() -> bool:
        is_trigger_active = any(query.status["isTriggerActive"] for query in queries)
        return not is_trigger_active or time.monotonic() > deadline

    return await_any(queries, is_idle_or_timed_out)
