"""Streaming jobs that deduplicate raw start events and detect unfinished rides."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import shifted, utc_date
from tripgauge.plans.inputs import START_COLUMNS, RideInputs, deliveries
from tripgauge.plans.rides import BRONZE, EVENT_DELAY, RIDE_PAIRING
from tripgauge.streaming.overdue import TOO_LATE, refresh_overdue_starts
from tripgauge.streaming.sinks import refresh_distinct
from tripgauge.tables.table import VersionedTable


def stream_dedup_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent and replayed events in the start stream.

    Starts that differ in any field are distinct events. Each event keeps the ``delivery_date`` on
    which it first landed. Without an ``output_dir`` to resume from, the history is replayed with
    one run per day.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    table = VersionedTable(
        warehouse, "distinct_starts", "Each ride start once", BRONZE, "batch_id"
    )
    delivery_date = utc_date("landed_ts").alias("delivery_date")
    for sources in deliveries(warehouse, bool(output_dir), starts=inputs.starts):
        starts = table.follow(sources["starts"]).where(all_present("ride_id"))
        refresh_distinct(
            starts.select(*START_COLUMNS, delivery_date), table, START_COLUMNS
        )
    return table.read().drop("batch_id")


def stream_unfinished_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay: timedelta = EVENT_DELAY,
) -> DataFrame:
    """Report starts with no matching end within an hour, which the inner join silently drops.

    A start is emitted once event time in both streams is more than ``delay`` past its ``deadline``.
    It is buffered in a state table until then, and evicted afterwards. A start that arrives after
    that point cannot be evaluated, so it is stored as ``too_late`` and excluded from the result.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    comment = "Rides without a timely end"
    overdue = VersionedTable(warehouse, "unfinished", comment, partition_by="batch_id")
    state = VersionedTable(
        warehouse, "recent_events", "Ride events that may still be matched"
    )
    state.bind_to(inputs.starts, inputs.ends, overdue)
    starts = inputs.starts.stream().select(*START_COLUMNS)
    refresh_overdue_starts(
        starts, inputs.ends.stream(), RIDE_PAIRING, delay, overdue, state
    )
    deadline = shifted("start_ts", RIDE_PAIRING.max_gap).alias("deadline")
    return overdue.read().where(~col(TOO_LATE)).select(*START_COLUMNS, deadline)
