"""Jobs that build the tables by simulating one incremental run per day of landed rows.

Each run resumes from the previous checkpoint and stops once that day's rows are processed.
When rerun with the same ``output_dir``, a job continues with the newly landed rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tripgauge.functions.times import utc_date
from tripgauge.operators.windows import NO_DELAY
from tripgauge.plans.bias.tables import UP_TO_LATEST, UP_TO_WINDOWS, BiasTables
from tripgauge.plans.inputs import RideInputs, replay_by_day, deliveries
from tripgauge.plans.rides import PAIR_COLUMNS, ride_event_log, scoring_steps
from tripgauge.sources.files import Source
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.table import StreamTable, VersionedTable


def incremental_paired_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair start and end events in daily increments, even when they land days apart.

    Returns the complete pairs with the ``delivery_date`` on which the later event landed.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    step = scoring_steps()[0]
    table = StreamTable(warehouse, "paired_by_run", step.comment, step.tier)
    delivery_date = greatest("start_date", "end_date").alias("delivery_date")

    def refresh_pairs(starts: Source, ends: Source) -> None:
        log = ride_event_log(starts, ends, table, date=utc_date("landed_ts"))
        with log.new_pairs() as pairs:
            dated_pairs = pairs.select(*PAIR_COLUMNS, delivery_date)
            refresh_table(
                dated_pairs, table, [step.rule], all_rows=lambda: log.pairs_after(0)
            )

    for sources in deliveries(
        warehouse, bool(output_dir), starts=inputs.starts, ends=inputs.ends
    ):
        refresh_pairs(**sources)
    return table.read()


def incremental_window_bias(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay: timedelta = NO_DELAY,
) -> DataFrame:
    """Close bias windows in daily increments. Late rides do not update windows already written."""
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    for day in replay_by_day(warehouse, starts=inputs.starts, ends=inputs.ends):
        tables = BiasTables(warehouse, **day.sources, stored=UP_TO_WINDOWS, delay=delay)
        tables.refresh()
    return tables["window_bias"].read()


def latest_bias_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each city's latest bias daily and return the gold table's snapshot for each day.

    Late-arriving rows for a past day update the latest snapshot rather than that day's snapshot.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    history = VersionedTable(
        warehouse,
        "latest_bias_history",
        "The gold table after each run",
        partition_by="delivery_date",
    )
    max_date = (
        history.read().agg(F.max("delivery_date")).first()[0]
        if history.exists()
        else None
    )
    for day in replay_by_day(warehouse, starts=inputs.starts, ends=inputs.ends):
        tables = BiasTables(warehouse, **day.sources, stored=UP_TO_LATEST)
        tables.refresh()
        snapshot_date = greatest(day.date, lit(max_date))
        history.publish(
            tables["latest_bias"].read().withColumn("delivery_date", snapshot_date)
        )
    return history.read().select("delivery_date", "city", "bias")
