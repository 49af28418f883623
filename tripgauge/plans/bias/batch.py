"""Batch bias jobs over the current contents of the raw tables. No ride is dropped as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from tripgauge.operators.pairing import pair_events
from tripgauge.plans.cities import with_canonical_city
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import (
    BIAS_DESCRIPTION,
    RIDE_PAIRING,
    SILVER,
    UNCONVERTED_UNIT_SECONDS,
    WINDOW_KEY,
    apply_steps,
    join_batch_pairs,
    score_pairs,
    scoring_steps,
)
from tripgauge.plans.totals import (
    as_totals,
    bias_windows,
    latest_bias,
    per_minute,
    scored_totals,
)
from tripgauge.tables.table import VersionedTable
from tripgauge.tables.warehouse import Warehouse


def latest_bias_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest estimate bias in minutes, including windows that are still open."""
    return latest_bias(scored_totals(RideInputs(spark, data_dir)))


def ride_errors_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride errors with the unconverted formula, which subtracts seconds from minutes."""
    steps = scoring_steps(UNCONVERTED_UNIT_SECONDS)
    pairs = join_batch_pairs(RideInputs(spark, data_dir), ordered=True)
    return apply_steps(pairs, steps).select(*steps[-1].columns)


def window_bias_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all bias windows with the unconverted formula, to check feature history built on it."""
    totals = scored_totals(RideInputs(spark, data_dir), UNCONVERTED_UNIT_SECONDS)
    return bias_windows(totals, UNCONVERTED_UNIT_SECONDS).select(
        *WINDOW_KEY, "rides", "bias"
    )


def backfill_windows(inputs: RideInputs, warehouse: Warehouse) -> VersionedTable:
    """Recompute all bias windows from the full history and overwrite their table."""
    table = VersionedTable(warehouse, "window_bias_history", BIAS_DESCRIPTION, SILVER)
    table.publish(
        bias_windows(scored_totals(inputs)).select(*WINDOW_KEY, "rides", "bias")
    )
    return table


def window_bias_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the full history of 30-minute bias windows. A rerun overwrites the table."""
    inputs = RideInputs(spark, data_dir)
    return backfill_windows(inputs, inputs.warehouse(output_dir)).read()


def deduplicated_window_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias windows from one start and one end per ride, so duplicates add no weight.

    Keeps each ride's earliest-landed row without nulls, even if it later fails a quality rule.
    """
    inputs = RideInputs(spark, data_dir)

    def deduplicate_by_ride(events: DataFrame, *value_cols: str) -> DataFrame:
        earliest_record = F.min(struct("landed_ts", *value_cols)).alias("first")
        per_ride = events.dropna().groupBy("ride_id").agg(earliest_record)
        return per_ride.select("ride_id", "first.*").drop("landed_ts")

    starts = deduplicate_by_ride(
        inputs.starts.read(), "start_ts", "estimate_mins", "city"
    )
    ends = deduplicate_by_ride(inputs.ends.read(), "end_ts")
    rides = score_pairs(pair_events(starts, ends, RIDE_PAIRING))
    return bias_windows(as_totals(rides)).select(*WINDOW_KEY, "rides", "bias")


def listed_city_window_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias windows after normalizing city spellings to their canonical names.

    An unmatched spelling is kept as a separate city, so no rides are dropped.
    """
    inputs = RideInputs(spark, data_dir)
    minute_totals = with_canonical_city(
        per_minute(scored_totals(inputs)), inputs.cities.read(), "city"
    )
    normalized = minute_totals.withColumn("city", coalesce("listed_city", "city"))
    return bias_windows(normalized).select(*WINDOW_KEY, "rides", "bias")
