"""Point-in-time bias lookups and jobs that use the bias to correct estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import (
    MICROSECOND,
    MINUTE,
    floor_time,
    period_index,
    shifted,
)
from tripgauge.operators.messages import flatten
from tripgauge.operators.running import asof_join
from tripgauge.operators.windows import explode_periods
from tripgauge.plans.feeds.ingest import STARTS
from tripgauge.plans.inputs import START_COLUMNS, RideInputs
from tripgauge.plans.rides import GOLD, WINDOW_KEY, ride_count, ride_sum, scored_rides
from tripgauge.plans.totals import as_totals, bias_windows, latest_bias, scored_totals
from tripgauge.session import materialize
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.table import StreamTable, VersionedTable

SERIES_STEP = 5 * MINUTE


def with_bias_as_of(df: DataFrame, totals: DataFrame, time_col: str) -> DataFrame:
    """Add ``window_end`` and ``bias`` from the city's latest window at or before ``time_col``."""
    windows = bias_windows(totals).select(*WINDOW_KEY, "bias")
    return asof_join(df, windows, ["city"], time_col, "window_end", MINUTE)


def bias_at_ride_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw start event to the bias as of its start time, with no staleness limit.

    Rides that ended at or after the start are excluded, which prevents data leakage in training.
    """
    inputs = RideInputs(spark, data_dir)
    starts = inputs.starts.read().select(*START_COLUMNS)
    return with_bias_as_of(starts, scored_totals(inputs), "start_ts")


def dense_bias_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed city's bias at five-minute intervals, forward-filled over idle periods.

    The series spans the landing times of the end events. ``age_mins`` is the age of each value.
    """
    inputs = RideInputs(spark, data_dir)
    first_period, last_period = (
        inputs.ends.read()
        .agg(
            period_index(shifted(F.min("landed_ts"), -MICROSECOND), SERIES_STEP) + 1,
            period_index(F.max("landed_ts"), SERIES_STEP),
        )
        .first()
    )
    periods = range(0) if first_period is None else range(first_period, last_period + 1)
    time_grid = explode_periods(
        inputs.cities.read().select("city"), periods, SERIES_STEP, "as_of"
    )
    age_mins = period_index("as_of", MINUTE) - period_index("window_end", MINUTE)
    series = with_bias_as_of(time_grid, scored_totals(inputs), "as_of")
    return series.select("city", "as_of", "bias", age_mins.alias("age_mins"))


def bias_correction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean absolute error before and after subtracting the current bias.

    Each ride is corrected using the window that ended in its start minute, if one exists.
    """
    columns = (
        "city",
        "start_ts",
        "end_ts",
        "estimate_mins",
        "duration_s",
        "error_mins",
        "copies",
    )
    rides = materialize(scored_rides(RideInputs(spark, data_dir)).select(*columns))
    windows = bias_windows(as_totals(rides)).select(*WINDOW_KEY, "bias")
    error = col("error_mins")
    return (
        rides.withColumn("window_end", floor_time("start_ts", MINUTE))
        .join(windows, list(WINDOW_KEY), "left")
        .groupBy("city")
        .agg(
            ride_count().alias("rides"),
            ride_count(all_present("bias")).alias("corrected_rides"),
            (ride_sum(F.abs(error)) / ride_count()).alias("raw_mae"),
            (ride_sum(F.abs(error - zeroifnull("bias"))) / ride_count()).alias(
                "corrected_mae"
            ),
        )
    )


def stream_corrected_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the estimate of each incoming start message with its city's latest stored bias.

    Only the city and estimate must be parseable. Estimates are unchanged for cities with no bias.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    bias_table = VersionedTable(
        warehouse, "served_bias", "The bias that corrects new estimates", GOLD
    )
    bias_table.publish(latest_bias(scored_totals(inputs)))

    table = StreamTable(
        warehouse, "corrected_estimates", "Estimates less their city's bias", GOLD
    )
    starts = flatten(
        STARTS.parse(table.follow(inputs.start_messages)), "record", "sequence_no"
    )
    corrected_mins = col("estimate_mins") - zeroifnull("bias")
    corrected_df = (
        starts.where(all_present("city", "estimate_mins"))
        .join(bias_table.read(), "city", "left")
        .select("sequence_no", "city", "estimate_mins", "bias")
        .withColumn("corrected_mins", corrected_mins)
    )
    refresh_table(corrected_df, table)
    return table.read()
