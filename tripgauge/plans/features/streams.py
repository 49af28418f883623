"""Streaming features other than the windowed bias."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    session_window,
    unix_micros,
)

from tripgauge.functions.estimates import error_seconds
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import (
    MINUTE,
    floor_time,
    format_interval,
    to_micros,
    shifted,
    utc_date,
)
from tripgauge.operators.windows import sliding_quantile
from tripgauge.plans.bias.tables import UP_TO_WINDOWS, BiasTables
from tripgauge.plans.inputs import RideInputs, deliveries
from tripgauge.plans.rides import BIAS_WINDOW, GOLD, SILVER, ride_event_log, score_pairs
from tripgauge.sources.files import Source
from tripgauge.streaming.queries import await_all
from tripgauge.streaming.sinks import for_each_new_batch, reduce_new_rows, refresh_table
from tripgauge.tables.merge import upsert
from tripgauge.tables.table import StreamTable, VersionedTable

HALF_LIFE = 30 * MINUTE
ALERT_BIAS_MINS = 5.0
ALERT_MIN_RIDES = 3

# Pre-aggregate rides in spans of this many half-lives so the weights cannot overflow a double.
_HALF_LIVES_PER_SPAN = 48

# A HyperLogLog sketch with 2^14 buckets has a relative error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def find_consecutive_breaches(
    windows: DataFrame, bias_mins: float, min_rides: int
) -> DataFrame:
    """Return one row per city and run of consecutive windows with ``abs(bias) > bias_mins``."""
    session_gap = format_interval(1.5 * BIAS_WINDOW.slide)
    return (
        windows.where((col("rides") >= min_rides) & (F.abs("bias") > bias_mins))
        .groupBy("city", session_window("window_end", session_gap))
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.max(F.abs("bias")).alias("peak_abs_bias"),
        )
        .drop("session_window")
    )


def stream_bias_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bias_mins: float = ALERT_BIAS_MINS,
    min_rides: int = ALERT_MIN_RIDES,
) -> DataFrame:
    """Emit one alert per run of consecutive windows in which a city breaches the bias threshold.

    An alert is inserted as soon as its first window closes and extended in place on later refreshes.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    tables = BiasTables(warehouse, inputs.starts, inputs.ends, stored=UP_TO_WINDOWS)
    tables.refresh()
    comment = "Stretches of minutes with a large bias"
    alerts = VersionedTable(warehouse, "bias_alerts", comment, GOLD, "alert_date")
    windows = alerts.follow(tables["window_bias"])
    merge_aggs = [
        F.max("last_window_end").alias("last_window_end"),
        F.sum("window_count").alias("window_count"),
        F.max("peak_abs_bias").alias("peak_abs_bias"),
    ]

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        breaches = _extend_stored_alerts(
            find_consecutive_breaches(batch, bias_mins, min_rides), alerts.read()
        )
        upsert(
            alerts,
            _with_alert_date(breaches),
            ["city", "first_window_end"],
            merge_aggs,
            batch_id,
        )

    alerts.create(
        _with_alert_date(
            find_consecutive_breaches(windows, bias_mins, min_rides)
        ).schema
    )
    await_all([for_each_new_batch(windows, alerts, upsert_batch)])
    return alerts.read().drop("alert_date")


def decayed_bias(
    rides: DataFrame, previous_result: DataFrame | None = None
) -> DataFrame:
    """Compute each city's exponentially weighted mean error, halving weights every half-life.

    A ride's age is relative to the city's latest ride. Merging in ``previous_result`` is exact,
    because moving the reference time scales all of its weights by the same factor.
    """
    span_start = floor_time("end_ts", _HALF_LIVES_PER_SPAN * HALF_LIFE)
    weight = _decay_weight(col("end_ts"), span_start)
    partials = rides.groupBy("city", span_start.alias("weighed_at")).agg(
        count("*").alias("rides"),
        F.max("end_ts").alias("last_end_ts"),
        F.sum(weight).alias("total_weight"),
        _weighted_mean("error_mins", weight).alias("decayed_bias"),
    )
    if previous_result is not None:
        partials = partials.unionByName(
            previous_result.withColumn("weighed_at", col("last_end_ts"))
        )

    latest_ts = F.max("last_end_ts").over(Window.partitionBy("city"))
    return (
        partials.withColumn(
            "weight", col("total_weight") * _decay_weight(col("weighed_at"), latest_ts)
        )
        .groupBy("city")
        .agg(
            F.sum("rides").alias("rides"),
            F.max("last_end_ts").alias("last_end_ts"),
            F.sum("weight").alias("total_weight"),
            _weighted_mean("decayed_bias", col("weight")).alias("decayed_bias"),
        )
    )


def refresh_decayed_bias(starts: Source, ends: Source, table: VersionedTable) -> None:
    """Merge newly scored rides into the decayed bias table, which has one row per city."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.publish(decayed_bias(batch, table.read()), batch_id)

    with ride_event_log(starts, ends, table).new_pairs(ordered=True) as pairs:
        rides = score_pairs(pairs)
        table.create(decayed_bias(rides).schema)
        await_all([for_each_new_batch(rides, table, merge_batch)])


def stream_decayed_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an exponentially decayed bias per city, including late-arriving rides.

    Without an ``output_dir`` to resume from, the history is replayed with one run per day.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    table = VersionedTable(warehouse, "decayed_bias", "Each city's smoothed bias", GOLD)
    for sources in deliveries(
        warehouse, bool(output_dir), starts=inputs.starts, ends=inputs.ends
    ):
        refresh_decayed_bias(**sources, table=table)
    return table.read()


def approx_window_median_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the approximate median error per city and closed window, which is robust to outliers."""
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    tables = BiasTables(warehouse, inputs.starts, inputs.ends, stored=["errors"])
    tables.refresh()
    error = error_seconds("estimate_mins", "duration_s")
    table = StreamTable(
        warehouse, "window_median_error", "Each window's median error", SILVER
    )
    table.bind_to("sketches per minute", tables["errors"])
    medians = sliding_quantile(
        tables["errors"].stream(),
        ["city"],
        "end_ts",
        BIAS_WINDOW,
        error,
        0.5,
        reducer=partial(reduce_new_rows, folder=table.folder / "minutes"),
        tasks=warehouse.state.partitions,
    )
    refresh_table(medians.toDF("city", "window_end", "rides", "median_error_s"), table)
    return table.read()


def approx_distinct_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct rides per city, so duplicates don't inflate demand.

    The stream stores one fixed-size HyperLogLog sketch per city and day instead of the ride ids.
    """
    inputs = RideInputs(spark, data_dir)
    comment = "A sketch of the ride ids per city and day"
    table = VersionedTable(
        inputs.warehouse(output_dir),
        "ride_sketches",
        comment,
        partition_by="start_date",
    )
    starts = table.follow(inputs.starts).where(
        all_present("ride_id", "start_ts", "city")
    )
    merge_aggs = [
        F.sum("start_rows").alias("start_rows"),
        hll_union_agg("sketch").alias("sketch"),
    ]

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(table, _build_ride_sketches(batch), ["city"], merge_aggs, batch_id)

    table.create(_build_ride_sketches(starts).schema)
    await_all([for_each_new_batch(starts, table, upsert_batch)])
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("city").orderBy("start_date")
    )
    return table.read().select(
        "city",
        "start_date",
        "start_rows",
        hll_sketch_estimate("sketch").alias("day_rides"),
        hll_sketch_estimate(cumulative_sketch).alias("rides_to_date"),
    )


def _extend_stored_alerts(breaches: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Assign a stored alert's ``first_window_end`` to the breach that directly follows it."""
    next_window_end = shifted("last_window_end", BIAS_WINDOW.slide).alias(
        "first_window_end"
    )
    previous_alerts = stored_alerts.select(
        "city", next_window_end, col("first_window_end").alias("since")
    )
    return (
        breaches.join(previous_alerts, ["city", "first_window_end"], "left")
        .withColumn("first_window_end", coalesce("since", "first_window_end"))
        .drop("since")
    )


def _with_alert_date(breaches: DataFrame) -> DataFrame:
    return breaches.withColumn("alert_date", utc_date("first_window_end"))


def _build_ride_sketches(starts: DataFrame) -> DataFrame:
    return (
        starts.groupBy("city", utc_date("start_ts").alias("start_date"))
        .agg(
            count("*").alias("start_rows"),
            hll_sketch_agg("ride_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .select("city", "start_rows", "sketch", "start_date")
    )


def _weighted_mean(value_col: str, weight: Column) -> Column:
    return F.sum(weight * col(value_col)) / F.sum(weight)


def _decay_weight(
    event_ts: Column, reference_ts: Column, half_life: timedelta = HALF_LIFE
) -> Column:
    return F.pow(
        0.5, (unix_micros(reference_ts) - unix_micros(event_ts)) / to_micros(half_life)
    )
