"""Batch analysis of late data dropped by watermarks, based on each row's ingestion time.

A ride's high-water mark (``mark``) is the latest end time of any scored ride that arrived before
it. The watermark is that value minus the allowed delay. Windows that end at or before the
watermark are already closed, so the ride is dropped from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tripgauge.functions.columns import floor_div
from tripgauge.functions.estimates import mean_error
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    period_index,
    period_start,
)
from tripgauge.operators.running import max_before
from tripgauge.operators.windows import aggregate_spans
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import BIAS_WINDOW, labelled_events, scored_arrivals
from tripgauge.plans.totals import as_totals, compute_totals
from tripgauge.session import materialize

DELAYS_S = (0, 10, 60, 300, 1800, 3600)
JOIN_DELAYS_S = (10, 60, 600, 3600, 21600, 86400)


def stream_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a daily refresh drops late rides that a batch recomputation includes.

    ``rides`` and ``bias`` are the batch values; the ``served_`` columns are the streaming values.
    """
    inputs = RideInputs(spark, data_dir)
    day = unix_micros(floor_time("landed_ts", DAY))
    events = labelled_events(inputs.starts.read(), inputs.ends.read(), day=day)
    totals = compute_totals(*events, by_start=["start_day"], by_end=["end_day"])
    panes = _with_watermarks(
        totals.withColumn("arrival", greatest("start_day", "end_day"))
    )
    is_late = col("window_end") <= _last_closed_window(lit(0))
    served_rides = F.sum(when(is_late, 0).otherwise(col("rides")))
    served_error_sum = F.sum(when(is_late, 0).otherwise(col("error_sum")))
    measures = [
        F.sum("rides").alias("rides"),
        mean_error(F.sum("error_sum"), F.sum("rides")).alias("bias"),
        served_rides.alias("served_rides"),
        mean_error(served_error_sum, served_rides).alias("served_bias"),
    ]
    first_window = col("minute") + 1
    last_window = col("minute") + BIAS_WINDOW.panes
    return (
        aggregate_spans(
            panes, ["city"], first_window, last_window, "window_end", measures
        )
        .where(col("served_rides") < col("rides"))
        .withColumn("window_end", period_start("window_end", BIAS_WINDOW.slide))
    )


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, delays_s: Sequence[int] = DELAYS_S
) -> DataFrame:
    """Count the rides per city that each watermark delay would drop from some or all windows."""
    inputs = RideInputs(spark, data_dir)
    arrivals = scored_arrivals(
        inputs.starts.read(), inputs.ends.read(), unix_micros("landed_ts")
    )
    panes = _with_watermarks(as_totals(arrivals, keep=["arrival"]))
    windows_late = _last_closed_window(col("delay_s")) - col("minute")
    rides, missed = col("rides"), col("missed")
    return (
        panes.withColumn("delay_s", explode(lit(list(delays_s))))
        .withColumn(
            "missed", least(greatest(windows_late, lit(0)), lit(BIAS_WINDOW.panes))
        )
        .groupBy("city", "delay_s")
        .agg(
            F.sum(rides).alias("rides"),
            _count_rides_where(missed.between(1, BIAS_WINDOW.panes - 1)).alias(
                "partly_lost"
            ),
            _count_rides_where(missed == BIAS_WINDOW.panes).alias("fully_lost"),
            F.sum(rides * missed).alias("missed_windows"),
        )
    )


def join_delay_sweep(
    spark: SparkSession, data_dir: str, delays_s: Sequence[int] = JOIN_DELAYS_S
) -> DataFrame:
    """Count the starts and ends that a stream-stream join would drop for each watermark delay.

    An event is late if, before it was ingested, the maximum event time of both tables had reached
    its event time plus the delay. Events with a null ID or timestamp never join and are excluded.
    """
    landed_us = unix_micros("landed_ts").alias("landed")
    event_us = unix_micros("event_ts")
    events = (
        RideInputs(spark, data_dir)
        .raw_events()
        .where(all_present("ride_id", "event_ts"))
    )
    max_times = materialize(
        events.groupBy(landed_us)
        .pivot("source", ["ride_starts", "ride_ends"])
        .agg(F.max(event_us))
    )
    max_times = max_before(
        max_times, [], "landed", "ride_starts", "start_mark", to_micros(HOUR)
    )
    max_times = max_before(
        max_times, [], "landed", "ride_ends", "end_mark", to_micros(HOUR)
    )
    progress_us = when(
        all_present("start_mark", "end_mark"), least("start_mark", "end_mark")
    )

    delay_stats = [
        struct(
            lit(delay_s).alias("delay_s"),
            count("*").alias("events"),
            count_if(event_us + to_micros(delay_s * SECOND) <= progress_us).alias(
                "late_events"
            ),
        )
        for delay_s in sorted(set(delays_s))
    ]
    return (
        events.select("source", "event_ts", landed_us)
        .join(materialize(max_times), "landed")
        .groupBy("source")
        .agg(array(*delay_stats).alias("lines"))
        .select("source", inline("lines"))
        .withColumn("late_share", col("late_events") / col("events"))
    )


def _with_watermarks(totals: DataFrame) -> DataFrame:
    """Aggregate totals by city, ``arrival`` and end ``minute``, and add the high-water ``mark``."""
    minute = period_index("end_ts", BIAS_WINDOW.slide).alias("minute")
    panes = materialize(
        totals.groupBy("city", "arrival", minute).agg(
            F.sum("rides").alias("rides"),
            F.sum("error_sum").alias("error_sum"),
            F.max(unix_micros("end_ts")).alias("latest_end"),
        )
    )
    arrivals = panes.groupBy("arrival").agg(F.max("latest_end").alias("latest_end"))
    max_times = max_before(
        arrivals, [], "arrival", "latest_end", "mark", to_micros(HOUR)
    )
    return panes.drop("latest_end").join(max_times.drop("latest_end"), "arrival")


def _last_closed_window(delay_s: Column) -> Column:
    watermark = col("mark") - delay_s.cast("bigint") * to_micros(SECOND)
    return floor_div(watermark, to_micros(BIAS_WINDOW.slide))


def _count_rides_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rides")).otherwise(0))
