"""Profiles of the raw tables: volume, nulls, city spellings and ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import HOUR, SECOND, epoch_seconds, floor_time, utc_date
from tripgauge.operators.histograms import with_cumulative_counts, histogram_percentile
from tripgauge.operators.windows import with_event_time
from tripgauge.plans.cities import with_canonical_city
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import EVENT_DELAY
from tripgauge.session import materialize


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volume, nulls, distinct rides and event-time range per table and ingestion date."""
    per_ride = (
        with_event_time(
            RideInputs(spark, data_dir).raw_events(), "event_ts", EVENT_DELAY
        )
        .groupBy("source", utc_date("landed_ts").alias("landed_date"), "ride_id")
        .agg(
            count("*").alias("events"),
            count("event_ts").alias("timed_events"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    event_count = col("events")
    return per_ride.groupBy("source", "landed_date").agg(
        F.sum(event_count).alias("row_count"),
        F.sum(when(col("ride_id").isNull(), event_count).otherwise(0)).alias(
            "null_ids"
        ),
        F.sum(event_count - col("timed_events")).alias("null_times"),
        count("ride_id").alias("distinct_rides"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def city_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match city spellings in raw starts to the lookup table, since each becomes a feature key.

    ``match_kind`` is ``exact``, ``folded`` if only case and spaces differ, or ``none``.
    """
    inputs = RideInputs(spark, data_dir)
    spellings = (
        inputs.starts.read()
        .where(all_present("city"))
        .groupBy(col("city").alias("spelling"))
        .agg(count("*").alias("start_rows"))
    )
    return with_canonical_city(spellings, inputs.cities.read(), "spelling")


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag in seconds per table and hour to detect outages and clock skew.

    Percentiles are exact. ``early_rows`` counts rows ingested before their own event time.
    """
    lag = (epoch_seconds("landed_ts") - epoch_seconds("event_ts")).alias("lag_s")
    histogram = materialize(
        RideInputs(spark, data_dir)
        .raw_events()
        .where(all_present("event_ts"))
        .groupBy("source", floor_time("landed_ts", HOUR).alias("landed_hour"), lag)
        .agg(count("*").alias("events"))
    )
    keys = ["source", "landed_hour"]
    event_count, lag = col("events"), col("lag_s")
    return (
        with_cumulative_counts(histogram, keys, "lag_s", "events")
        .groupBy(*keys)
        .agg(
            F.sum(event_count).alias("row_count"),
            F.sum(when(lag < 0, event_count).otherwise(0)).alias("early_rows"),
            F.sum(when(lag > EVENT_DELAY // SECOND, event_count).otherwise(0)).alias(
                "late_rows"
            ),
            histogram_percentile("lag_s", 50).alias("p50_lag_s"),
            histogram_percentile("lag_s", 99).alias("p99_lag_s"),
            F.max(lag).alias("max_lag_s"),
        )
    )
