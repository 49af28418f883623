"""Estimate accuracy by market, city, day, local hour and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping, percentile, row_number, when

from tripgauge.functions.estimates import SECONDS_PER_MINUTE, mean_error
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import local_hour, utc_date
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import (
    error_histogram,
    ride_bias,
    ride_count,
    ride_sum,
    scored_rides,
)
from tripgauge.plans.totals import bias_windows, scored_totals

NO_MARKET = "unassigned"


def bias_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bias and mean absolute error per city and day, per city, per market and in total."""
    inputs = RideInputs(spark, data_dir)
    daily_totals = (
        scored_rides(inputs)
        .groupBy("city", utc_date("end_ts").alias("end_date"))
        .agg(
            ride_count().alias("rides"),
            ride_sum(col("error_s")).alias("total"),
            ride_sum(F.abs("error_s")).alias("absolute"),
        )
    )
    level = (
        when(grouping("market") == 1, "total")
        .when(grouping("city") == 1, "market")
        .when(grouping("end_date") == 1, "city")
        .otherwise("day")
    )
    return (
        daily_totals.join(inputs.cities.read(), "city", "left")
        .fillna({"market": NO_MARKET})
        .rollup("market", "city", "end_date")
        .agg(
            level.alias("level"),
            F.sum("rides").alias("rides"),
            mean_error(F.sum("total"), F.sum("rides")).alias("bias"),
            mean_error(F.sum("absolute"), F.sum("rides")).alias("mae"),
        )
        .select("level", "market", "city", "end_date", "rides", "bias", "mae")
    )


def local_hour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's mean and median error by local start hour.

    Cities without a UTC offset in the city lookup table are excluded.
    """
    inputs = RideInputs(spark, data_dir)
    cities = inputs.cities.read().where(all_present("utc_offset_mins"))
    hour = local_hour("start_ts", "utc_offset_mins").alias("local_hour")
    median = percentile("error_s", 0.5, col("copies")) / SECONDS_PER_MINUTE
    hourly_stats = (
        error_histogram(scored_rides(inputs).join(cities, "city"), "city", hour)
        .groupBy("city", "local_hour")
        .agg(
            ride_count().alias("rides"),
            ride_bias().alias("bias"),
            median.alias("median_error"),
        )
    )
    city_ride_count = F.sum("rides").over(Window.partitionBy("city"))
    return hourly_stats.withColumn("ride_share", col("rides") / city_ride_count)


def top_biased_cities(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top ``places`` cities by absolute bias for each minute.

    Ties are broken by ride count descending, then by city name.
    """
    windows = bias_windows(scored_totals(RideInputs(spark, data_dir)))
    sort_order = F.abs("bias").desc(), desc("rides"), "city"
    rank_window = Window.partitionBy("window_end").orderBy(*sort_order)
    ranked = windows.withColumn("place", row_number().over(rank_window))
    top_cities = ranked.where(col("place") <= places)
    return top_cities.select("window_end", "place", "city", "rides", "bias")
