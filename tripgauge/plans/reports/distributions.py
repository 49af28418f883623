"""Error distribution reports per city.

A scored error in whole seconds has 7,201 possible values, so these jobs use histograms with at most
that many rows per city, regardless of ride volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, stack

from tripgauge.functions.estimates import mean_error
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import utc_date
from tripgauge.operators.histograms import (
    clip_outliers,
    compute_bounded_percentiles,
    with_cdf_difference,
)
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import error_histogram, scored_rides

ERROR_PERCENTILES = {"p05_error_s": 5, "p50_error_s": 50, "p95_error_s": 95}
OUTLIER_DEVIATIONS = 3


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's p5, p50 and p95 estimate error in seconds over the full history.

    The values are exact, since the full histogram is as compact as a quantile sketch would be.
    """
    histogram = error_histogram(scored_rides(RideInputs(spark, data_dir)), "city")
    quantiles = compute_bounded_percentiles(
        histogram, ["city"], "error_s", "copies", ERROR_PERCENTILES
    )
    return quantiles.withColumnRenamed("total", "rides")


def error_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day drift in each city's error distribution.

    ``distance`` is the Kolmogorov-Smirnov statistic: 0 for equal distributions and at most 1.
    """
    rides = scored_rides(RideInputs(spark, data_dir))
    histogram = error_histogram(rides, "city", utc_date("end_ts").alias("day"))
    day = col("day")
    count = col("copies")
    zero = lit(0).cast("bigint")
    stacked = stack(lit(2), day, count, zero, date_add(day, 1), zero, count)
    daily_counts = histogram.select(
        "city", "error_s", stacked.alias("end_date", "today", "before")
    )

    keys = ["city", "end_date"]
    error = col("error_s")
    return (
        with_cdf_difference(daily_counts, keys, "error_s", "today", "before")
        .groupBy(*keys)
        .agg(
            F.sum("today").alias("rides"),
            F.sum("before").alias("previous_rides"),
            mean_error(F.sum(error * col("today")), F.sum("today")).alias("bias"),
            mean_error(F.sum(error * col("before")), F.sum("before")).alias(
                "previous_bias"
            ),
            F.max("share_gap").alias("distance"),
        )
        .where(all_present("distance"))
    )


def robust_city_bias(
    spark: SparkSession, data_dir: str, num_stddevs: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each city's bias after removing outliers by iterative sigma clipping."""
    histogram = error_histogram(scored_rides(RideInputs(spark, data_dir)), "city")
    return clip_outliers(histogram, ["city"], "error_s", "copies", num_stddevs).select(
        "city",
        col("total").alias("rides"),
        col("kept").alias("kept_rides"),
        col("passes").alias("rounds"),
        mean_error("kept_sum", "kept").alias("bias"),
        col("kept_min").alias("min_error_s"),
        col("kept_max").alias("max_error_s"),
    )
