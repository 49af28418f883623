"""Additional batch features per city and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from tripgauge.functions.estimates import SECONDS_PER_MINUTE, mean_error
from tripgauge.functions.times import (
    MICROSECOND,
    MINUTE,
    period_index,
    period_start,
    shifted,
)
from tripgauge.operators.windows import (
    Measure,
    aggregate_spans,
    sliding_aggregate,
    trailing_sums,
)
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import (
    BIAS_WINDOW,
    SILVER,
    WINDOW_KEY,
    ride_count,
    ride_sum,
    scored_rides,
)
from tripgauge.plans.totals import scored_totals
from tripgauge.tables.catalog import register_features
from tripgauge.tables.table import VersionedTable

HORIZONS_MINS = (5, 30, 120)
HORIZON_SLIDE = 5 * MINUTE


def multi_horizon_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a wide feature table of each city's bias over the last 5, 30 and 120 minutes.

    Each city has a row every five minutes, provided the longest horizon contains at least one ride.
    """
    inputs = RideInputs(spark, data_dir)
    horizons = {str(minutes): minutes * MINUTE for minutes in HORIZONS_MINS}
    values = {"rides": col("rides"), "errors": col("error_sum")}
    sums = trailing_sums(
        scored_totals(inputs), ["city"], "end_ts", HORIZON_SLIDE, horizons, values
    )
    features = []
    for label in horizons:
        bias = mean_error(f"errors_{label}", f"rides_{label}")
        features += [f"rides_{label}", bias.alias(f"bias_{label}")]

    description = (
        "Each city's rides and estimate bias over several horizons before window_end"
    )
    table = VersionedTable(
        inputs.warehouse(output_dir), "multi_horizon_bias", description, SILVER
    )
    table.publish(sums.select(*WINDOW_KEY, *features))
    register_features(spark, table.name, WINDOW_KEY, description)
    return table.read()


def window_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-window error magnitude and spread in minutes, which a near-zero mean can hide."""
    error = col("error_s")
    measures = {
        "rides": Measure(ride_count()),
        "total": Measure(ride_sum(error)),
        "absolute": Measure(ride_sum(F.abs(error))),
        "squared": Measure(ride_sum((error * error).cast("double"))),
        "least": Measure(F.min(error), F.min),
        "greatest": Measure(F.max(error), F.max),
        "overruns": Measure(ride_count(error < 0)),
    }
    rides = scored_rides(RideInputs(spark, data_dir))
    return sliding_aggregate(rides, ["city"], "end_ts", BIAS_WINDOW, measures).select(
        *WINDOW_KEY,
        "rides",
        mean_error("total", "rides").alias("bias"),
        mean_error("absolute", "rides").alias("mae"),
        (sqrt(col("squared") / col("rides")) / SECONDS_PER_MINUTE).alias("rmse"),
        (col("least") / SECONDS_PER_MINUTE).alias("min_error"),
        (col("greatest") / SECONDS_PER_MINUTE).alias("max_error"),
        (col("overruns") / col("rides")).alias("overrun_share"),
    )


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and overdue (past their estimate) scored rides per city at each whole minute."""
    spans = (
        scored_rides(RideInputs(spark, data_dir))
        .groupBy(
            "city",
            (period_index(shifted("start_ts", -MICROSECOND), MINUTE) + 1).alias(
                "first"
            ),
            period_index(shifted("end_ts", -MICROSECOND), MINUTE).alias("last"),
            (period_index("start_ts", MINUTE) + col("estimate_mins")).alias("due"),
        )
        .agg(ride_count().alias("copies"))
    )
    count_aggs = [
        ride_count().alias("active_rides"),
        ride_count(col("minute_ts") > col("due")).alias("overdue_rides"),
    ]
    per_minute = aggregate_spans(
        spans, ["city"], col("first"), col("last"), "minute_ts", count_aggs
    )
    return per_minute.withColumn("minute_ts", period_start("minute_ts", MINUTE))
