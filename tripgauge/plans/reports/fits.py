"""Simple descriptive models of estimate error, fitted from aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tripgauge.functions.estimates import SECONDS_PER_MINUTE, mean_error
from tripgauge.functions.times import HOURS_PER_DAY
from tripgauge.operators.effects import fit_two_way_effects
from tripgauge.plans.cities import with_local_hour
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import ride_count, scored_rides
from tripgauge.plans.totals import compute_totals
from tripgauge.session import create_report_df

EFFECT_ITERATIONS = 10


def city_hour_effects(
    spark: SparkSession, data_dir: str, iterations: int = EFFECT_ITERATIONS
) -> DataFrame:
    """Decompose the error into a city effect and a local-hour effect, both in minutes.

    Controlling for the hour makes cities with different shares of rush-hour rides comparable.
    """
    inputs = RideInputs(spark, data_dir)
    starts = with_local_hour(inputs.starts.read(), inputs.cities.read(), "start_ts")
    effects = fit_two_way_effects(
        compute_totals(starts, inputs.ends.read(), by_start=["local_hour"]),
        "city",
        "local_hour",
        HOURS_PER_DAY,
        mean_error("error_sum", "rides"),
        col("rides"),
        iterations=iterations,
    )
    city_effects = effects.groups.select(
        lit("city").alias("kind"), "city", "weight", "effect"
    )
    hour_rows = [
        {"kind": "hour", "label": str(hour), "rides": count, "effect": effect}
        for hour, (count, effect) in enumerate(
            zip(effects.level_weights, effects.level_effects)
        )
        if count
    ]
    return (
        create_report_df(
            spark, hour_rows, "kind string, label string, rides bigint, effect double"
        )
        .union(city_effects)
        .select(
            "kind", "label", "rides", lit(effects.overall).alias("overall"), "effect"
        )
    )


def city_calibration_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of actual on estimated duration, in minutes, for each city.

    The sums are exact integers, so zero variance in a city's estimates or durations is detected
    without a floating-point tolerance, and the undefined statistics are null.
    """
    x = col("estimate_mins").cast("bigint")
    y = col("duration_s")

    def exact_sum(value: Column) -> Column:
        return F.sum((value * col("copies")).cast("decimal(28, 0)"))

    def co_moment(a: Column, b: Column) -> Column:
        return (exact_sum(a * b) * ride_count() - exact_sum(a) * exact_sum(b)).cast(
            "double"
        )

    slope_s = try_divide(co_moment(x, y), co_moment(x, x))
    intercept_s = (exact_sum(y).cast("double") - slope_s * exact_sum(x)) / ride_count()
    r_squared = try_divide(F.pow(co_moment(x, y), 2), co_moment(x, x) * co_moment(y, y))
    return (
        scored_rides(RideInputs(spark, data_dir))
        .groupBy("city")
        .agg(
            ride_count().alias("rides"),
            (slope_s / SECONDS_PER_MINUTE).alias("slope"),
            (intercept_s / SECONDS_PER_MINUTE).alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )
