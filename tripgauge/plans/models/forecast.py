"""Per-city bias forecast for the next 30 minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, zeroifnull

from tripgauge.functions.times import HOUR, HOURS_PER_DAY, floor_time, shifted
from tripgauge.operators.effects import fit_two_way_effects
from tripgauge.operators.windows import trailing_sums
from tripgauge.plans.cities import with_local_hour
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.models.fitting import DEFAULT_CUTOFF, fit_linear, smoothed_mean
from tripgauge.plans.rides import BIAS_WINDOW, WINDOW_KEY
from tripgauge.plans.totals import scored_totals, total_bias
from tripgauge.session import materialize

_STEP = BIAS_WINDOW.length
_LOOKBACKS = {"last": _STEP, "recent": 3 * _STEP, "hours": 4 * HOUR}
_PRIOR_RIDES = 8.0


def bias_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each city's bias for the next 30 minutes from rides that have already ended.

    The forecast is a baseline for the city and local hour plus a correction from recent residuals.
    It is fitted on windows that end by ``cutoff``. Returns every later window that ends on the
    hour or half hour, with its actual ``bias`` and the ``previous_bias`` for comparison.
    """
    inputs = RideInputs(spark, data_dir)
    half_hour_bias = (
        scored_totals(inputs)
        .groupBy("city", floor_time("end_ts", _STEP).alias("window_start"))
        .agg(F.sum("rides").alias("rides"), total_bias().alias("bias"))
        .withColumn("window_end", shifted("window_start", _STEP))
    )
    windows = materialize(
        with_local_hour(half_hour_bias, inputs.cities.read(), "window_start")
    )
    is_training = col("window_end") <= cutoff
    effects = fit_two_way_effects(
        windows.where(is_training),
        "city",
        "local_hour",
        HOURS_PER_DAY,
        col("bias"),
        col("rides"),
        iterations=10,
        prior_weight=_PRIOR_RIDES,
    )
    features_df = materialize(_with_lookbacks(effects.predict(windows, "usual")))

    features = [
        smoothed_mean(f"surprise_{span}", f"rides_{span}", _PRIOR_RIDES)
        for span in _LOOKBACKS
    ]
    residual = col("bias") - col("usual")
    correction = fit_linear(
        features_df.where(is_training), features, residual, sqrt("rides")
    )
    return features_df.where(~is_training).select(
        *WINDOW_KEY,
        "bias",
        zeroifnull("bias_last").alias("previous_bias"),
        (col("usual") + correction).alias("forecast"),
    )


def _with_lookbacks(windows: DataFrame) -> DataFrame:
    """Add per-city trailing sums over the windows that ended by each window's start."""
    rides, bias = col("rides"), col("bias")
    values = {"rides": rides, "bias": bias, "surprise": rides * (bias - col("usual"))}
    sums = trailing_sums(windows, ["city"], "window_start", _STEP, _LOOKBACKS, values)
    lagged_sums = sums.withColumnRenamed("window_end", "window_start")
    return windows.join(lagged_sums, ["city", "window_start"], "left")
