"""Models that predict ride duration and overrun risk at ride start.

Delays are multiplicative rather than additive, so both models use *pace*, the log ratio of actual
to estimated duration. Pace is decomposed into a baseline for the city and local hour
(``usual_pace``), learned from the training rides, and a residual (``surprise``). The residuals of
recent rides are a proxy for current traffic.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, log, when

from tripgauge.functions.estimates import SECONDS_PER_MINUTE
from tripgauge.functions.times import HOUR, HOURS_PER_DAY, MINUTE, floor_time
from tripgauge.operators.effects import fit_two_way_effects
from tripgauge.operators.windows import trailing_sums
from tripgauge.plans.cities import with_local_hour
from tripgauge.plans.inputs import START_COLUMNS, RideInputs
from tripgauge.plans.models.fitting import (
    DEFAULT_CUTOFF,
    clamp,
    fit_linear,
    fit_logistic,
    smoothed_mean,
)
from tripgauge.plans.rides import (
    BIAS_WINDOW,
    RIDE_PAIRING,
    WINDOW_KEY,
    join_batch_pairs,
    score_pairs,
)
from tripgauge.session import materialize

OVERRUN_MINS = 5

_MAX_RIDE_MINS = RIDE_PAIRING.max_gap / MINUTE

# Non-positive estimates carry no information, so they are imputed with a typical value.
_TYPICAL_ESTIMATE_MINS = 13

# Cancelled rides end within seconds. Clamp these outliers so they do not skew the means.
_PACE_LIMIT = 0.9
_RESIDUAL_LIMIT = 0.4

_PRIOR_RIDES = 3.0


def ride_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a duration model on rides that ended before ``cutoff`` and apply it to later rides.

    Returns each scored ride that starts at or after the cutoff, with its actual ``duration_s`` and
    ``predicted_mins``. Predictions use only data available at ride start.
    """
    rides = build_point_in_time_features(RideInputs(spark, data_dir), cutoff)
    train_df = rides.where(col("end_ts") < cutoff)
    predicted_residual = fit_linear(
        train_df, _feature_columns(), col("surprise"), lit(1)
    )
    predicted_mins = _imputed_estimate_mins() * exp(
        col("usual_pace") + predicted_residual
    )
    return rides.where(col("start_ts") >= cutoff).select(
        *START_COLUMNS,
        "duration_s",
        clamp(predicted_mins, 0.0, _MAX_RIDE_MINS).alias("predicted_mins"),
    )


def ride_overrun_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict at ride start the probability of exceeding the estimate by more than five minutes.

    Trains on rides that ended before ``cutoff``. Returns each scored ride that starts at or after
    it, with the ``overran`` label and the predicted ``probability``.
    """
    rides = build_point_in_time_features(RideInputs(spark, data_dir), cutoff)
    overran = col("error_s") < -OVERRUN_MINS * SECONDS_PER_MINUTE
    threshold_mins = greatest(col("estimate_mins") + OVERRUN_MINS, lit(1))
    threshold_pace = log(threshold_mins / _imputed_estimate_mins())
    train_df = rides.where(col("end_ts") < cutoff)
    probability = fit_logistic(
        train_df, [*_feature_columns(), threshold_pace], overran, lit(1)
    )
    return rides.where(col("start_ts") >= cutoff).select(
        *START_COLUMNS, overran.alias("overran"), probability.alias("probability")
    )


def build_point_in_time_features(inputs: RideInputs, cutoff: datetime) -> DataFrame:
    """Return scored rides with baseline pace, residual and trailing sums over earlier rides."""
    scored = score_pairs(join_batch_pairs(inputs, ordered=True))
    pace = log(col("duration_s") / SECONDS_PER_MINUTE / _imputed_estimate_mins())
    rides = materialize(
        with_local_hour(scored, inputs.cities.read(), "start_ts").select(
            *START_COLUMNS, "end_ts", "duration_s", "error_s", "local_hour"
        )
    )
    effects = fit_two_way_effects(
        rides.where(col("end_ts") < cutoff),
        "city",
        "local_hour",
        HOURS_PER_DAY,
        clamp(pace, -_PACE_LIMIT, _PACE_LIMIT),
        lit(1),
        iterations=10,
        prior_weight=_PRIOR_RIDES,
    )
    rides = effects.predict(rides, "usual_pace").withColumn(
        "surprise", clamp(pace - col("usual_pace"), -_RESIDUAL_LIMIT, _RESIDUAL_LIMIT)
    )
    df = _with_sums_before_start(rides, rides, MINUTE, {"recent": BIAS_WINDOW.length})
    df = _with_sums_before_start(
        df, rides, 10 * MINUTE, {"hour": HOUR, "hours": 3 * HOUR}
    )
    return materialize(df)


def _with_sums_before_start(
    df: DataFrame, rides: DataFrame, slide: timedelta, lookbacks: dict[str, timedelta]
) -> DataFrame:
    values = {"rides": lit(1), "surprise": col("surprise"), "error_s": col("error_s")}
    sums = trailing_sums(rides, ["city"], "end_ts", slide, lookbacks, values)
    keyed = df.withColumn("window_end", floor_time("start_ts", slide))
    return keyed.join(sums, list(WINDOW_KEY), "left").drop("window_end")


def _imputed_estimate_mins() -> Column:
    estimate = col("estimate_mins")
    return when(estimate > 0, estimate).otherwise(_TYPICAL_ESTIMATE_MINS)


def _feature_columns() -> list[Column]:
    bias = smoothed_mean("error_s_recent", "rides_recent", 0) / SECONDS_PER_MINUTE
    mean_residuals = [
        smoothed_mean(f"surprise_{span}", f"rides_{span}", _PRIOR_RIDES)
        for span in ("recent", "hour", "hours")
    ]
    log_expected_mins = log(_imputed_estimate_mins()) + col("usual_pace")
    # Rides over an hour are never scored, so truncation biases the longest durations downward.
    hinge_term = greatest(log_expected_mins - log(lit(0.7 * _MAX_RIDE_MINS)), lit(0.0))
    is_imputed = col("estimate_mins") <= 0
    return [
        bias,
        *mean_residuals,
        col("usual_pace"),
        log_expected_mins,
        hinge_term,
        is_imputed,
    ]
