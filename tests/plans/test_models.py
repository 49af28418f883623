"""Evaluate models on held-out rides after the training cutoff and check for data leakage."""

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows, at, read_tables, write_tables
from tripgauge.functions.times import MINUTE
from tripgauge.plans.models.forecast import bias_forecast
from tripgauge.plans.models.ride_length import (
    ride_duration_model,
    ride_overrun_classifier,
)
from tripgauge.plans.models.sql import (
    FORECAST_WINDOWS,
    HELD_OUT_DURATIONS,
    HELD_OUT_OVERRUNS,
)

MIDDAY = at("12:00:00", "2025-03-10")


@pytest.fixture(scope="module")
def other_afternoon_dir(training_dir, tmp_path_factory):
    """Copy the training data, extending rides that end at or after midday on the last day."""
    tables = read_tables(training_dir)
    tables["ride_ends"] = [
        (
            ride_id,
            end_ts + 7 * MINUTE if end_ts and end_ts >= MIDDAY else end_ts,
            landed_ts,
        )
        for ride_id, end_ts, landed_ts in tables["ride_ends"]
    ]
    return write_tables(tmp_path_factory.mktemp("afternoon"), **tables)


@pytest.fixture(scope="module")
def durations(spark, training_dir):
    return ride_duration_model(spark, training_dir)


@pytest.fixture(scope="module")
def overruns(spark, training_dir):
    return ride_overrun_classifier(spark, training_dir)


@pytest.fixture(scope="module")
def forecasts(spark, training_dir):
    return bias_forecast(spark, training_dir)


def test_duration_model_has_lower_mae_than_estimates(durations, training_dir):
    assert_matches_sql(
        durations.drop("predicted_mins"), HELD_OUT_DURATIONS, training_dir
    )
    rides_pdf = durations.toArrow().to_pandas()
    actual_mins = rides_pdf.duration_s / 60
    assert rides_pdf.predicted_mins.between(0, 60).all()
    model_mae = (rides_pdf.predicted_mins - actual_mins).abs().mean()
    assert model_mae <= 0.9 * (rides_pdf.estimate_mins - actual_mins).abs().mean()


def morning(rides_df):
    return rides_df.where(rides_df.start_ts < MIDDAY - 61 * MINUTE)


def test_overrun_probability_ignores_future_rides(spark, overruns, other_afternoon_dir):
    assert_rows(
        morning(ride_overrun_classifier(spark, other_afternoon_dir)), morning(overruns)
    )


def test_predicted_duration_ignores_future_rides(spark, durations, other_afternoon_dir):
    assert_rows(
        morning(ride_duration_model(spark, other_afternoon_dir)), morning(durations)
    )


def test_overrun_classifier_meets_auc_threshold(overruns, training_dir):
    assert_matches_sql(overruns.drop("probability"), HELD_OUT_OVERRUNS, training_dir)
    rides_pdf = overruns.toArrow().to_pandas()
    assert rides_pdf.probability.between(0, 1).all()
    num_positives = rides_pdf.overran.sum()
    mean_positive_rank = rides_pdf.probability.rank()[rides_pdf.overran].mean()
    roc_auc = (mean_positive_rank - (num_positives + 1) / 2) / (
        len(rides_pdf) - num_positives
    )
    assert roc_auc >= 0.75


def test_forecast_outperforms_last_value_and_zero_baselines(forecasts, training_dir):
    assert_matches_sql(forecasts.drop("forecast"), FORECAST_WINDOWS, training_dir)
    windows_pdf = forecasts.toArrow().to_pandas()
    assert windows_pdf.forecast.notna().all()

    def rmse(predictions):
        return np.sqrt(((predictions - windows_pdf.bias) ** 2).mean())

    assert rmse(windows_pdf.forecast) <= 0.95 * min(
        rmse(windows_pdf.previous_bias), rmse(0)
    )


def test_forecast_ignores_rides_in_target_window(spark, forecasts, other_afternoon_dir):
    def collect_early_forecasts(windows_df):
        early_df = windows_df.where(windows_df.window_end <= MIDDAY + 30 * MINUTE)
        return {
            (row.city, row.window_end.timestamp()): row.forecast
            for row in early_df.collect()
        }

    before = collect_early_forecasts(forecasts)
    after = collect_early_forecasts(bias_forecast(spark, other_afternoon_dir))
    common_keys = before.keys() & after.keys()
    assert any(window_end > MIDDAY.timestamp() for _, window_end in common_keys)
    assert all(before[key] == pytest.approx(after[key]) for key in common_keys)


@pytest.mark.parametrize(
    "model", [ride_duration_model, ride_overrun_classifier, bias_forecast]
)
@pytest.mark.parametrize("training_rides", [0, 2])
def test_predicts_for_unseen_city_with_few_training_rides(
    spark, tmp_path, model, training_rides
):
    starts = [
        (n, at("10:00:00"), 1 + 20 * n, "Alder", MIDDAY) for n in range(training_rides)
    ]
    starts.append((9, MIDDAY, -1, "", MIDDAY))
    ends = [(start[0], start[1] + 10 * MINUTE, MIDDAY) for start in starts]
    (row,) = model(
        spark, write_tables(tmp_path, ride_starts=starts, ride_ends=ends)
    ).collect()
    assert np.isfinite(row[-1])
