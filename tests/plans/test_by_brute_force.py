"""Compare approximate and iterative jobs with pure-Python reference results on the scored rides."""

from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from tests.odd_rides import LANDED_AT
from tests.support import (
    assert_rows,
    at,
    read_tables,
    collect_rows,
    run_sql,
    write_tables,
)
from tripgauge.functions.times import MINUTE
from tripgauge.plans.features.registry import register_bias_features
from tripgauge.plans.features.streams import (
    approx_distinct_rides,
    approx_window_median_error,
    stream_bias_alerts,
)
from tripgauge.plans.reports.distributions import robust_city_bias
from tripgauge.plans.reports.fits import city_hour_effects
from tripgauge.plans.rides import BIAS_DESCRIPTION
from tripgauge.plans.rides_sql import RIDES


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture(scope="module")
def scored(odd_dir):
    query = f"WITH {RIDES} SELECT city, start_ts, end_ts, error_s FROM scored"
    return collect_rows(run_sql(query, odd_dir))


@pytest.fixture(scope="module")
def windows(scored):
    return group_by_key(
        ((city, end.replace(second=0, microsecond=0) + offset * MINUTE), error)
        for city, _, end, error in scored
        for offset in range(1, 31)
    )


def test_approx_window_median_equals_lower_or_upper_median(
    spark, odd_dir, scored, windows
):
    latest_end = max(end for _, _, end, _ in scored)
    medians = collect_rows(approx_window_median_error(spark, odd_dir))
    closed = [
        (*key, len(errors)) for key, errors in windows.items() if key[1] <= latest_end
    ]
    assert_rows((row[:3] for row in medians), closed)
    for city, window_end, ride_count, median in medians:
        errors = sorted(windows[city, window_end])
        assert median in (errors[(ride_count - 1) // 2], errors[ride_count // 2])


def test_approx_distinct_rides_are_close_to_exact_counts(spark, odd_dir):
    daily_ids = group_by_key(
        ((city, start.date()), ride_id)
        for ride_id, start, _, city, _ in read_tables(odd_dir)["ride_starts"]
        if None not in (ride_id, start, city)
    )
    counts = collect_rows(approx_distinct_rides(spark, odd_dir))
    assert_rows(
        (row[:3] for row in counts),
        [(*key, len(ids)) for key, ids in daily_ids.items()],
    )
    for city, day, _, day_rides, rides_to_date in counts:
        ids_to_date = [
            ids for (c, date), ids in daily_ids.items() if c == city and date <= day
        ]
        assert day_rides == pytest.approx(
            len(set(daily_ids[city, day])), rel=0.03, abs=1
        )
        assert rides_to_date == pytest.approx(
            len(set().union(*ids_to_date)), rel=0.03, abs=1
        )


def test_robust_bias_matches_iterative_sigma_clipping(spark, odd_dir, scored):
    def sigma_clip(errors, iterations=0):
        mean = fmean(errors)
        threshold = 3 * pstdev(errors)
        inliers = [error for error in errors if abs(error - mean) <= threshold]
        if len(inliers) < len(errors):
            return sigma_clip(inliers, iterations + 1)
        return len(inliers), iterations, mean / 60, min(inliers), max(inliers)

    errors_by_city = group_by_key((city, error) for city, _, _, error in scored)
    expected = [
        (city, len(errors), *sigma_clip(errors))
        for city, errors in errors_by_city.items()
    ]
    assert max(row[3] for row in expected) > 1
    assert_rows(robust_city_bias(spark, odd_dir), expected)


def test_city_hour_effects_match_ten_backfitting_iterations(spark, odd_dir, scored):
    utc_offsets = {
        city: offset or 0 for city, _, offset in read_tables(odd_dir)["cities"]
    }
    rides = [
        (city, str((start + utc_offsets.get(city, 0) * MINUTE).hour), error / 60)
        for city, start, _, error in scored
    ]
    grand_mean = fmean(error for _, _, error in rides)

    def mean_by_key(pairs):
        return {key: fmean(values) for key, values in group_by_key(pairs).items()}

    hour_effects = defaultdict(float)
    for _ in range(10):
        city_effects = mean_by_key(
            (c, error - grand_mean - hour_effects[h]) for c, h, error in rides
        )
        hour_effects = mean_by_key(
            (h, error - grand_mean - city_effects[c]) for c, h, error in rides
        )
    city_counts = Counter(ride[0] for ride in rides)
    hour_counts = Counter(ride[1] for ride in rides)
    expected = [
        ("city", c, city_counts[c], grand_mean, city_effects[c]) for c in city_effects
    ]
    expected += [
        ("hour", h, hour_counts[h], grand_mean, hour_effects[h]) for h in hour_effects
    ]
    assert_rows(city_hour_effects(spark, odd_dir), expected)


def test_registers_only_composite_key_with_city(spark, odd_dir, windows):
    cities_per_end = Counter(window_end for _, window_end in windows)
    duplicate_keys = sum(city_count > 1 for city_count in cities_per_end.values())
    assert_rows(
        register_bias_features(spark, odd_dir),
        [
            (
                "window_end",
                len(windows),
                len(cities_per_end),
                duplicate_keys,
                0,
                False,
                None,
            ),
            (
                "city,window_end",
                len(windows),
                len(windows),
                0,
                0,
                True,
                BIAS_DESCRIPTION,
            ),
        ],
    )


def test_active_alert_is_extended_not_duplicated_after_restart(
    spark, tmp_path, output_dir
):
    def append_and_refresh_alerts(*rides):
        data_dir = write_tables(
            tmp_path,
            ride_starts=[
                (n, end - 20 * MINUTE, 10, city, LANDED_AT) for n, city, end in rides
            ],
            ride_ends=[(n, end, LANDED_AT) for n, _, end in rides],
        )
        return stream_bias_alerts(spark, data_dir, output_dir)

    slow_rides = [(n, "Alder", at("10:00:00")) for n in range(3)]
    first_run = append_and_refresh_alerts(*slow_rides, (3, "Birch", at("10:05:00")))
    assert_rows(first_run, [("Alder", at("10:01:00"), at("10:05:00"), 5, 10.0)])
    second_run = append_and_refresh_alerts((4, "Birch", at("11:00:00")))
    assert_rows(second_run, [("Alder", at("10:01:00"), at("10:30:00"), 30, 10.0)])
