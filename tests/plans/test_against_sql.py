"""Compare every job that can be expressed in SQL with its reference query, row by row."""

import random

import pytest

from tests.support import assert_matches_sql, assert_rows, at, write_tables
from tripgauge.functions.times import DAY, MICROSECOND, SECOND
from tripgauge.operators import skew
from tripgauge.plans.bias import batch, corrections, end_to_end, incremental, refresh
from tripgauge.plans.bias import sql as bias_sql
from tripgauge.plans.features import lookups, registry, windows
from tripgauge.plans.features import sql as feature_sql
from tripgauge.plans.features import streams as feature_streams
from tripgauge.plans.feeds import ingest, load, payloads, publish, recovery, stand_ins
from tripgauge.plans.feeds import sql as feed_sql
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.quality import lateness, profiles, reconcile, rules
from tripgauge.plans.quality import sql as quality_sql
from tripgauge.plans.quality import streams as quality_streams
from tripgauge.plans.reports import accuracy, distributions, fits
from tripgauge.plans.reports import sql as report_sql

SQL_BY_JOB = {
    batch.latest_bias_batch: bias_sql.LATEST_BIAS,
    batch.ride_errors_as_written: bias_sql.UNCONVERTED_RIDE_ERRORS,
    batch.window_bias_as_written: bias_sql.UNCONVERTED_WINDOWS,
    batch.window_bias_backfill: bias_sql.ALL_WINDOWS,
    batch.deduplicated_window_bias: bias_sql.DEDUPLICATED_WINDOWS,
    batch.listed_city_window_bias: bias_sql.WINDOWS_BY_LISTED_CITY,
    corrections.window_bias_upsert: bias_sql.MERGED_WINDOWS,
    end_to_end.messages_to_bias_features: bias_sql.CLOSED_WINDOWS_OF_FEEDS,
    refresh.refresh_bias_tables: bias_sql.LATEST_CLOSED_BIAS,
    refresh.refresh_bias_tables_as_written: bias_sql.LATEST_CLOSED_UNCONVERTED_BIAS,
    refresh.stream_paired_rides: bias_sql.COMPLETE_PAIRS,
    refresh.stream_ride_epochs: bias_sql.RIDE_EPOCHS,
    refresh.stream_ride_durations: bias_sql.RIDE_DURATIONS,
    refresh.stream_ride_errors: bias_sql.RIDE_ERRORS,
    refresh.stream_window_bias: bias_sql.CLOSED_WINDOWS,
    refresh.stream_paired_bounded: bias_sql.ORDERED_PAIRS,
    refresh.full_refresh_bias_tables: bias_sql.CITY_TOTALS,
    incremental.incremental_paired_rides: bias_sql.PAIRS_BY_DELIVERY,
    incremental.incremental_window_bias: bias_sql.SERVED_WINDOWS,
    incremental.latest_bias_snapshots: bias_sql.LATEST_BIAS_BY_DELIVERY,
    publish.publish_with_custom_writer: feed_sql.WRITTEN_STARTS,
    ingest.ingest_ride_starts: feed_sql.LANDED_STARTS,
    ingest.ingest_ride_ends: feed_sql.LANDED_ENDS,
    ingest.strict_ingest_gate: feed_sql.BLOCKED_SHARDS,
    recovery.ingest_resume_after_stop: feed_sql.ENDS_BY_RUN,
    recovery.ingest_replay_from_start: feed_sql.ROWS_AROUND_REPLAY,
    recovery.replay_merge_starts: feed_sql.MERGED_STARTS,
    recovery.audit_landed_starts: feed_sql.LANDING_AUDIT,
    payloads.quarantine_bad_messages: feed_sql.BAD_MESSAGES,
    payloads.parse_ends_quoted_ids: feed_sql.ENDS_WITH_QUOTED_IDS,
    payloads.payload_schema_drift: feed_sql.PAYLOAD_FIELDS,
    load.shard_load: feed_sql.SHARD_LOAD,
    stand_ins.generate_stream_from_rules: feed_sql.GENERATED_ENDS,
    rules.expectation_counts: quality_sql.RULE_COUNTS,
    rules.expectation_counts_per_refresh: quality_sql.RULE_COUNTS_BY_DELIVERY,
    rules.warn_on_raw_starts: quality_sql.START_WARNINGS,
    rules.quarantine_rejected_rides: quality_sql.REJECTED_PAIRS,
    reconcile.ride_outcomes: quality_sql.RIDE_OUTCOMES,
    reconcile.repeated_ride_ids: quality_sql.DUPLICATE_IDS,
    reconcile.join_bound_sweep: quality_sql.JOIN_BOUND_SWEEP,
    quality_streams.stream_dedup_starts: quality_sql.DISTINCT_STARTS,
    quality_streams.stream_unfinished_rides: quality_sql.UNFINISHED_RIDES,
    profiles.raw_table_profile: quality_sql.RAW_TABLE_PROFILE,
    profiles.city_name_audit: quality_sql.CITY_SPELLINGS,
    profiles.arrival_lag_profile: quality_sql.ARRIVAL_LAGS,
    lateness.stream_batch_parity: quality_sql.WINDOWS_WITH_LATE_RIDES,
    lateness.watermark_delay_sweep: quality_sql.DELAY_SWEEP,
    lateness.join_delay_sweep: quality_sql.LATE_EVENTS_BY_DELAY,
    registry.feature_key_violations: feature_sql.SHARED_WINDOW_ENDS,
    registry.feature_freshness: feature_sql.FRESHNESS,
    windows.multi_horizon_bias: feature_sql.BIAS_BY_HORIZON,
    windows.window_error_stats: feature_sql.WINDOW_ERROR_STATS,
    windows.rides_in_progress: feature_sql.RIDES_IN_PROGRESS,
    lookups.bias_at_ride_start: feature_sql.BIAS_AT_START,
    lookups.dense_bias_series: feature_sql.DENSE_SERIES,
    lookups.bias_correction_backtest: feature_sql.CORRECTION_BACKTEST,
    lookups.stream_corrected_estimates: feature_sql.CORRECTED_ESTIMATES,
    feature_streams.stream_bias_alerts: feature_sql.BIAS_ALERTS,
    feature_streams.stream_decayed_bias: feature_sql.DECAYED_BIAS,
    accuracy.bias_rollup: report_sql.BIAS_ROLLUP,
    accuracy.local_hour_bias: report_sql.BIAS_BY_LOCAL_HOUR,
    accuracy.top_biased_cities: report_sql.MOST_BIASED_CITIES,
    distributions.approx_error_quantiles: report_sql.ERROR_QUANTILES,
    distributions.error_distribution_drift: report_sql.ERROR_DRIFT,
    fits.city_calibration_lines: report_sql.CALIBRATION_LINES,
    corrections.backfill_then_follow_feeds: bias_sql.WINDOWS_OF_HISTORY_AND_FEEDS,
    refresh.refresh_rule_report: bias_sql.STORED_RULE_COUNTS,
    publish.continuous_feed_roundtrip: feed_sql.UNCHANGED_EVENTS,
    ingest.ingest_from_connector: feed_sql.EVENTS_LANDED_AS_ORC,
}

# Spark's watermark starts at the Unix epoch, so this job drops the pre-1970 edge-case rides.
WATERMARKED_JOINS = [refresh.stream_paired_bounded]

# Together, these jobs cover every code path that handles skewed ride ids.
SKEW_AWARE_JOBS = [
    batch.window_bias_backfill,
    batch.ride_errors_as_written,
    batch.window_bias_as_written,
    corrections.window_bias_upsert,
    incremental.incremental_paired_rides,
    refresh.stream_paired_rides,
    refresh.stream_ride_errors,
    rules.expectation_counts,
    reconcile.ride_outcomes,
    reconcile.repeated_ride_ids,
    reconcile.join_bound_sweep,
    rules.expectation_counts_per_refresh,
    quality_streams.stream_unfinished_rides,
    lateness.stream_batch_parity,
    lateness.watermark_delay_sweep,
    windows.window_error_stats,
    *WATERMARKED_JOINS,
]


def job_name(job):
    return job.__name__


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write ride tables with skewed ride ids and return their directory.

    Id 0 has a third of the rides, id 1 is one ride duplicated many times, and id 2 has many starts.
    """
    rng = random.Random(7)
    starts, ends = [], []
    for i in range(600):
        ride_id = 0 if i % 3 == 0 else 100 + i
        start = (
            at("22:00:00", "2025-03-09") + rng.randrange(4 * 3600 * 10**6) * MICROSECOND
        )
        end = start + rng.choice([0, 1, 60, 3600, rng.uniform(-60, 4000)]) * SECOND
        estimate = rng.choice([None, -20, 0, 5, 20, 20, 70, 999])
        city = rng.choice([None, "Alder", "Alder", "Alder", "Birch", ""])
        starts.append((ride_id, start, estimate, city, start + rng.randrange(2) * DAY))
        ends.append((ride_id, end, end))
    starts += [(1, at("10:00:00"), 12, "Alder", at("10:00:10"))] * 60
    ends += [(1, at("10:11:30"), at("10:11:40"))] * 50
    starts += [
        (2, at("10:00:00") + n * 90 * SECOND, 9, "Birch", at("12:00:00"))
        for n in range(70)
    ]
    ends.append((2, at("11:05:00"), at("11:05:10")))
    return write_tables(
        tmp_path_factory.mktemp("skewed"), ride_starts=starts, ride_ends=ends
    )


@pytest.fixture
def small_lanes(monkeypatch):
    """Sample every row and treat keys with more than 20 rows as hot."""
    monkeypatch.setattr(skew, "_ROWS_PER_PROBE", 1)
    monkeypatch.setattr(skew, "_ROWS_PER_LANE", 20)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, job):
    data_dir = sample_dir if job in WATERMARKED_JOINS else odd_dir
    assert assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir) > 0


@pytest.mark.usefixtures("small_lanes")
def test_detects_hot_keys_in_skewed_tables(spark, skewed_dir):
    inputs = RideInputs(spark, skewed_dir)
    join_sides = inputs.starts.read(), inputs.ends.read()
    hot_keys = skew.HotKeys.find(*join_sides, "ride_id")
    is_salted = hot_keys.lanes.selectExpr(
        "ride_id", "_start_lanes > 1", "_end_lanes > 1"
    )
    assert_rows(is_salted, [(0, True, True), (1, True, True), (2, True, False)])
    assert_rows(hot_keys.multiplying(*join_sides).lanes.select("ride_id"), [(0,), (1,)])


@pytest.mark.usefixtures("small_lanes")
@pytest.mark.parametrize("job", SKEW_AWARE_JOBS, ids=job_name)
def test_job_matches_reference_sql_on_skewed_data(spark, skewed_dir, job):
    assert assert_matches_sql(job(spark, skewed_dir), SQL_BY_JOB[job], skewed_dir) > 0
