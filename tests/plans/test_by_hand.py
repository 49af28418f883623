"""Test jobs on eight synthetic rides against hand-calculated results."""

import pytest

from tests.odd_rides import end_payload, messages, start_payload
from tests.plans.test_against_sql import job_name
from tests.support import assert_rows, at, write_tables
from tripgauge.functions.times import DAY, MINUTE, SECOND
from tripgauge.plans.bias import batch, refresh
from tripgauge.plans.features import lookups, registry, windows
from tripgauge.plans.features import streams as feature_streams
from tripgauge.plans.feeds import ingest, load, payloads, recovery
from tripgauge.plans.quality import lateness, profiles, reconcile, rules
from tripgauge.plans.quality import streams as quality_streams
from tripgauge.plans.reports import accuracy, distributions, fits
from tripgauge.streaming.rule_counts import rule_counts
from tripgauge.tables.table import StreamTable
from tripgauge.tables.warehouse import Warehouse


def minute(offset):
    return at("10:00:00") + offset * MINUTE


def landed(offset):
    return minute(offset) + 10 * SECOND


# Starts are (ride_id, minute, estimate, city); on-time ends are (ride_id, minute).
# Rides 1 to 3 have estimation errors of 2, -5 and 3 minutes.
STARTS = [
    (1, 0, 12, "Alder"),
    (2, 20, 10, "Alder"),
    (3, 5, 4, "Birch"),
    (4, 0, 10, None),
]
STARTS += [(5, 0, 10, "birch "), (6, 0, 999, "Birch"), *[(7, -120, 5, "Alder")] * 2]
ON_TIME_ENDS = [(1, 10), (2, 35), (4, 10), (5, -1), (6, 10), (8, 0)]
LATE_END = (3, minute(6), minute(40))

TODAY = minute(0).date()
EXPECTED_WINDOWS = [
    *(("Alder", minute(n), 1, 2.0) for n in range(11, 36)),
    *(("Alder", minute(n), 2, -1.5) for n in range(36, 41)),
    *(("Alder", minute(n), 1, -5.0) for n in range(41, 66)),
    *(("Birch", minute(n), 1, 3.0) for n in range(7, 37)),
]
ERROR_STATS_BY_BIAS = {
    2.0: (2, 2, 2, 2, 0),
    -1.5: (3.5, 14.5**0.5, -5, 2, 0.5),
    -5.0: (5, 5, -5, -5, 1),
    3.0: (3, 3, 3, 3, 0),
}
MISSED_BY_DELAY = {0: 29, 10: 28, 60: 28, 300: 24, 1800: 0, 3600: 0}

# Maps each job to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    batch.window_bias_backfill: ("*", EXPECTED_WINDOWS),
    batch.deduplicated_window_bias: ("*", EXPECTED_WINDOWS),
    batch.listed_city_window_bias: ("*", EXPECTED_WINDOWS),
    batch.ride_errors_as_written: ("ride_id duration_s error", [(3, 60, -56)]),
    batch.window_bias_as_written: (
        "*",
        [("Birch", minute(n), 1, -56) for n in range(7, 37)],
    ),
    refresh.stream_paired_rides: ("ride_id", [(1,), (2,), (3,), (5,), (6,)]),
    refresh.stream_paired_bounded: ("ride_id", [(1,), (2,), (3,), (4,), (6,)]),
    refresh.stream_ride_durations: (
        "ride_id duration_s",
        [(1, 600), (2, 900), (3, 60), (6, 600)],
    ),
    refresh.stream_ride_errors: ("ride_id error_mins", [(1, 2), (2, -5), (3, 3)]),
    rules.expectation_counts: (
        "checked failed",
        [(6, 1), (5, 1), (4, 0), (4, 1), (85, 0)],
    ),
    rules.quarantine_rejected_rides: (
        "ride_id rule_name",
        [(4, "null_columns"), (5, "timestamps_in_order"), (6, "reasonable_difference")],
    ),
    reconcile.ride_outcomes: (
        "*",
        [
            *((ride_id, 1, 1, 1, "scored") for ride_id in (1, 2, 3)),
            (4, 1, 1, 0, "null_columns"),
            (5, 1, 1, 0, "timestamps_in_order"),
            (6, 1, 1, 0, "reasonable_difference"),
            (7, 2, 0, 0, "no_end"),
            (8, 0, 1, 0, "no_start"),
        ],
    ),
    reconcile.repeated_ride_ids: ("*", [(7, 2, 1, 0, 0, False, 0)]),
    reconcile.join_bound_sweep: (
        "city candidates paired scored bias",
        [("Alder", 2, 2, 2, -1.5), ("Birch", 2, 2, 1, 3)] * 5,
    ),
    quality_streams.stream_dedup_starts: (
        "ride_id delivery_date",
        [(ride_id, TODAY) for ride_id in range(1, 8)],
    ),
    quality_streams.stream_unfinished_rides: (
        "ride_id deadline",
        [(7, minute(-60))] * 2,
    ),
    profiles.raw_table_profile: (
        "*",
        [
            ("ride_starts", TODAY, 8, 0, 0, 7, minute(-120), minute(20)),
            ("ride_ends", TODAY, 7, 0, 0, 7, minute(-1), minute(35)),
        ],
    ),
    profiles.city_name_audit: (
        "start_rows match_kind listed_city",
        [(4, "exact", "Alder"), (2, "exact", "Birch"), (1, "folded", "Birch")],
    ),
    profiles.arrival_lag_profile: (
        "row_count late_rows p50_lag_s p99_lag_s",
        [(2, 0, 10, 10), (6, 0, 10, 10), (1, 0, 10, 10), (6, 1, 10, 2040)],
    ),
    lateness.watermark_delay_sweep: (
        "city delay_s partly_lost missed_windows",
        [
            *(("Alder", delay, 0, 0) for delay in MISSED_BY_DELAY),
            *(
                ("Birch", delay, min(1, missed), missed)
                for delay, missed in MISSED_BY_DELAY.items()
            ),
        ],
    ),
    registry.feature_key_violations: (
        "*",
        [*((minute(n), 2, 2, 3) for n in range(11, 36)), (minute(36), 2, -1.5, 3)],
    ),
    registry.feature_freshness: (
        "city window_count age_mins",
        [("Alder", 25, 0), ("Birch", 29, 0), ("Cedar", 0, None)],
    ),
    registry.register_existing_tables: (
        "row_count null_key_rows repeated_keys outcome stored_keys stored_description",
        [
            (3, 0, 0, "registered", "city", "keyed by city"),
            (3, 1, 1, "null_key", "city", "keyed by city"),
            (8, 0, 1, "repeated_key", None, None),
            (None, None, None, "no_column", None, None),
            (2, 0, 0, "registered", "shard,sequence_no", "keyed by shard,sequence_no"),
            (None, None, None, "no_table", None, None),
        ],
    ),
    windows.window_error_stats: (
        "*",
        [(*window, *ERROR_STATS_BY_BIAS[window[-1]]) for window in EXPECTED_WINDOWS],
    ),
    windows.multi_horizon_bias: (
        "rides_5 rides_30 rides_120",
        [(1, 1, 1)] * 2
        + [(1, 2, 2)]
        + [(0, 1, 1)] * 9
        + [(0, 1, 2)] * 5
        + [(0, 0, 2)] * 13
        + [(0, 0, 1)] * 23,
    ),
    windows.rides_in_progress: (
        "minute_ts active_rides overdue_rides",
        [(minute(n), 1, int(n > 30)) for n in (*range(10), 5, *range(20, 35))],
    ),
    lookups.bias_at_ride_start: (
        "window_end bias",
        [(minute(20), 2), *[(None, None)] * 7],
    ),
    lookups.dense_bias_series: (
        "bias age_mins",
        [(None, None)] * 14 + [(2, 0)] * 5 + [(3, 0)] * 6 + [(-1.5, 0), (3, 4)],
    ),
    lookups.bias_correction_backtest: (
        "*",
        [("Alder", 2, 1, 3.5, 4.5), ("Birch", 1, 0, 3, 3)],
    ),
    lookups.stream_corrected_estimates: ("*", [(1, "Alder", 10, -5, 15)]),
    feature_streams.stream_decayed_bias: (
        "city decayed_bias",
        [("Alder", (2 * 0.5 ** (25 / 30) - 5) / (0.5 ** (25 / 30) + 1)), ("Birch", 3)],
    ),
    accuracy.bias_rollup: (
        "market rides bias mae",
        [("north", 2, -1.5, 3.5), ("unassigned", 1, 3, 3)] * 3 + [(None, 3, 0, 10 / 3)],
    ),
    accuracy.local_hour_bias: ("*", [("Alder", 11, 2, -1.5, -1.5, 1)]),
    accuracy.top_biased_cities: (
        "window_end city place",
        [
            (end, city, 1 + (city == "Alder" and end <= minute(36)))
            for city, end, *_ in EXPECTED_WINDOWS
        ],
    ),
    distributions.approx_error_quantiles: (
        "*",
        [("Alder", 2, -300, -300, 120), ("Birch", 1, 180, 180, 180)],
    ),
    fits.city_calibration_lines: (
        "*",
        [("Alder", 2, -2.5, 40, 1), ("Birch", 1, None, None, None)],
    ),
    ingest.ingest_from_connector: (
        "feed table_format event_ts ride_id",
        [("starts", "orc", minute(50), 9), ("ends", "orc", minute(55), None)],
    ),
    payloads.parse_ends_quoted_ids: ("*", [(1, minute(55), 9, True)]),
    payloads.quarantine_bad_messages: (
        "feed sequence_no reason bad_fields",
        [("starts", 2, "not_object", None), ("ends", 1, "field_type", "ride_id")],
    ),
    payloads.payload_schema_drift: (
        "feed json_type",
        [("starts", "string"), ("starts", "number"), ("ends", "string")] * 2,
    ),
    recovery.audit_landed_starts: ("events missing_events surplus_rows", [(1, 1, 0)]),
    load.shard_load: (
        "feed messages top_key",
        [("starts", 2, "key"), ("ends", 1, "key")],
    ),
}


@pytest.fixture(scope="module")
def morning_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("morning"),
        ride_starts=[
            (ride_id, minute(n), *rest, landed(n)) for ride_id, n, *rest in STARTS
        ],
        ride_ends=[
            *((ride_id, minute(n), landed(n)) for ride_id, n in ON_TIME_ENDS),
            LATE_END,
        ],
        start_messages=messages([start_payload(9, minute(50), 10, "Alder"), b"hello"]),
        end_messages=messages([end_payload("9", minute(55))]),
        cities=[("Alder", "north", 60), ("Birch", None, None), ("Cedar", "north", 0)],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=job_name)
def test_job_matches_hand_calculated_results(spark, morning_dir, job):
    columns, expected = EXPECTED_RESULTS[job]
    assert_rows(job(spark, morning_dir).select(columns.split()), expected)


def test_warnings_report_failed_rule_names_and_counts(spark, morning_dir, output_dir):
    checked_df = rules.warn_on_raw_starts(spark, morning_dir, output_dir)
    failed_df = checked_df.where("failed_rules != ''").select("ride_id", "failed_rules")
    assert_rows(failed_df, [(4, "all_present"), (6, "estimate_in_range")])
    table = StreamTable(Warehouse.open(spark, output_dir), "checked_starts", "Starts")
    counts = [
        ("all_present", 8, 1),
        ("positive_estimate", 8, 0),
        ("estimate_in_range", 8, 1),
    ]
    assert_rows(rule_counts(table), counts)


def test_detects_drift_alert_and_late_ride_on_second_day(spark, tmp_path):
    # Ten-minute rides as (start, estimate, ingestion time). The third arrives a day late.
    today, tomorrow = minute(0), minute(0) + DAY
    rides = [(today, 20, today), (today, 20, today), (today, 20, tomorrow)]
    rides += [(minute(2), 10, today), (tomorrow, 10, tomorrow)]
    data_dir = write_tables(
        tmp_path,
        ride_starts=[(n, *ride[:2], "Alder", ride[2]) for n, ride in enumerate(rides)],
        ride_ends=[(n, ride[0] + 10 * MINUTE, ride[2]) for n, ride in enumerate(rides)],
    )
    drift = distributions.error_distribution_drift(spark, data_dir)
    assert_rows(drift, [("Alder", tomorrow.date(), 1, 4, 0, 7.5, 0.75)])
    alerts = feature_streams.stream_bias_alerts(spark, data_dir)
    assert_rows(alerts, [("Alder", minute(11), minute(40), 30, 10)])
    parity = lateness.stream_batch_parity(spark, data_dir)
    assert_rows(parity, [("Alder", minute(n), 3, 10, 2, 10) for n in (11, 12)])


def test_alert_and_sketch_update_in_place_across_refreshes(spark, tmp_path, output_dir):
    for rides in ([(1, 0), (2, 0), (3, 0), (4, 5)], [(4, 5), (5, 100)]):
        data_dir = write_tables(
            tmp_path,
            ride_starts=[
                (ride_id, minute(n), 20, "Alder", landed(n)) for ride_id, n in rides
            ],
            ride_ends=[
                (ride_id, minute(n + 10), landed(n + 10)) for ride_id, n in rides
            ],
        )
        alerts = feature_streams.stream_bias_alerts(spark, data_dir, output_dir)
        ride_counts = feature_streams.approx_distinct_rides(spark, data_dir, output_dir)
    assert_rows(alerts, [("Alder", minute(11), minute(45), 35, 10)])
    assert_rows(ride_counts, [("Alder", TODAY, 6, 5, 5)])
