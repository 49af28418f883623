from datetime import date

from tests.support import at, evaluate_column
from tripgauge.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    SECOND,
    epoch_seconds,
    epoch_second_start_micros,
    floor_time,
    local_hour,
    parse_iso_timestamp,
    shifted,
    utc_date,
    format_utc_timestamp,
)


def test_epoch_seconds_truncates_toward_zero(spark):
    timestamps = [EPOCH + seconds * SECOND for seconds in (-1.5, -0.5, 0.5, 1.999999)]
    assert evaluate_column(
        spark, epoch_seconds("x"), "timestamp", [*timestamps, None]
    ) == [-1, 0, 0, 1, None]


def test_epoch_second_start_micros_matches_truncation_boundaries(spark):
    timestamps = [EPOCH + seconds * SECOND for seconds in (-1.5, 0, 1.5)]
    actual = evaluate_column(
        spark, epoch_second_start_micros(epoch_seconds("x")), "timestamp", timestamps
    )
    assert actual == [-1_999_999, -999_999, 1_000_000]


def test_time_buckets_use_utc_and_round_down_before_epoch(spark):
    timestamps = [at("00:59:59.999999"), EPOCH - MICROSECOND]
    hours = evaluate_column(spark, floor_time("x", HOUR), "timestamp", timestamps)
    dates = evaluate_column(spark, utc_date("x"), "timestamp", timestamps)
    assert hours == [at("00:00:00"), EPOCH - HOUR]
    assert dates == [date(2025, 3, 8), date(1969, 12, 31)]


def test_one_day_shift_adds_24_hours_across_dst_transition(spark):
    noon = at("12:00:00")
    assert evaluate_column(spark, shifted("x", DAY), "timestamp", [noon]) == [
        noon + DAY
    ]


def test_local_hour_wraps_around_midnight(spark):
    values = [
        {"time": at("00:20:00"), "offset": offset}
        for offset in (0, -30, 345, 1440, None)
    ]
    hours = evaluate_column(
        spark,
        local_hour("x.time", "x.offset"),
        "struct<time: timestamp, offset: int>",
        values,
    )
    assert hours == [0, 23, 6, 0, None]


def test_format_utc_timestamp_ignores_session_dst_gap(spark):
    timestamp = at("02:30:00.25", "2025-03-09")
    assert evaluate_column(
        spark, format_utc_timestamp("x"), "timestamp", [timestamp]
    ) == ["2025-03-09 02:30:00.250000"]


def test_parse_iso_timestamp_accepts_only_valid_iso_timestamps(spark):
    cases = {
        "2025-03-08 10:00:00": at("10:00:00"),
        "2025-03-09T02:30:00.123456": at("02:30:00.123456", "2025-03-09"),
        "2025-03-08T10:00:00.5Z": at("10:00:00.5"),
        "2025-03-08 10:00:00+05:30": at("04:30:00"),
        "2025-03-08T10:00:00-0100": at("11:00:00"),
        "2025-02-30 10:00:00": None,
        "2025-03-08 25:00:00": None,
        "2025-03-08 10:00:00 or so": None,
        "2025": None,
        "10:00:00": None,
        "now": None,
        "": None,
    }
    assert evaluate_column(
        spark, parse_iso_timestamp("x"), "string", list(cases)
    ) == list(cases.values())
