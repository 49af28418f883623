import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support import assert_rows, at, make_df
from tripgauge.functions.times import EPOCH, HOUR, MICROSECOND, MINUTE, SECOND
from tripgauge.operators.windows import (
    Measure,
    SlidingWindow,
    explode_periods,
    get_latest_by_key,
    pane_sums,
    sliding_aggregate,
    sliding_quantile,
    sliding_sums,
    trailing_sums,
    with_event_time,
)
from tripgauge.streaming.sinks import reduce_new_rows, refresh_table
from tripgauge.tables.table import StreamTable

EVENTS_SCHEMA = "key string, time timestamp, value bigint"
THREE_MINUTES = SlidingWindow(3 * MINUTE, MINUTE)
NOON = at("12:00:00")


def random_events():
    rng = random.Random(3)
    times = [base + n * 30 * SECOND for base in (EPOCH, NOON) for n in range(-9, 9)]
    times += [time - MICROSECOND for time in times]
    keys = ["a", "a", "b", None]
    return [
        (rng.choice(keys), rng.choice(times), rng.randint(-9, 9)) for _ in range(200)
    ]


def reference_windows(events, window_minutes):
    windows = defaultdict(list)
    for key, time, value in events:
        for offset in range(1, window_minutes + 1):
            windows[
                key, time.replace(second=0, microsecond=0) + offset * MINUTE
            ].append(value)
    return windows


def summed_directly(events, delay, table):
    measures = {"value": Measure(F.sum("value"))}
    return sliding_aggregate(
        events, ["key"], "time", THREE_MINUTES, measures, delay=delay
    )


def summed_in_panes(events, delay, table):
    kwargs = {
        "keys": ["key"],
        "time": "time",
        "window": THREE_MINUTES,
        "values": ["value"],
    }
    panes = reduce_new_rows(
        events, partial(pane_sums, **kwargs), table.folder / "panes"
    )
    return sliding_sums(panes, **kwargs, delay=delay)


def largest_by_sketch(events, delay, table):
    max_df = sliding_quantile(
        events, ["key"], "time", THREE_MINUTES, col("value"), 1.0, delay
    )
    return max_df.drop("row_count")


def test_batch_sliding_aggregate_returns_all_windows(spark):
    events = random_events()
    measures = {"rows": Measure(count("*")), "least": Measure(F.min("value"), F.min)}
    events_df = make_df(spark, EVENTS_SCHEMA, [*events, ("a", None, 1)])
    expected = reference_windows(events, 3)
    assert_rows(
        sliding_aggregate(events_df, ["key"], "time", THREE_MINUTES, measures),
        [(*window, len(values), min(values)) for window, values in expected.items()],
    )


def test_trailing_sums_supports_multiple_window_lengths(spark):
    events = random_events()
    lengths = {"short": MINUTE, "long": 5 * MINUTE}
    values = {"sum": col("value")}
    sums = trailing_sums(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], "time", MINUTE, lengths, values
    )
    short = reference_windows(events, 1)
    long = reference_windows(events, 5)
    assert sums.columns == ["key", "window_end", "sum_short", "sum_long"]
    assert_rows(
        sums, [(*window, sum(short[window]), sum(long[window])) for window in long]
    )


@pytest.mark.parametrize(
    "summed", [summed_directly, summed_in_panes, largest_by_sketch]
)
def test_late_row_contributes_only_to_open_windows(inbox, warehouse, summed):
    events = inbox(EVENTS_SCHEMA)
    table = StreamTable(warehouse, "sums", "Sums")
    build_windows = partial(summed, events.stream(), 0 * SECOND, table)
    events.add(("a", at("10:00:30"), 1), ("a", at("10:05:00"), 2))
    refresh_table(build_windows(), table)
    on_time = [("a", at(f"10:0{minute}:00"), 1) for minute in (1, 2, 3)]
    assert_rows(table.read(), on_time)

    events.add(
        ("partly", at("10:04:30"), 3), ("wholly", at("10:00:10"), 4), ("z", NOON, 0)
    )
    refresh_table(build_windows(), table)
    newly_closed = [("a", at(f"10:0{minute}:00"), 2) for minute in (6, 7, 8)]
    partly_late = [("partly", at("10:06:00"), 3), ("partly", at("10:07:00"), 3)]
    assert_rows(table.read(), on_time + newly_closed + partly_late)


def test_watermark_delay_keeps_pre_epoch_windows_open(inbox, warehouse):
    events = inbox(EVENTS_SCHEMA)
    table = StreamTable(warehouse, "sums", "Sums")
    build_windows = partial(summed_in_panes, events.stream(), 10 * MINUTE, table)
    start = EPOCH - HOUR
    events.add(("a", start, 1), ("z", start + 11 * MINUTE, 0))
    refresh_table(build_windows(), table)
    events.add(("a", start, 10), ("z", start + 12 * MINUTE, 0))
    refresh_table(build_windows(), table)
    assert_rows(table.read(), [("a", start + MINUTE, 1), ("a", start + 2 * MINUTE, 11)])


def test_approx_median_of_large_window_is_within_one_percent(inbox, warehouse):
    events = inbox(EVENTS_SCHEMA)
    table = StreamTable(warehouse, "medians", "Medians")
    values = random.Random(5).sample(range(60_000), 60_000)
    events.add(*(("a", NOON + value % 3 * MINUTE, value) for value in values))
    events.add(("z", NOON + HOUR, 0))
    medians = sliding_quantile(
        events.stream(), ["key"], "time", THREE_MINUTES, col("value"), 0.5
    )
    refresh_table(medians, table)
    windows = table.read().orderBy("window_end").collect()
    assert [window.row_count for window in windows] == [
        20_000,
        40_000,
        60_000,
        40_000,
        20_000,
    ]
    assert all(abs(window.quantile - 30_000) <= 600 for window in windows)


def test_with_event_time_preserves_all_batch_rows(spark):
    events = random_events()
    assert_rows(
        with_event_time(make_df(spark, EVENTS_SCHEMA, events), "time", SECOND), events
    )


@pytest.mark.parametrize("periods", [range(0), range(-2, 718), range(5, 1500)])
def test_explode_periods_repeats_each_row_once_per_period(spark, periods):
    grid = explode_periods(
        make_df(spark, "key string", [("a",), ("b",)]), periods, MINUTE, "time"
    )
    assert_rows(
        grid, [(key, EPOCH + period * MINUTE) for key in "ab" for period in periods]
    )


def test_get_latest_by_key_keeps_null_values_and_ignores_null_timestamps(spark):
    rows = [("a", NOON, 1), ("a", NOON + HOUR, None), ("b", NOON, 2), ("b", None, 3)]
    latest = get_latest_by_key(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], ["value"], "time"
    )
    assert_rows(latest, [("a", None), ("b", 2)])


@pytest.mark.parametrize("length, slide", [(90, 60), (60, 120), (60, 0)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="multiple of the slide"):
        SlidingWindow(length * SECOND, slide * SECOND)
