import random

from tests.support import assert_rows, at, make_df
from tripgauge.functions.times import DAY, MICROSECOND, MINUTE
from tripgauge.operators.running import asof_join, max_before, number_rows, sum_before

NOON = at("12:00:00")


def test_running_sum_and_max_carry_across_blocks(spark):
    rng = random.Random(1)
    positions = {key: rng.sample(range(-50, 50), 30) for key in "ab"}
    rows = [
        (key, position, rng.randint(-9, 9))
        for key in positions
        for position in positions[key]
    ]
    df = make_df(spark, "key string, position bigint, value bigint", rows)
    sums_df = sum_before(df, ["key"], "position", "value", "sum", block_size=7)
    result_df = max_before(sums_df, ["key"], "position", "value", "max", block_size=7)

    def compute_expected(row):
        preceding_values = [
            value
            for key, position, value in rows
            if key == row[0] and position < row[1]
        ]
        return *row, sum(preceding_values), max(preceding_values, default=None)

    assert_rows(result_df, map(compute_expected, rows))


def test_number_rows_orders_by_code_point(spark):
    names = ["b", "Z", "", "é", "😀", "\uffff", *(f"n{i}" for i in range(200))]
    df = make_df(spark, "name string", [(name,) for name in names]).repartition(5)
    expected = [(name, row_number) for row_number, name in enumerate(sorted(names))]
    assert_rows(number_rows(df, "name", "number"), expected)


def test_asof_join_returns_latest_value_with_unbounded_lookback_and_no_lookahead(spark):
    later_ts = NOON + 5 * MINUTE
    series = [("a", NOON, 9.0), ("a", later_ts, 2.0), ("b", NOON, None)]
    expected = [
        ("a", NOON - MICROSECOND, None, None),
        ("a", NOON, NOON, 9.0),
        ("a", NOON, NOON, 9.0),
        ("a", later_ts - MICROSECOND, NOON, 9.0),
        ("a", NOON + 400 * DAY, later_ts, 2.0),
        ("b", later_ts, NOON, None),
        ("unknown", later_ts, None, None),
        ("a", None, None, None),
        (None, later_ts, None, None),
    ]
    joined_df = asof_join(
        make_df(spark, "key string, asked timestamp", [row[:2] for row in expected]),
        make_df(spark, "key string, known timestamp, value double", series),
        ["key"],
        "asked",
        "known",
        MINUTE,
    )
    assert_rows(joined_df, expected)
