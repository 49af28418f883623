import random

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import assert_rows, make_df
from tripgauge.functions.times import EPOCH, MICROSECOND, MINUTE, to_micros
from tripgauge.operators.ranges import RangeSum, sum_by_joining, sum_in_ranges


@pytest.mark.parametrize("summed", [sum_by_joining, sum_in_ranges])
def test_range_sums_match_nested_loop_join(spark, summed):
    rng = random.Random(2)

    def random_micros():
        return rng.randint(-8, 8) * to_micros(30 * MINUTE) + rng.randint(-1, 1)

    rows = [
        (rng.choice("ab"), random_micros(), random_micros(), rng.randint(1, 5))
        for _ in range(60)
    ]
    events = [
        (rng.choice("abc"), random_micros(), rng.randint(-5, 5)) for _ in range(90)
    ]
    timestamped_events = [
        (key, EPOCH + time * MICROSECOND, size) for key, time, size in events
    ]
    range_sums = {
        "inside": RangeSum("first", "last", row_weight="weight", event_weight="size"),
        "up_to": RangeSum(last="last"),
        "from_on": RangeSum("first"),
    }
    row_schema = "key string, first bigint, last bigint, weight bigint"
    result_df = summed(
        make_df(spark, row_schema, [*rows, ("a", None, None, 1), (None, 0, 0, 1)]),
        make_df(
            spark,
            "key string, time timestamp, size bigint",
            [*timestamped_events, ("a", None, 1)],
        ),
        ["key"],
        "time",
        range_sums,
    )

    def compute_expected(key):
        joined_rows = [
            row[1:] + event[1:]
            for row in rows
            for event in events
            if row[0] == event[0] == key
        ]
        return (
            key,
            sum(
                weight * size
                for first, last, weight, time, size in joined_rows
                if first <= time <= last
            ),
            sum(time <= last for _, last, _, time, _ in joined_rows),
            sum(first <= time for first, _, _, time, _ in joined_rows),
        )

    assert_rows(result_df, map(compute_expected, "ab"))


def test_counts_billions_of_matches_for_one_key_without_materializing_them(spark):
    num_rows = 100_000
    seconds_df = spark.range(num_rows).withColumn("key", lit(0))
    ranges_df = seconds_df.select("key", (col("id") * 10**6).alias("last"))
    events_df = seconds_df.select("key", timestamp_seconds("id").alias("time"))
    result_df = sum_in_ranges(
        ranges_df, events_df, ["key"], "time", {"matches": RangeSum(last="last")}
    )
    assert_rows(result_df, [(0, num_rows * (num_rows + 1) // 2)])
