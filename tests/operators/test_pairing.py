import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from tests.support import (
    assert_rows,
    at,
    make_df,
    make_hot_keys,
    delete_last_commit,
    collect_rows,
)
from tripgauge.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tripgauge.operators.pairing import (
    IntervalJoinSpec,
    pair_events,
    find_unmatched_starts,
    join_weighted_pairs,
)
from tripgauge.operators.skew import HotKeys
from tripgauge.streaming.overdue import refresh_overdue_starts
from tripgauge.streaming.queries import await_all
from tripgauge.streaming.sinks import append_to_table, refresh_table
from tripgauge.tables.table import StreamTable, VersionedTable

PAIRING = IntervalJoinSpec("id", "began", "ended", HOUR)
STARTS = "id bigint, began timestamp"
ENDS = "id bigint, ended timestamp"
NOON = at("12:00:00")


def random_events(seed):
    rng = random.Random(seed)
    timestamps = [
        NOON + n * 20 * MINUTE + offset * MICROSECOND
        for n in range(12)
        for offset in (0, 1)
    ]
    keys = [None, 0, 0, 0, 1, 2, 3]
    return [(rng.choice(keys), rng.choice([None, *timestamps])) for _ in range(80)]


def reference_pairs(starts, ends, ordered):
    return [
        (key, start_ts, end_ts)
        for key, start_ts in starts
        for end_key, end_ts in ends
        if None not in (key, start_ts, end_ts) and key == end_key
        if end_ts <= start_ts + HOUR and (start_ts <= end_ts or not ordered)
    ]


@pytest.mark.parametrize("ordered", [False, True])
@pytest.mark.parametrize("lanes", [[], [(0, 3, 1)], [(0, 3, 4), (1, 2, 1), (2, 1, 5)]])
def test_pair_events_matches_nested_loop_join(spark, ordered, lanes):
    starts, ends = random_events(1), random_events(2)
    input_dfs = make_df(spark, STARTS, starts), make_df(spark, ENDS, ends)
    pairs_df = pair_events(
        *input_dfs, PAIRING, ordered=ordered, hot_keys=make_hot_keys(spark, "id", lanes)
    )
    assert_rows(pairs_df, reference_pairs(starts, ends, ordered))


def test_one_day_interval_is_24_hours_across_dst_transition(inbox, warehouse):
    starts = inbox(STARTS)
    ends = inbox(ENDS)
    table = StreamTable(warehouse, "pairs", "Pairs")
    starts.add((1, NOON))
    ends.add((1, NOON + DAY), (1, NOON + DAY + MICROSECOND))
    one_day_spec = IntervalJoinSpec("id", "began", "ended", DAY)
    refresh_table(
        pair_events(starts.stream(), ends.stream(), one_day_spec, delay=SECOND), table
    )
    for pairs_df in (
        table.read(),
        pair_events(starts.read(), ends.read(), one_day_spec),
    ):
        assert_rows(pairs_df, [(1, NOON, NOON + DAY)])


def test_hot_key_join_is_spread_across_partitions(spark):
    starts_df = spark.range(90_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("id"),
        timestamp_seconds("id").alias("began"),
    )
    ends_df = make_df(spark, ENDS, [(0, at("00:00:00", "1970-01-01"))])
    pairs_df = pair_events(
        starts_df, ends_df, PAIRING, hot_keys=HotKeys.find(starts_df, ends_df, "id")
    )
    rows_per_partition = Counter(collect_rows(pairs_df.select(spark_partition_id())))
    assert rows_per_partition.total() == 30_000
    assert max(rows_per_partition.values()) < 30_000 / 2


def test_duplicate_pairs_are_weighted_without_join_explosion(spark):
    duplicates_df = spark.range(200_000).select(lit(1).alias("id"))
    starts_df = duplicates_df.withColumn("began", lit(NOON))
    ends_df = duplicates_df.withColumn("ended", lit(NOON))
    assert_rows(
        join_weighted_pairs(starts_df, ends_df, PAIRING), [(1, NOON, NOON, 200_000**2)]
    )


def test_stream_without_watermark_joins_arbitrarily_late_events(inbox, warehouse):
    starts = inbox(STARTS)
    ends = inbox(ENDS)
    table = StreamTable(warehouse, "pairs", "Pairs")
    pairs_df = pair_events(starts.stream(), ends.stream(), PAIRING)
    ends.add((1, NOON), (2, NOON + 99 * HOUR))
    starts.add((3, NOON + 99 * HOUR))
    refresh_table(pairs_df, table)
    starts.add((1, NOON + HOUR))
    refresh_table(pairs_df, table)
    assert_rows(table.read(), [(1, NOON + HOUR, NOON)])


@pytest.mark.parametrize("lanes", [[], [(1, 2, 2)]])
def test_stream_with_watermark_evicts_state_on_both_sides(
    spark, inbox, warehouse, lanes
):
    starts = inbox(STARTS)
    ends = inbox(ENDS)
    table = StreamTable(warehouse, "pairs", "Pairs")
    hot_keys = make_hot_keys(spark, "id", lanes)
    pairs_df = pair_events(
        starts.stream(), ends.stream(), PAIRING, delay=SECOND, hot_keys=hot_keys
    )
    evening = NOON + 6 * HOUR
    starts.add((1, NOON), (2, NOON), (3, evening))
    ends.add((1, NOON + HOUR), (4, NOON), (5, evening))
    await_all([query := append_to_table(pairs_df, table)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    ends.add((2, NOON + MINUTE), (3, evening + MINUTE))
    refresh_table(pairs_df, table)
    assert_rows(table.read(), [(1, NOON, NOON + HOUR), (3, evening, evening + MINUTE)])


def test_find_unmatched_starts_matches_nested_loop_anti_join(spark):
    starts = random_events(1)
    ends = random_events(2)[:15]
    matched_starts = {pair[:2] for pair in reference_pairs(starts, ends, ordered=True)}
    unmatched_df = find_unmatched_starts(
        make_df(spark, STARTS, starts), make_df(spark, ENDS, ends), PAIRING
    )
    assert_rows(
        unmatched_df,
        [
            start
            for start in starts
            if None not in start and start not in matched_starts
        ],
    )


def test_unmatched_start_stays_pending_across_restarts_until_overdue(inbox, warehouse):
    starts, ends = inbox(STARTS), inbox(ENDS)
    overdue_table = VersionedTable(
        warehouse, "overdue", "Unpaired", partition_by="batch_id"
    )
    pending_table = VersionedTable(warehouse, "waiting", "Recent events")

    def refresh_and_read():
        refresh_overdue_starts(
            starts.stream(),
            ends.stream(),
            PAIRING,
            SECOND,
            overdue_table,
            pending_table,
        )
        return overdue_table.read().drop("batch_id")

    starts.add((1, NOON), (2, NOON), (2, NOON))
    ends.add((2, NOON - SECOND))
    assert_rows(refresh_and_read(), [])

    starts.add((3, NOON + 3 * HOUR))
    ends.add((1, NOON + HOUR), (4, NOON + 3 * HOUR))
    assert_rows(refresh_and_read(), [(2, NOON, False)] * 2)
    assert_rows(pending_table.read().select("id"), [(3,), (4,)])

    delete_last_commit(pending_table.checkpoint)
    starts.add((1, NOON))
    assert_rows(refresh_and_read(), [(2, NOON, False)] * 2 + [(1, NOON, True)])
