"""Interval joins of start events to end events with the same key within a maximum time gap."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import period_index, plus_intervals, shifted
from tripgauge.operators.skew import (
    IS_HOT_COL,
    HotKeys,
    deduplicate_with_counts,
    aggregate_for_skew_join,
)
from tripgauge.operators.windows import with_event_time
from tripgauge.session import shuffle_partitions


@dataclass(frozen=True)
class IntervalJoinSpec:
    """Join spec matching a start to an end with the same key at most ``max_gap`` later.

    Null keys and timestamps never match, and duplicate keys fan out. Apart from the join key, the
    two sides must not share a column name.
    """

    key: str
    start_time: str
    end_time: str
    max_gap: timedelta

    def __post_init__(self) -> None:
        if self.max_gap <= timedelta(0):
            raise ValueError("max_gap must be positive")


def pair_events(
    starts: DataFrame,
    ends: DataFrame,
    pairing: IntervalJoinSpec,
    *,
    ordered: bool = False,
    delay: timedelta | None = None,
    hot_keys: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join batch or streaming start and end events, returning one row per matching pair.

    An end may precede its start unless ``ordered`` is set. Without ``delay``, there is no watermark:
    no row is dropped as late and streaming state is unbounded. Setting ``delay`` implies ``ordered``
    and adds a watermark with that delay, so events that can no longer match are evicted from state.

    ``hot_keys`` are salted. The salts are part of the state of a stream-stream join, so they must
    not change for the lifetime of its checkpoint. Any other join runs in at least ``tasks`` tasks,
    if specified.
    """
    ordered = ordered or delay is not None
    hot_keys = hot_keys or HotKeys(pairing.key)
    starts, ends, salt_cols = hot_keys.spread(
        *_prepare_join_inputs(starts, ends, pairing, delay)
    )
    if hot_keys and ordered:
        starts, ends = _bucket_hot_keys_by_time(starts, ends, pairing)
        salt_cols.append("_slot")
    return _join(starts, ends, pairing, salt_cols, ordered, tasks)


def find_unmatched_starts(
    starts: DataFrame, ends: DataFrame, pairing: IntervalJoinSpec
) -> DataFrame:
    """Return the batch starts with no end in the next ``max_gap``, in linear time even under skew.

    Time is split into buckets of ``max_gap``. A start is matched if the last end in its own bucket
    is at or after it, or the first end in the next bucket is at most ``max_gap`` later.
    """
    starts, ends = _prepare_join_inputs(starts, ends, pairing, delay=None)
    start_ts = col(pairing.start_time)
    end_ts = col(pairing.end_time)
    end_bucket = period_index(end_ts, pairing.max_gap)
    end_bounds = aggregate_for_skew_join(
        ends.withColumn("_slot", explode(array(end_bucket, end_bucket - 1))),
        [pairing.key, "_slot"],
        F.max(when(col("_slot") == end_bucket, end_ts)).alias("_last"),
        F.min(when(col("_slot") < end_bucket, end_ts)).alias("_next"),
    )
    has_end = (col("_last") >= start_ts) | (
        col("_next") <= shifted(start_ts, pairing.max_gap)
    )
    return (
        starts.withColumn("_slot", period_index(start_ts, pairing.max_gap))
        .join(end_bounds.hint("merge"), [pairing.key, "_slot"], "left")
        .where(~coalesce(has_end, lit(False)))
        .select(*starts.columns)
    )


def join_weighted_pairs(
    starts: DataFrame, ends: DataFrame, pairing: IntervalJoinSpec
) -> DataFrame:
    """Join two batches into ordered pairs for aggregation, each weighted by a ``copies`` column.

    Non-hot keys are joined directly. Events with hot keys are deduplicated first: an event with m
    copies that matches one with n copies produces a single row of weight m * n.
    """
    hot_keys = HotKeys.find(starts, ends, pairing.key)

    def join_directly(starts: DataFrame, ends: DataFrame) -> DataFrame:
        pairs = pair_events(starts, ends, pairing, ordered=True)
        return pairs.withColumn("copies", lit(1).cast("bigint"))

    def deduplicate_and_join(starts: DataFrame, ends: DataFrame) -> DataFrame:
        starts = deduplicate_with_counts(starts, "_starts")
        ends = deduplicate_with_counts(ends, "_ends")
        return (
            pair_events(starts, ends, pairing, ordered=True, hot_keys=hot_keys)
            .withColumn("copies", col("_starts") * col("_ends"))
            .drop("_starts", "_ends")
        )

    return hot_keys.route(
        starts, ends, ordinary=join_directly, hot=deduplicate_and_join
    )


def _prepare_join_inputs(
    starts: DataFrame,
    ends: DataFrame,
    pairing: IntervalJoinSpec,
    delay: timedelta | None,
) -> tuple[DataFrame, DataFrame]:
    def prepare(events: DataFrame, time_col: str) -> DataFrame:
        events = events.where(all_present(pairing.key, time_col))
        return events if delay is None else with_event_time(events, time_col, delay)

    return prepare(starts, pairing.start_time), prepare(ends, pairing.end_time)


def _bucket_hot_keys_by_time(
    starts: DataFrame, ends: DataFrame, pairing: IntervalJoinSpec
) -> tuple[DataFrame, DataFrame]:
    """Bucket hot-key events by ``max_gap``, replicating each end into the previous bucket too."""
    is_hot = col(IS_HOT_COL)
    start_bucket = period_index(pairing.start_time, pairing.max_gap)
    end_bucket = period_index(pairing.end_time, pairing.max_gap)
    end_buckets = when(is_hot, array(end_bucket, end_bucket - 1)).otherwise(
        array(lit(0))
    )
    return (
        starts.withColumn("_slot", when(is_hot, start_bucket).otherwise(0)),
        ends.withColumn("_slot", explode(end_buckets)),
    )


def _join(
    starts: DataFrame,
    ends: DataFrame,
    pairing: IntervalJoinSpec,
    salt_cols: list[str],
    ordered: bool,
    tasks: int | None,
    how: str = "inner",
) -> DataFrame:
    end_aliases = {name: f"_end{name}" for name in (pairing.key, *salt_cols)}
    start_ts = col(pairing.start_time)
    end_ts = col(pairing.end_time)
    is_stateful = starts.isStreaming and ends.isStreaming

    condition = end_ts <= (plus_intervals if is_stateful else shifted)(
        start_ts, pairing.max_gap
    )
    if ordered:
        condition &= end_ts >= start_ts
    for name, end_alias in end_aliases.items():
        condition &= col(name) == col(end_alias)
    if not is_stateful:
        starts, ends = (
            _repartition_for_join(side, pairing.key, salt_cols, tasks)
            for side in (starts, ends)
        )
    joined = starts.join(ends.withColumnsRenamed(end_aliases), condition, how)
    return joined.drop(*salt_cols, *end_aliases.values())


def _repartition_for_join(
    events: DataFrame, key: str, salt_cols: list[str], tasks: int | None
) -> DataFrame:
    """Repartition if needed and hint a sort-merge join, since both sides grow with the data.

    A few hot-key rows fan out into many pairs, so Spark must not coalesce their small partitions.
    """
    if salt_cols:
        tasks = max(tasks or 0, shuffle_partitions(events.sparkSession))
    if tasks:
        events = events.repartition(tasks, key, *salt_cols)
    return events.hint("merge")
