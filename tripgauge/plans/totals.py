"""Counts and error sums of scored rides, and the bias windows derived from them.

*Totals* are partial aggregates with columns ``city``, ``end_ts``, ``rides`` and ``error_sum`` (in
seconds). A row represents one or more rides that ended in the same minute.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
)

from tripgauge.functions.columns import floor_div
from tripgauge.functions.estimates import SECONDS_PER_MINUTE, error_seconds, mean_error
from tripgauge.functions.times import (
    MINUTE,
    epoch_seconds,
    to_micros,
    period_index,
    period_start,
)
from tripgauge.operators.pairing import pair_events
from tripgauge.operators.ranges import RangeSum, sum_in_ranges
from tripgauge.operators.skew import HotKeys
from tripgauge.operators.windows import (
    NO_DELAY,
    get_latest_by_key,
    pane_sums,
    sliding_sums,
)
from tripgauge.plans.inputs import END_COLUMNS, START_COLUMNS, RideInputs
from tripgauge.plans.rides import (
    BIAS_WINDOW,
    RIDE_PAIRING,
    score_pairs,
    with_end_ranges,
)


def as_totals(
    rides: DataFrame, unit_seconds: int = SECONDS_PER_MINUTE, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert batch or streaming scored rides to totals row by row, using ``copies`` if present."""
    weight = col("copies") if "copies" in rides.columns else lit(1).cast("bigint")
    error_sum = weight * error_seconds("estimate_mins", "duration_s", unit_seconds)
    return rides.select(
        "city", "end_ts", weight.alias("rides"), error_sum.alias("error_sum"), *keep
    )


def compute_totals(
    starts: DataFrame,
    ends: DataFrame,
    hot_ids: HotKeys | None = None,
    *,
    unit_seconds: int = SECONDS_PER_MINUTE,
    by_start: Sequence[str] = (),
    by_end: Sequence[str] = (),
) -> DataFrame:
    """Compute scored ride totals from start and end batches, in time linear in the input rows.

    The columns in ``by_start`` and ``by_end`` are retained and must be low-cardinality and non-null.
    """
    starts, ends = starts.select(*START_COLUMNS, *by_start), ends.select(
        *END_COLUMNS, *by_end
    )
    if hot_ids is None:
        hot_ids = HotKeys.find(starts, ends, RIDE_PAIRING.key)

    def compute_with_join(starts: DataFrame, ends: DataFrame) -> DataFrame:
        pairs = pair_events(starts, ends, RIDE_PAIRING, hot_keys=hot_ids)
        return as_totals(
            score_pairs(pairs, unit_seconds), unit_seconds, [*by_start, *by_end]
        )

    compute_with_range_sums = partial(
        _totals_by_counting, unit_seconds=unit_seconds, by_start=by_start, by_end=by_end
    )
    return hot_ids.multiplying(starts, ends).route(
        starts, ends, compute_with_join, compute_with_range_sums
    )


def scored_totals(
    inputs: RideInputs, unit_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    return compute_totals(
        inputs.starts.read(), inputs.ends.read(), unit_seconds=unit_seconds
    )


def per_minute(totals: DataFrame) -> DataFrame:
    """Aggregate a batch of totals by city and minute, keeping each group's latest ``end_ts``."""
    return pane_sums(totals, ["city"], "end_ts", BIAS_WINDOW, ["rides", "error_sum"])


def total_bias() -> Column:
    """Aggregate totals to their mean error in minutes."""
    return mean_error(F.sum("error_sum"), F.sum("rides"))


def bias_windows(
    totals: DataFrame,
    unit_seconds: int = SECONDS_PER_MINUTE,
    watermark_delay: timedelta = NO_DELAY,
) -> DataFrame:
    """Compute ``rides``, ``error_sum`` and ``bias`` per ``city`` and ``window_end``.

    Supports both batch and streaming input.
    """
    windows = sliding_sums(
        totals, ["city"], "end_ts", BIAS_WINDOW, ["rides", "error_sum"], watermark_delay
    )
    return windows.withColumn("bias", mean_error("error_sum", "rides", unit_seconds))


def latest_bias(totals: DataFrame) -> DataFrame:
    """Return the ``bias`` of each city's latest window from a batch of totals.

    That window contains only the city's last active minute, so no sliding aggregation is needed.
    """
    minute_totals = per_minute(totals).withColumn(
        "bias", mean_error("error_sum", "rides")
    )
    return get_latest_by_key(minute_totals, ["city"], ["bias"], "end_ts")


def _totals_by_counting(
    starts: DataFrame,
    ends: DataFrame,
    unit_seconds: int,
    by_start: Sequence[str],
    by_end: Sequence[str],
) -> DataFrame:
    """Compute totals with range sums for hot ids that would cause a join explosion.

    Each start is scored against the ends in one time range, which is split into one-minute buckets.
    A bucket's error sum is the estimated end time multiplied by the number of ends, minus the sum
    of the actual end times. Both are in seconds from the start of the bucket to keep the sums small.
    """
    minute = period_index("end_ts", MINUTE)
    second = epoch_seconds("end_ts") - minute * SECONDS_PER_MINUTE
    ends = ends.withColumns({"minute": minute, "second": second})
    range_sums = {
        "rides": RangeSum("first", "last", row_weight="starts"),
        "due_sum": RangeSum("first", "last", row_weight="due"),
        "end_sum": RangeSum(
            "first", "last", row_weight="starts", event_weight="second"
        ),
    }
    group_cols = ["city", *by_start]
    ranges = _split_scoring_ranges_by_minute(starts, group_cols, unit_seconds)
    return (
        sum_in_ranges(
            ranges,
            ends,
            ["ride_id", "minute"],
            "end_ts",
            range_sums,
            group_cols,
            by_end,
        )
        .where(col("rides") > 0)
        .select(
            *group_cols,
            *by_end,
            period_start("minute", MINUTE).alias("end_ts"),
            "rides",
            (col("due_sum") - col("end_sum")).alias("error_sum"),
        )
    )


def _split_scoring_ranges_by_minute(
    starts: DataFrame, group_cols: Sequence[str], unit_seconds: int
) -> DataFrame:
    """Split the scoring ranges of start events into one-minute buckets.

    Each row holds a range within a ``minute``, the number of ``starts`` that share it, and ``due``,
    the sum of their estimated end times in seconds relative to that minute.

    Each range is first split into three segments: its first minute, the minutes in between and its
    last minute. Identical segments are aggregated before exploding into minutes, because the long
    middle segments are mostly identical.
    """
    minute_micros = to_micros(MINUTE)
    first = col("first_scored")
    last = col("last_scored")
    middle_start = (floor_div(first, minute_micros) + 1) * minute_micros
    tail_start = greatest(middle_start, floor_div(last, minute_micros) * minute_micros)
    segments = stack(
        lit(3),
        first,
        least(last, middle_start - 1),
        middle_start,
        tail_start - 1,
        tail_start,
        last,
    )

    minute = col("minute")
    first_minute = floor_div("first", minute_micros)
    due_offset = col("due_epoch") - first_minute * SECONDS_PER_MINUTE
    elapsed_seconds = (minute - first_minute) * SECONDS_PER_MINUTE
    return (
        with_end_ranges(starts.dropna(), unit_seconds=unit_seconds)
        .where(first <= last)
        .select("ride_id", *group_cols, "due_epoch", segments.alias("first", "last"))
        .where(col("first") <= col("last"))
        .groupBy("ride_id", *group_cols, "first", "last")
        .agg(count("*").alias("starts"), F.sum(due_offset).alias("due"))
        .withColumn(
            "minute", explode(sequence(first_minute, floor_div("last", minute_micros)))
        )
        .withColumns(
            {
                "first": greatest("first", minute * minute_micros),
                "last": least("last", (minute + 1) * minute_micros - 1),
                "due": col("due") - col("starts") * elapsed_seconds,
            }
        )
    )
