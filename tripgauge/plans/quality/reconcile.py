"""Ride-level reconciliation of start and end events.

These jobs count pairs with no lower or no upper time bound, so joining on an id shared by many
devices would produce a near-Cartesian product. For these hot keys, they count the ends in each
start's time range without materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from tripgauge.functions.estimates import error_seconds, mean_error
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import MINUTE, epoch_seconds, to_micros
from tripgauge.operators.ranges import RangeSum, sum_by_joining, sum_in_ranges
from tripgauge.operators.skew import HotKeys, deduplicate_with_counts
from tripgauge.plans.inputs import END_COLUMNS, START_COLUMNS, RideInputs
from tripgauge.plans.rides import (
    apply_steps,
    compute_steps,
    ride_count,
    scoring_steps,
    with_end_ranges,
)

JOIN_BOUNDS_MINS = (15, 30, 60, 120, 240)

_SWEEP_COUNTS = ("candidates", "paired", "scored")

# Each rule is expressed as the range of valid end timestamps for a given start.
_RULE_RANGES = {
    "pairs": RangeSum(last="deadline"),
    "null_columns": RangeSum(last="deadline", row_weight="complete"),
    "timestamps_in_order": RangeSum("next_second", "deadline", row_weight="complete"),
    "valid_ride_length": RangeSum("next_second", "deadline", row_weight="complete"),
    "reasonable_difference": RangeSum(
        "first_scored", "last_scored", row_weight="complete"
    ),
}


def count_pairs_by_rule(
    starts: DataFrame,
    ends: DataFrame,
    hot_ids: HotKeys,
    by_start: Sequence[str] = (),
    by_end: Sequence[str] = (),
) -> DataFrame:
    """Count the ``pairs`` per ride id and those left after each drop rule, one column per rule.

    Also groups by the ``by_start`` and ``by_end`` columns, which must be low-cardinality and
    non-null.
    """
    range_kwargs = {"keys": ["ride_id"], "event_time": "end_ts", "sums": _RULE_RANGES}
    group_kwargs = {"by": by_start, "event_by": by_end}
    return hot_ids.route(
        _with_rule_ranges(starts),
        ends,
        ordinary=partial(sum_by_joining, **range_kwargs, **group_kwargs),
        hot=partial(sum_in_ranges, **range_kwargs, **group_kwargs),
    )


def ride_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ride id contributed to the feature, or at which stage it was dropped.

    The ``outcome`` is ``no_start``, ``no_end``, ``no_pair``, ``scored``, or the name of the rule
    that dropped the id's last remaining pair.
    """
    outcome = (
        when(col("start_rows") == 0, "no_start")
        .when(col("end_rows") == 0, "no_end")
        .when(col("pairs") == 0, "no_pair")
    )
    rule_names = [step.rule.name for step in scoring_steps()]
    for name in rule_names:
        outcome = outcome.when(col(name) == 0, name)
    return _summarize_rides(RideInputs(spark, data_dir)).select(
        "ride_id",
        "start_rows",
        "end_rows",
        col(rule_names[-1]).alias("scored_pairs"),
        outcome.otherwise("scored").alias("outcome"),
    )


def repeated_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride ids and count the pairs each produces in the join.

    An id is ``conflicting`` if its starts or its ends differ. Exact duplicates are just resends.
    """
    conflicting = (greatest("distinct_starts", "distinct_ends") > 1).alias(
        "conflicting"
    )
    count_columns = ("start_rows", "distinct_starts", "end_rows", "distinct_ends")
    return (
        _summarize_rides(RideInputs(spark, data_dir))
        .where(greatest("start_rows", "end_rows") > 1)
        .select("ride_id", *count_columns, conflicting, "pairs")
    )


def join_bound_sweep(
    spark: SparkSession, data_dir: str, bounds_mins: Sequence[int] = JOIN_BOUNDS_MINS
) -> DataFrame:
    """Report how many long rides each join bound excludes, and the effect on each city's bias.

    ``candidates`` counts the pairs with no nulls and a positive duration, regardless of the bound.
    """
    inputs = RideInputs(spark, data_dir)
    starts = inputs.starts.read().select(*START_COLUMNS).dropna()
    ends = inputs.ends.read().select(*END_COLUMNS)
    bounds = lit(sorted(set(bounds_mins)))
    hot_ids = HotKeys.find(starts, ends, "ride_id")
    counts = hot_ids.multiplying(starts, ends).route(
        starts,
        ends,
        ordinary=partial(_sweep_by_joining, bounds=bounds, hot_ids=hot_ids),
        hot=partial(_sweep_by_counting, bounds=bounds),
    )
    return (
        counts.groupBy("city", "bound_mins")
        .agg(
            *(F.sum(name).alias(name) for name in _SWEEP_COUNTS),
            mean_error(F.sum("error_sum"), F.sum("scored")).alias("bias"),
        )
        .where(col("candidates") > 0)
    )


def _sweep_by_joining(
    starts: DataFrame, ends: DataFrame, bounds: Column, hot_ids: HotKeys
) -> DataFrame:
    """Pre-aggregate candidate pairs by duration in minutes, rounded up, then apply each bound."""
    *duration_steps, error_step = scoring_steps()
    starts, ends, salt_columns = hot_ids.spread(starts, ends)
    candidates = apply_steps(
        starts.join(ends.hint("merge"), ["ride_id", *salt_columns]), duration_steps
    )
    gap_mins = ceil(
        (unix_micros("end_ts") - unix_micros("start_ts")) / to_micros(MINUTE)
    )
    error = when(
        error_step.rule.condition, error_seconds("estimate_mins", "duration_s")
    )
    aggs = {"paired": count("*"), "scored": count(error), "error_sum": F.sum(error)}
    within_bound = col("gap_mins") <= col("bound_mins")
    return (
        compute_steps(candidates, [error_step])
        .groupBy("city", gap_mins.alias("gap_mins"))
        .agg(
            count("*").alias("candidates"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        .withColumn("bound_mins", explode(bounds))
        .withColumns(
            {name: when(within_bound, col(name)).otherwise(0) for name in aggs}
        )
        .drop("gap_mins")
    )


def _sweep_by_counting(starts: DataFrame, ends: DataFrame, bounds: Column) -> DataFrame:
    """Compute the sweep totals with range sums, without materializing the pairs.

    The error sum is the sum of estimated end times minus the sum of actual end times, in epoch
    seconds. These intermediate sums can overflow 64 bits, so they use decimals.
    """
    decimal_type = "decimal(24, 0)"
    starts = deduplicate_with_counts(starts, "copies").withColumn(
        "bound_mins", explode(bounds)
    )
    starts = with_end_ranges(
        starts, col("bound_mins").cast("bigint") * to_micros(MINUTE)
    )
    starts = starts.withColumn(
        "due", col("due_epoch").cast(decimal_type) * col("copies")
    )
    ends = ends.withColumn("second", epoch_seconds("end_ts").cast(decimal_type))
    scored_range = "first_scored", "last_scored"
    sums = {
        "candidates": RangeSum("next_second", row_weight="copies"),
        "paired": RangeSum("next_second", "deadline", row_weight="copies"),
        "scored": RangeSum(*scored_range, row_weight="copies"),
        "due_sum": RangeSum(*scored_range, row_weight="due"),
        "end_sum": RangeSum(*scored_range, row_weight="copies", event_weight="second"),
    }
    counts = sum_in_ranges(
        starts, ends, ["ride_id"], "end_ts", sums, by=["city", "bound_mins"]
    )
    error_sum = (col("due_sum") - col("end_sum")).cast("bigint")
    return counts.select(
        "city", "bound_mins", *_SWEEP_COUNTS, error_sum.alias("error_sum")
    )


def _summarize_rides(inputs: RideInputs) -> DataFrame:
    """Count total and distinct starts and ends per ride id.

    Also includes the same pair counts as ``count_pairs_by_rule``.
    """
    starts = inputs.starts.read()
    ends = inputs.ends.read()
    return HotKeys.find(starts, ends, "ride_id").route(
        starts, ends, _summarize_non_hot_rides, _summarize_hot_rides
    )


def _summarize_non_hot_rides(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Summarize non-hot ride ids with one scan and one shuffle.

    Each id has few enough events to collect them into arrays in a single row.
    """
    range_columns = (
        "deadline",
        "next_second",
        "first_scored",
        "last_scored",
        "complete",
    )
    start = when(col("is_start"), struct("estimate_mins", "city", *range_columns))
    end = when(col("is_end"), struct(unix_micros("end_ts").alias("at")))

    def count_pairs(spec: RangeSum) -> Column:
        def add_matches(acc: Column, start: Column) -> Column:
            def is_in_range(ts: Column) -> Column:
                return ts.between(
                    start[spec.first] if spec.first else ts, start[spec.last]
                )

            weight = start["complete"] if spec.row_weight == "complete" else 1
            return acc + weight * size(F.filter("ends.at", is_in_range))

        return aggregate("starts", lit(0).cast("bigint"), add_matches)

    return (
        _with_rule_ranges(_events(starts, ends).repartition("ride_id"))
        .groupBy("ride_id")
        .agg(collect_list(start).alias("starts"), collect_list(end).alias("ends"))
        .select(
            "ride_id",
            size("starts").cast("bigint").alias("start_rows"),
            size(array_distinct("starts")).cast("bigint").alias("distinct_starts"),
            size("ends").cast("bigint").alias("end_rows"),
            size(array_distinct("ends")).cast("bigint").alias("distinct_ends"),
            *(count_pairs(spec).alias(name) for name, spec in _RULE_RANGES.items()),
        )
    )


def _summarize_hot_rides(starts: DataFrame, ends: DataFrame) -> DataFrame:
    pair_counts = sum_in_ranges(
        _with_rule_ranges(starts), ends, ["ride_id"], "end_ts", _RULE_RANGES
    )
    return (
        deduplicate_with_counts(_events(starts, ends), "copies")
        .groupBy("ride_id")
        .agg(
            ride_count(col("is_start")).alias("start_rows"),
            count("is_start").alias("distinct_starts"),
            ride_count(col("is_end")).alias("end_rows"),
            count("is_end").alias("distinct_ends"),
        )
        .join(pair_counts, "ride_id", "left")
        .fillna(0)
    )


def _with_rule_ranges(starts: DataFrame) -> DataFrame:
    return with_end_ranges(starts).withColumn(
        "complete", all_present(*START_COLUMNS).cast("int")
    )


def _events(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Union starts and ends, dropping null ids. ``is_start`` and ``is_end`` are true or null."""
    starts = starts.select(*START_COLUMNS, lit(True).alias("is_start"))
    ends = ends.select(*END_COLUMNS, lit(True).alias("is_end"))
    return starts.unionByName(ends, allowMissingColumns=True).where(
        all_present("ride_id")
    )
