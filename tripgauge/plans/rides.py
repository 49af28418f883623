"""Shared definitions of pairs and scored rides, used by all other jobs.

A start event and an end event with the same ride id form a *pair* if the end is at most an hour
after the start. A pair that passes the four drop rules is a *scored ride*, whose *error* is its
estimated duration minus its actual duration. A city's *bias* is the mean error of the rides that
ended in a 30-minute window.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, unix_micros, when

from tripgauge.functions.columns import ColumnOrName
from tripgauge.functions.estimates import (
    SECONDS_PER_MINUTE,
    duration_seconds,
    error_seconds,
    estimate_error,
    mean_error,
)
from tripgauge.functions.predicates import (
    all_present,
    is_strictly_ordered,
    positive,
    is_between,
)
from tripgauge.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    epoch_seconds,
    epoch_second_start_micros,
    to_micros,
)
from tripgauge.operators.pairing import (
    IntervalJoinSpec,
    pair_events,
    join_weighted_pairs,
)
from tripgauge.operators.quality import WARN, Rule
from tripgauge.operators.skew import HotKeys
from tripgauge.operators.windows import SlidingWindow
from tripgauge.plans.inputs import END_COLUMNS, START_COLUMNS, RideInputs
from tripgauge.sources.files import Source
from tripgauge.streaming.backlog import pair_streams
from tripgauge.streaming.event_log import EventLog
from tripgauge.tables.table import Table

RIDE_PAIRING = IntervalJoinSpec(
    key="ride_id", start_time="start_ts", end_time="end_ts", max_gap=HOUR
)
BIAS_WINDOW = SlidingWindow(length=30 * MINUTE, slide=MINUTE)
MAX_ERROR = 60

# Allowed lateness: events that arrive within this delay count as on time.
EVENT_DELAY = 10 * SECOND

# The unconverted formula subtracts seconds from minutes, as if an estimate's unit were one second.
UNCONVERTED_UNIT_SECONDS = 1

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

PAIR_COLUMNS = ("start_ts", "end_ts", "ride_id", "estimate_mins", "city")
WINDOW_KEY = ("city", "window_end")
BIAS_DESCRIPTION = (
    "Mean error of a city's ride-time estimates in the 30 minutes before window_end"
)


@dataclass(frozen=True, eq=False)
class ScoringStep:
    """One step of the ride scoring pipeline and the definition of its output table."""

    table: str
    tier: str
    comment: str
    computes: Mapping[str, Column]
    rule: Rule
    columns: tuple[str, ...]
    partition_by: str | None = None


def scoring_steps(unit_seconds: int = SECONDS_PER_MINUTE) -> list[ScoringStep]:
    error_col = "error_mins" if unit_seconds == SECONDS_PER_MINUTE else "error"
    time_cols = ("end_ts", "end_epoch", "start_epoch")
    ride_cols = ("estimate_mins", "ride_id", "city")
    return [
        ScoringStep(
            table="paired",
            tier=BRONZE,
            comment="Each ride start with every end of the same id that is at most an hour later",
            computes={},
            rule=Rule("null_columns", all_present(*PAIR_COLUMNS)),
            columns=PAIR_COLUMNS,
            partition_by="city",
        ),
        ScoringStep(
            table="epochs",
            tier=SILVER,
            comment="Rides that end after they start, with both times in whole epoch seconds",
            computes={
                "start_epoch": epoch_seconds("start_ts"),
                "end_epoch": epoch_seconds("end_ts"),
            },
            rule=Rule(
                "timestamps_in_order", is_strictly_ordered("start_epoch", "end_epoch")
            ),
            columns=(*time_cols, *ride_cols),
        ),
        ScoringStep(
            table="durations",
            tier=SILVER,
            comment="Rides with their real length in seconds",
            computes={"duration_s": duration_seconds("start_epoch", "end_epoch")},
            rule=Rule("valid_ride_length", positive("duration_s")),
            columns=(*time_cols, "duration_s", *ride_cols),
        ),
        ScoringStep(
            table="errors",
            tier=SILVER,
            comment="Rides with the error of their estimate, which is positive if it was too long",
            computes={
                error_col: estimate_error("estimate_mins", "duration_s", unit_seconds)
            },
            rule=Rule(
                "reasonable_difference", is_between(error_col, -MAX_ERROR, MAX_ERROR)
            ),
            columns=(*time_cols, "duration_s", *ride_cols, error_col),
        ),
    ]


def window_rule() -> Rule:
    return Rule("null_value", all_present("city", "bias", "window_end"), WARN)


def apply_steps(rides: DataFrame, steps: Sequence[ScoringStep]) -> DataFrame:
    """Add each step's columns and drop rides that violate its rule, without counting violations."""
    for step in steps:
        rides = rides.withColumns(dict(step.computes)).where(step.rule.condition)
    return rides


def compute_steps(rides: DataFrame, steps: Sequence[ScoringStep]) -> DataFrame:
    """Add each step's columns without filtering, for jobs that analyze rule violations."""
    for step in steps:
        rides = rides.withColumns(dict(step.computes))
    return rides


def score_pairs(pairs: DataFrame, unit_seconds: int = SECONDS_PER_MINUTE) -> DataFrame:
    """Return the pairs that pass all rules, adding the error in whole seconds as ``error_s``."""
    scored = apply_steps(pairs, scoring_steps(unit_seconds))
    return scored.withColumn(
        "error_s", error_seconds("estimate_mins", "duration_s", unit_seconds)
    )


def scored_rides(
    inputs: RideInputs, unit_seconds: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Return scored rides from the raw tables for aggregation, each row weighted by ``copies``."""
    starts = inputs.starts.read().select(*START_COLUMNS)
    ends = inputs.ends.read().select(*END_COLUMNS)
    return score_pairs(join_weighted_pairs(starts, ends, RIDE_PAIRING), unit_seconds)


def scored_arrivals(starts: DataFrame, ends: DataFrame, arrival: Column) -> DataFrame:
    """Score rides as in ``scored_rides``, adding the later ``arrival`` of the start and end events.

    Duplicate events are merged only if their ``arrival`` matches, so use the coarsest granularity
    possible.
    """
    pairs = join_weighted_pairs(
        *labelled_events(starts, ends, arrival=arrival), RIDE_PAIRING
    )
    return score_pairs(pairs).withColumn(
        "arrival", greatest("start_arrival", "end_arrival")
    )


def ride_count(condition: Column | None = None) -> Column:
    """Count scored rides, weighted by ``copies``."""
    return ride_sum(lit(1), condition)


def ride_sum(value: Column, condition: Column | None = None) -> Column:
    """Sum ``value`` over scored rides, weighted by ``copies``."""
    weighted = value * col("copies")
    return F.sum(
        weighted if condition is None else when(condition, weighted).otherwise(0)
    )


def ride_bias(condition: Column | None = None) -> Column:
    """Compute the mean error of scored rides in minutes, or null if there are none."""
    return mean_error(ride_sum(col("error_s"), condition), ride_count(condition))


def error_histogram(rides: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum ``copies`` by ``keys`` and ``error_s``, producing at most 7,201 rows per key."""
    return rides.groupBy(*keys, "error_s").agg(ride_count().alias("copies"))


def with_end_ranges(
    starts: DataFrame,
    max_gap_micros: Column | None = None,
    unit_seconds: int = SECONDS_PER_MINUTE,
) -> DataFrame:
    """Add the end-time bounds that the rules imply for each start event, in epoch microseconds.

    An end event is paired up to ``deadline``, gives a positive duration from ``next_second``, and
    is scored from ``first_scored`` to ``last_scored``. ``due_epoch`` is the estimated end time in
    epoch seconds, at which the error is zero.
    """
    max_gap = (
        to_micros(RIDE_PAIRING.max_gap) if max_gap_micros is None else max_gap_micros
    )
    start_epoch = epoch_seconds("start_ts")
    due_epoch = col("due_epoch")
    tolerance = MAX_ERROR * unit_seconds
    return starts.withColumns(
        {
            "deadline": unix_micros("start_ts") + max_gap,
            "next_second": epoch_second_start_micros(start_epoch + 1),
            "due_epoch": start_epoch
            + col("estimate_mins").cast("bigint") * unit_seconds,
        }
    ).withColumns(
        {
            "first_scored": greatest(
                "next_second", epoch_second_start_micros(due_epoch - tolerance)
            ),
            "last_scored": least(
                "deadline", epoch_second_start_micros(due_epoch + tolerance + 1) - 1
            ),
        }
    )


def join_batch_pairs(inputs: RideInputs, ordered: bool) -> DataFrame:
    """Join the raw tables into one row per pair, for batch jobs that need individual pairs."""
    starts = inputs.starts.read().select(*START_COLUMNS)
    ends = inputs.ends.read().select(*END_COLUMNS)
    hot_ids = HotKeys.find(starts, ends, RIDE_PAIRING.key)
    pairs = pair_events(starts, ends, RIDE_PAIRING, ordered=ordered, hot_keys=hot_ids)
    return pairs.select(*PAIR_COLUMNS)


def hot_ride_ids(starts: Source, ends: Source, target: Table) -> HotKeys:
    """Return the skewed ride ids detected on the first run of the join into ``target``."""

    def detect_and_save_hot_ids() -> str | None:
        num_partitions = target.warehouse.state.partitions
        if not (
            hot_ids := HotKeys.find(
                starts.read(), ends.read(), RIDE_PAIRING.key, num_partitions
            )
        ):
            return None
        path = (target.folder / f"hot_ride_ids_{uuid.uuid4().hex}").path
        hot_ids.lanes.write.parquet(path)
        return path

    path = target.setting("hot_ride_ids", detect_and_save_hot_ids)
    return HotKeys(RIDE_PAIRING.key, path and target.spark.read.parquet(path))


def join_stream_pairs(
    starts: Source, ends: Source, target: Table, watermark_delay: timedelta
) -> DataFrame:
    """Stream ordered pairs for ``target`` from events that are at most ``watermark_delay`` late.

    The join state holds about an hour of events, regardless of the size of the initial backlog.
    """
    target.bind_to("a watermarked join", starts, ends)
    hot_ids = hot_ride_ids(starts, ends, target)
    events = labelled_events(starts.stream(), ends.stream())
    return pair_streams(*events, RIDE_PAIRING, watermark_delay, hot_ids, target).select(
        *PAIR_COLUMNS
    )


def ride_event_log(
    starts: Source, ends: Source, target: Table, **labels: Column
) -> EventLog:
    """Build the event log that pairs ``labelled_events`` for ``target``, with no lateness limit."""
    target.bind_to("an event log", starts, ends)
    events = labelled_events(starts.stream(), ends.stream(), **labels)
    return EventLog(*events, RIDE_PAIRING, target)


def labelled_events(
    starts: DataFrame, ends: DataFrame, **labels: Column
) -> tuple[DataFrame, DataFrame]:
    """Select both sides' event columns and add labels as ``start_<name>`` and ``end_<name>``."""

    def prefix_labels(prefix: str) -> list[Column]:
        return [column.alias(f"{prefix}_{name}") for name, column in labels.items()]

    return (
        starts.select(*START_COLUMNS, *prefix_labels("start")),
        ends.select(*END_COLUMNS, *prefix_labels("end")),
    )
