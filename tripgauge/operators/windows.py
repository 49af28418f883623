"""Event-time window aggregations and the latest value per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from tripgauge.functions.columns import floor_div
from tripgauge.functions.times import (
    DAY,
    format_interval,
    period_index,
    period_start,
    shifted,
)
from tripgauge.session import shuffle_partitions

NO_DELAY = timedelta(0)

# Applies a batch aggregation to each micro-batch of a stream and returns the results as a stream.
Reducer = Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]

# A stream's watermark starts at 1970 and would drop earlier windows as late even in the first
# micro-batch. Streams therefore shift event time 2,000 calendar years ahead, in query progress too.
_EVENT_TIME_OFFSET = 730_485 * DAY

_BLOCK_POSITIONS = 720
_STREAM_BLOCK_SLIDES = 180
_QUANTILE_SKETCH_SIZE = 1000


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of ``length`` that end at every multiple of ``slide`` since the epoch."""

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def panes(self) -> int:
        """The number of slide-sized panes per window, and also of windows containing each row."""
        return self.length // self.slide


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over rows, and the function that merges its partial results within a window."""

    over_rows: Column
    merge: Callable[[str], Column] = F.sum


def with_event_time(df: DataFrame, time: str, delay: timedelta) -> DataFrame:
    """Set a watermark allowing rows to be up to ``delay`` late. Has no effect on a batch."""
    return df.withWatermark(time, format_interval(delay))


def sliding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: SlidingWindow,
    measures: Mapping[str, Measure],
    *,
    delay: timedelta = NO_DELAY,
    end_col: str = "window_end",
    reducer: Reducer | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate to one row per key and non-empty window, labeled with the window's exclusive end.

    A batch returns every window. It pre-aggregates to one row per key and pane, so only those
    partial results are replicated for each window.

    A stream emits a window once, when the watermark (the max event time over all keys minus
    ``delay``) reaches its end. A late row counts only toward windows that are still open. Every row
    is replicated for each window, unless a ``reducer`` pre-aggregates them as in batch mode.
    ``tasks`` is the number of tasks that replicate them, by default up to two per core.
    """
    row_aggs = [measure.over_rows.alias(name) for name, measure in measures.items()]
    merge_aggs = [measure.merge(name).alias(name) for name, measure in measures.items()]
    if not df.isStreaming:
        return _merge_panes(df, keys, time, window, row_aggs, merge_aggs, end_col)
    if reducer:
        df = reducer(
            df,
            lambda batch_df: _shuffle_and_aggregate_panes(
                batch_df, keys, time, window, row_aggs
            ),
        )
    repartitioned = _repartition_by_pane_block(
        df, keys, period_index(time, window.slide), tasks
    )
    events = _with_shifted_event_time(repartitioned, time, window, delay)
    grouped = events.groupBy(*keys, _sliding_window_column(col("_clock"), window))
    windows = grouped.agg(*(merge_aggs if reducer else row_aggs))
    return windows.select(
        *keys, _unshifted_window_end(window).alias(end_col), *measures
    )


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: SlidingWindow,
    values: Sequence[str],
    delay: timedelta = NO_DELAY,
) -> DataFrame:
    """Sum ``values`` with ``sliding_aggregate``. Pre-aggregate a stream with ``pane_sums`` first."""
    measures = {name: Measure(F.sum(name)) for name in values}
    return sliding_aggregate(df, keys, time, window, measures, delay=delay)


def pane_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: SlidingWindow,
    values: Sequence[str],
) -> DataFrame:
    """Sum ``values`` per key and pane, keeping the max event time so the watermark is unchanged."""
    sums = [F.sum(name).alias(name) for name in values]
    panes = df.groupBy(*keys, period_index(time, window.slide).alias("_pane"))
    return panes.agg(F.max(time).alias(time), *sums).drop("_pane")


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    slide: timedelta,
    lengths: Mapping[str, timedelta],
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute batch sums over several window lengths, in columns named ``<value>_<length label>``.

    Returns one row per key and ``window_end`` whose longest window is not empty.
    """
    windows = {label: SlidingWindow(length, slide) for label, length in lengths.items()}
    row_aggs = [F.sum(value).alias(name) for name, value in values.items()]
    pane_age = col("_end") - col("_pane")
    merge_aggs = [
        F.sum(when(pane_age <= window.panes, col(name)).otherwise(0)).alias(
            f"{name}_{label}"
        )
        for label, window in windows.items()
        for name in values
    ]
    longest_window = SlidingWindow(max(lengths.values()), slide)
    return _merge_panes(
        df, keys, time, longest_window, row_aggs, merge_aggs, "window_end"
    )


def sliding_quantile(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: SlidingWindow,
    value: Column,
    probability: float,
    delay: timedelta = NO_DELAY,
    *,
    reducer: Reducer | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``row_count`` and an approximate integer ``quantile`` per key and ``window_end``.

    Each window is summarized in a KLL sketch, so state does not grow with data volume. The quantile
    is an actual value from the window; it is exact up to 1,000 rows and has a rank error of about
    0.3% beyond that. See ``sliding_aggregate`` for late rows, ``reducer`` and ``tasks``.
    """
    sketch_size = _QUANTILE_SKETCH_SIZE
    sketch = Measure(
        kll_sketch_agg_bigint(value, sketch_size),
        partial(kll_merge_agg_bigint, k=sketch_size),
    )
    return sliding_aggregate(
        df,
        keys,
        time,
        window,
        {"sketch": sketch},
        delay=delay,
        reducer=reducer,
        tasks=tasks,
    ).select(
        *keys,
        "window_end",
        kll_sketch_get_n_bigint("sketch").alias("row_count"),
        kll_sketch_get_quantile_bigint("sketch", lit(probability)).alias("quantile"),
    )


def aggregate_spans(
    df: DataFrame,
    keys: Sequence[str],
    first: Column,
    last: Column,
    position_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and integer position, including each row from ``first`` through ``last``.

    Rows are shuffled to the position blocks they overlap and only then exploded. This keeps the
    shuffle close to the input size, and no task holds a key's whole history.
    """
    spans = df.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    blocks = sequence(
        floor_div("_first", _BLOCK_POSITIONS), floor_div("_last", _BLOCK_POSITIONS)
    )
    block_start = col("_block") * _BLOCK_POSITIONS
    positions = sequence(
        greatest("_first", block_start),
        least("_last", block_start + _BLOCK_POSITIONS - 1),
    )
    return (
        spans.withColumn("_block", explode(blocks))
        .repartition(*keys, "_block")
        .withColumn(position_col, explode(positions))
        .groupBy(*keys, "_block", position_col)
        .agg(*aggregates)
        .drop("_block")
    )


def explode_periods(
    df: DataFrame, periods: range, period: timedelta, time_col: str
) -> DataFrame:
    """Explode each row into one per period start, using many tasks even for a small input."""
    block_starts = sequence(
        lit(periods.start), lit(periods.stop), lit(_BLOCK_POSITIONS)
    )
    block_start = col("_block")
    return (
        df.withColumn("_block", explode(block_starts))
        .repartition(*df.columns, "_block")
        .withColumn(
            "_index", explode(sequence(block_start, block_start + _BLOCK_POSITIONS - 1))
        )
        .where(col("_index") < periods.stop)
        .select(*df.columns, period_start("_index", period).alias(time_col))
    )


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order_col: str
) -> DataFrame:
    """Return the ``values`` of each key's row with the max ``order_col``, which must have no ties."""
    return df.groupBy(*keys).agg(
        *(max_by(name, order_col).alias(name) for name in values)
    )


def _merge_panes(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: SlidingWindow,
    row_aggs: Sequence[Column],
    merge_aggs: Sequence[Column],
    end_col: str,
) -> DataFrame:
    panes = df.groupBy(*keys, period_index(time, window.slide).alias("_pane")).agg(
        *row_aggs
    )
    pane_index = col("_pane")
    windows = aggregate_spans(
        panes, keys, pane_index + 1, pane_index + window.panes, "_end", merge_aggs
    )
    return windows.withColumn(
        "_end", period_start("_end", window.slide)
    ).withColumnRenamed("_end", end_col)


def _shuffle_and_aggregate_panes(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: SlidingWindow,
    row_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate like ``pane_sums``, but shuffle first to create expensive buffers once per pane."""
    repartitioned = df.withColumn(
        "_pane", period_index(time, window.slide)
    ).repartition(*keys, "_pane")
    return (
        repartitioned.groupBy(*keys, "_pane")
        .agg(F.max(time).alias(time), *row_aggs)
        .drop("_pane")
    )


def _repartition_by_pane_block(
    panes: DataFrame, keys: Sequence[str], pane_index: Column, tasks: int | None
) -> DataFrame:
    """Repartition by blocks of consecutive panes, so most windows are aggregated within one task.

    This uses all cores, even if the query has few state partitions.
    """
    spark = panes.sparkSession
    tasks = tasks or min(
        shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return panes.repartition(tasks, *keys, floor_div(pane_index, _STREAM_BLOCK_SLIDES))


def _event_time_offset(window: SlidingWindow) -> timedelta:
    return _EVENT_TIME_OFFSET - _EVENT_TIME_OFFSET % window.slide


def _with_shifted_event_time(
    df: DataFrame, time: str, window: SlidingWindow, delay: timedelta
) -> DataFrame:
    shifted_df = df.withColumn("_clock", shifted(time, _event_time_offset(window)))
    return with_event_time(shifted_df, "_clock", delay)


def _sliding_window_column(event_time: Column, window: SlidingWindow) -> Column:
    return F.window(
        event_time, format_interval(window.length), format_interval(window.slide)
    )


def _unshifted_window_end(window: SlidingWindow) -> Column:
    return shifted("window.end", -_event_time_offset(window))
