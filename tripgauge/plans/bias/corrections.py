"""Feature tables that are corrected with late-arriving rides, which the streaming table drops.

New events are streamed into an event log. Each run of the log has two *merge steps*: first the
events in the table's initial load, then those flagged ``later``. The last merged step is used as
the table version, so progress is committed with the rows and each ride is merged exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from tripgauge.functions.estimates import mean_error
from tripgauge.functions.times import utc_date
from tripgauge.operators.skew import (
    HotKeys,
    TwoSidedPlan,
    aggregate_for_skew_join,
    estimate_sort_partitions,
)
from tripgauge.operators.windows import pane_sums, sliding_sums
from tripgauge.plans.feeds.ingest import create_ingests, refresh_ingests
from tripgauge.plans.inputs import END_COLUMNS, START_COLUMNS, RideInputs
from tripgauge.plans.rides import (
    BIAS_DESCRIPTION,
    BIAS_WINDOW,
    RIDE_PAIRING,
    SILVER,
    WINDOW_KEY,
    labelled_events,
    ride_event_log,
)
from tripgauge.plans.totals import total_bias, compute_totals
from tripgauge.session import materialize
from tripgauge.sources.feeds import Feed
from tripgauge.streaming.event_log import EventLog
from tripgauge.tables.catalog import register_features
from tripgauge.tables.merge import upsert
from tripgauge.tables.table import VersionedTable

DEFAULT_FIRST_LOAD = datetime(2025, 3, 10, tzinfo=UTC)


def window_bias_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: datetime = DEFAULT_FIRST_LOAD,
) -> DataFrame:
    """Upsert new and late rides into a stored feature table, correcting the affected windows.

    The initial load contains the rides that landed before ``first_load``. ``change_kind`` shows how
    later rides changed each window. A rerun merges all unprocessed rows.
    """
    inputs = RideInputs(spark, data_dir)
    table = VersionedTable(
        inputs.warehouse(output_dir),
        "window_bias_merged",
        BIAS_DESCRIPTION,
        SILVER,
        "window_date",
    )
    log = ride_event_log(
        inputs.starts, inputs.ends, table, later=col("landed_ts") >= first_load
    )
    _merge_run(
        table, log, _labelled_totals, later_rides=col("start_later") | col("end_later")
    )

    change_kind = (
        when(col("later_rides") == col("rides"), "inserted")
        .when(col("later_rides") > 0, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *WINDOW_KEY, "rides", "bias", change_kind.alias("change_kind")
    )


def backfill_then_follow_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_feed: Feed | None = None,
    end_feed: Feed | None = None,
) -> DataFrame:
    """Backfill the feature table from history, then update it incrementally from the two feeds.

    The feeds overlap the history, so an event present in both is kept only from the source that
    delivered it first. ``bridged_rides`` counts the rides with one event from each source.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    table = VersionedTable(
        warehouse, "window_bias_live", BIAS_DESCRIPTION, SILVER, "window_date"
    )
    ingests = create_ingests(
        inputs, warehouse, start_feed=start_feed, end_feed=end_feed
    )
    refresh_ingests(*ingests)

    history_sources = (inputs.starts, inputs.ends)
    feed_tables = [ingest.raw for ingest in ingests]
    table.bind_to(*history_sources, *feed_tables)
    history_events = labelled_events(
        *(src.stream() for src in history_sources), later=lit(False)
    )
    feed_events = labelled_events(
        *(src.stream() for src in feed_tables), later=lit(True)
    )
    log = EventLog(
        *map(DataFrame.union, history_events, feed_events), RIDE_PAIRING, table
    )
    is_cross_source = col("start_later") != col("end_later")
    _merge_run(table, log, _deduplicated_totals, bridged_rides=is_cross_source)
    return table.read().select(*WINDOW_KEY, "rides", "bridged_rides", "bias")


def _merge_run(
    table: VersionedTable, log: EventLog, totals_fn: TwoSidedPlan, **conditions: Column
) -> None:
    """Append new events to the log and merge all pending steps.

    Each entry in ``conditions`` adds a column that counts the matching rides. The events are
    joined only once: the initial load and the following step reuse the same per-minute totals.
    """
    run = log.append()
    base_step = 2 * run if table.version is None else table.version
    starts, ends = log.events_near(_last_merged_run(table))
    totals = totals_fn(
        starts.withColumn("start_new", _merge_step_number("start") > base_step),
        ends.withColumn("end_new", _merge_step_number("end") > base_step),
    ).withColumn("is_new", col("start_new") | col("end_new"))
    counts = {
        name: when(cond, col("rides")).otherwise(0) for name, cond in conditions.items()
    }
    totals = totals.withColumns(counts)
    sum_cols = ["rides", "error_sum", *conditions]
    if table.version is None:
        totals = materialize(
            pane_sums(totals, ["city", "is_new"], "end_ts", BIAS_WINDOW, sum_cols)
        )
        _merge_totals(table, totals.where("not is_new"), sum_cols, base_step)
    _merge_totals(table, totals.where("is_new"), sum_cols, 2 * run + 1)
    register_features(table.spark, table.name, WINDOW_KEY, BIAS_DESCRIPTION)


def _merge_totals(
    table: VersionedTable, totals: DataFrame, sum_cols: Sequence[str], step: int
) -> None:
    """Upsert the rides completed up to ``step``, rewriting only the affected date partitions."""
    changes = sliding_sums(
        totals, ["city"], "end_ts", BIAS_WINDOW, sum_cols
    ).withColumns(
        {
            "bias": mean_error("error_sum", "rides"),
            "window_date": utc_date("window_end"),
        }
    )
    merge_aggs = [
        *(F.sum(name).alias(name) for name in sum_cols),
        total_bias().alias("bias"),
    ]
    upsert(table, changes, WINDOW_KEY, merge_aggs, step)


def _labelled_totals(
    starts: DataFrame, ends: DataFrame, hot_ids: HotKeys | None = None
) -> DataFrame:
    by_start = ["start_new", "start_later"]
    by_end = ["end_new", "end_later"]
    return compute_totals(starts, ends, hot_ids, by_start=by_start, by_end=by_end)


def _deduplicated_totals(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Compute ``_labelled_totals`` after dropping events that the other source delivered earlier.

    For non-skewed ids, deduplication reuses the shuffle and sort that the join already requires.
    """
    join_key = RIDE_PAIRING.key
    hot_ids = HotKeys.find(starts, ends, join_key)
    num_partitions = estimate_sort_partitions(starts, ends)

    def aggregate_ordinary_keys(starts: DataFrame, ends: DataFrame) -> DataFrame:
        return _labelled_totals(
            _deduplicate_across_sources(
                starts.repartition(num_partitions, join_key), "start", START_COLUMNS
            ),
            _deduplicate_across_sources(
                ends.repartition(num_partitions, join_key), "end", END_COLUMNS
            ),
            HotKeys(join_key),
        )

    def aggregate_hot_keys(starts: DataFrame, ends: DataFrame) -> DataFrame:
        return _labelled_totals(
            materialize(
                _deduplicate_hot_across_sources(starts, "start", START_COLUMNS)
            ),
            materialize(_deduplicate_hot_across_sources(ends, "end", END_COLUMNS)),
            hot_ids,
        )

    return hot_ids.route(
        starts, ends, ordinary=aggregate_ordinary_keys, hot=aggregate_hot_keys
    )


def _deduplicate_across_sources(
    events: DataFrame, side: str, keys: Sequence[str]
) -> DataFrame:
    source_flag = col(f"{side}_later")
    first_source = min_by(source_flag, _merge_step_number(side)).over(
        Window.partitionBy(*keys)
    )
    return (
        events.withColumn("_is_first", source_flag == first_source)
        .where("_is_first")
        .drop("_is_first")
    )


def _deduplicate_hot_across_sources(
    events: DataFrame, side: str, keys: Sequence[str]
) -> DataFrame:
    """Skew-safe ``_deduplicate_across_sources``, for duplicates that may not fit in one task."""
    flag_col = f"{side}_later"
    first_sources = aggregate_for_skew_join(
        events, keys, min_by(flag_col, _merge_step_number(side)).alias(flag_col)
    )
    return events.join(first_sources, [*keys, flag_col], "left_semi")


def _merge_step_number(side: str) -> Column:
    return 2 * col(f"{side}_run") + col(f"{side}_later").cast("int")


def _last_merged_run(table: VersionedTable) -> int:
    return 0 if table.version is None else (table.version - 1) // 2
