"""Running aggregates and as-of joins that avoid processing a whole key in one task.

Each key's rows are split into blocks by the ordering column. Blocks are scanned independently,
and one summary row per block carries the result forward to later blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tripgauge.functions.columns import floor_div
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import period_index
from tripgauge.session import materialize

_TICKS_PER_BLOCK = 10_000

# ``monotonically_increasing_id`` stores the partition ID above a 33-bit row number.
_IDS_PER_PARTITION = 2**33


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over the key's preceding rows, or 0 if none.

    Keys must not be null, and ``order_col`` must be an integer that is unique within a key. ``df``
    is read twice, so materialize it first if it is expensive to compute.
    """

    def null_safe_add(left: str, right: str) -> Column:
        return zeroifnull(left) + zeroifnull(right)

    return _with_running_aggregate(
        df, keys, order_col, value_col, output_col, block_size, F.sum, null_safe_add
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Add ``output_col``: the max ``value_col`` of the key's preceding rows. See ``sum_before``."""
    return _with_running_aggregate(
        df, keys, order_col, value_col, output_col, block_size, F.max, greatest
    )


def number_rows(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: a zero-based global row number, ordered by ``order_col``."""
    sorted_df = materialize(
        df.orderBy(order_col).withColumn("_id", monotonically_increasing_id())
    )
    with_ones = sorted_df.withColumn("_one", lit(1))
    return sum_before(
        with_ones, [], "_id", "_one", output_col, _IDS_PER_PARTITION
    ).drop("_id", "_one")


def asof_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    series_time_col: str,
    tick: timedelta,
) -> DataFrame:
    """Join each row to the latest ``series`` row with the same key at or before ``time_col``.

    ``series`` must have at most one row per key and multiple of ``tick``. Unmatched rows and rows
    with a null key or timestamp get nulls. Lookups are deduplicated, so each key and tick is
    resolved only once.
    """
    value_cols = [
        name for name in series.columns if name not in (*keys, series_time_col)
    ]
    df = df.withColumn("_tick", period_index(time_col, tick))
    has_join_keys = all_present(*keys, "_tick")
    lookup_keys = df.where(has_join_keys).select(
        *keys, "_tick", lit(True).alias("_asked")
    )
    series_ticks = series.withColumn("_tick", period_index(series_time_col, tick))
    timeline = materialize(
        lookup_keys.unionByName(series_ticks, allowMissingColumns=True)
        .groupBy(*keys, "_tick")
        .agg(
            *(
                any_value(name, True).alias(name)
                for name in ("_asked", series_time_col, *value_cols)
            )
        )
    )
    series_record = when(
        col(series_time_col).isNotNull(), struct(series_time_col, *value_cols)
    )
    with_previous = max_before(
        timeline.withColumn("_fact", series_record),
        keys,
        "_tick",
        "_fact",
        "_earlier",
        _TICKS_PER_BLOCK,
    )
    lookup_results = with_previous.where("_asked").select(
        *keys, "_tick", coalesce("_fact", "_earlier").alias("_answer")
    )
    input_cols = [name for name in df.columns if name != "_tick"]
    return (
        df.where(has_join_keys)
        .join(lookup_results, [*keys, "_tick"], "left")
        .unionByName(df.where(~has_join_keys), allowMissingColumns=True)
        .select(*input_cols, "_answer.*")
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int,
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    def preceding_window(partition_cols: Sequence[str], sort_col: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", floor_div(order_col, block_size))
    prior_block_aggs = (
        with_block.groupBy(*block_keys)
        .agg(aggregate(value_col).alias("_total"))
        .select(
            *block_keys,
            aggregate("_total")
            .over(preceding_window(keys, "_block"))
            .alias("_carried"),
        )
    )
    return (
        with_block.withColumn(
            "_local", aggregate(value_col).over(preceding_window(block_keys, order_col))
        )
        .join(prior_block_aggs, block_keys)
        .select(*df.columns, combine("_carried", "_local").alias(output_col))
    )
