"""Sums over range joins that avoid materializing the matches when the fan-out is high."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tripgauge.functions.columns import floor_div
from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import HOUR, to_micros

_BLOCK_MICROS = to_micros(HOUR)
_MAX_TIMESTAMP_MICROS = 2**63 - 1
_UNIT_WEIGHT_COL = "_one"


@dataclass(frozen=True)
class RangeSum:
    """The sum of ``row_weight * event_weight`` over each row and the events in its time range.

    All four fields name integer columns. ``first`` and ``last`` are the row's inclusive bounds in
    epoch microseconds, and ``None`` leaves that side unbounded. Without weights, the sum counts
    the matches. A row with a null bound or weight matches nothing.
    """

    first: str | None = None
    last: str | None = None
    row_weight: str = _UNIT_WEIGHT_COL
    event_weight: str = _UNIT_WEIGHT_COL


def sum_by_joining(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    sums: Mapping[str, RangeSum],
    by: Sequence[str] = (),
    event_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``sum_in_ranges`` with a plain join, which is fastest when each key has few rows."""
    event_micros = unix_micros(event_time)

    def sum_matches(spec: RangeSum) -> Column:
        lower, upper = (
            col(bound) if bound else event_micros for bound in (spec.first, spec.last)
        )
        weight = col(spec.row_weight) * col(spec.event_weight)
        return zeroifnull(F.sum(when(event_micros.between(lower, upper), weight)))

    joined = rows.join(events.hint("merge"), list(keys)).withColumn(
        _UNIT_WEIGHT_COL, lit(1)
    )
    aggregates = [sum_matches(spec).alias(name) for name, spec in sums.items()]
    return joined.groupBy(*keys, *event_by, *by).agg(*aggregates)


def sum_in_ranges(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    sums: Mapping[str, RangeSum],
    by: Sequence[str] = (),
    event_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named sums grouped by ``keys``, row columns ``by`` and event columns ``event_by``.

    Rows match events by key and are replicated per ``event_by`` group, so keep its cardinality low.

    A group without matches may be missing or have zeros. The cost is linear even if all rows share
    one key: a range sum is the running total at the range's end minus the running total before its
    start. Running totals are computed in hourly blocks and carried forward.
    """
    if event_by:
        rows = rows.join(events.select(*keys, *event_by).distinct(), list(keys))
        keys = [*keys, *event_by]
    weight_cols = sorted({spec.event_weight for spec in sums.values()})
    event_points = events.withColumns(
        {_UNIT_WEIGHT_COL: lit(1), "_at": unix_micros(event_time)}
    )
    timeline = (
        _build_range_boundaries(rows, [*keys, *by], sums)
        .unionByName(
            event_points.select(*keys, "_at", *weight_cols), allowMissingColumns=True
        )
        .where(all_present(*keys, "_at"))
        .groupBy(*keys, *by, "_at")
        .agg(*(F.sum(name).alias(name) for name in (*weight_cols, *sums)))
        .withColumn("_block", floor_div("_at", _BLOCK_MICROS))
    )

    def build_running_totals(window: Window) -> dict[str, Column]:
        return {
            f"{name}_so_far": zeroifnull(F.sum(name).over(window))
            for name in weight_cols
        }

    def multiply_by_running_total(name: str) -> Column:
        return col(name) * col(f"{sums[name].event_weight}_so_far")

    block_totals = (
        timeline.withColumns(
            build_running_totals(Window.partitionBy(*keys, "_block").orderBy("_at"))
        )
        .groupBy(*keys, "_block", *by)
        .agg(
            *(F.sum(name).alias(name) for name in (*weight_cols, *sums)),
            *(
                F.sum(multiply_by_running_total(name)).alias(f"{name}_inside")
                for name in sums
            ),
        )
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    return (
        block_totals.withColumns(
            build_running_totals(
                block_window.rangeBetween(Window.unboundedPreceding, -1)
            )
        )
        .where(all_present(*sums))
        .groupBy(*keys, *by)
        .agg(
            *(
                F.sum(col(f"{name}_inside") + multiply_by_running_total(name)).alias(
                    name
                )
                for name in sums
            )
        )
    )


def _build_range_boundaries(
    rows: DataFrame, group_cols: Sequence[str], sums: Mapping[str, RangeSum]
) -> DataFrame:
    """Return one row per range boundary, with the signed weight each sum gives the running total."""
    weights, sums_by_boundary = {}, defaultdict(list)
    for name, spec in sums.items():
        upper_col = spec.last or "_end_of_time"
        is_valid_range = col(spec.first or upper_col) <= col(upper_col)
        weights[name] = zeroifnull(when(is_valid_range, col(spec.row_weight)))
        sums_by_boundary[upper_col, +1].append(name)
        if spec.first:
            sums_by_boundary[spec.first, -1].append(name)

    def build_boundary(bound: str, sign: int) -> Column:
        boundary_micros = col(bound) if sign > 0 else col(bound) - 1
        signs = {
            name: sign if name in sums_by_boundary[bound, sign] else 0 for name in sums
        }
        signed_weights = [(col(name) * signs[name]).alias(name) for name in sums]
        return struct(boundary_micros.alias("_at"), *signed_weights)

    return (
        rows.withColumns(
            {_UNIT_WEIGHT_COL: lit(1), "_end_of_time": lit(_MAX_TIMESTAMP_MICROS)}
        )
        .withColumns(weights)
        .select(
            *group_cols,
            inline(
                array(
                    *(build_boundary(bound, sign) for bound, sign in sums_by_boundary)
                )
            ),
        )
    )
