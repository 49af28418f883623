"""Bootstrap a watermarked stream-stream join over a large backlog.

A streaming join writes every event in its first micro-batch to the state store individually, then
evicts all but the most recent. To avoid this, pairs that end before the initial watermark use a
stateless batch join, since any further matching event would be dropped as late. The watermarked
join receives the events for all remaining pairs, so each pair comes from exactly one of the joins.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tripgauge.functions.times import SECOND, to_micros
from tripgauge.operators.pairing import IntervalJoinSpec, pair_events
from tripgauge.operators.skew import HotKeys, estimate_sort_partitions
from tripgauge.streaming.queries import await_all, start_query
from tripgauge.tables.table import Table

# Watermarks are rounded to milliseconds, and the join must see the event that sets its first one.
_MARGIN = SECOND


def pair_streams(
    starts: DataFrame,
    ends: DataFrame,
    pairing: IntervalJoinSpec,
    delay: timedelta,
    hot_keys: HotKeys,
    target: Table,
) -> DataFrame:
    """Return the ``pair_events`` stream with watermark ``delay``, for writing to ``target``."""

    def backfill_on_first_run() -> dict | None:
        if target.checkpoint.exists():
            return None
        return _pair_backlog(starts, ends, pairing, delay, hot_keys, target)

    if (backlog := target.setting("backlog", backfill_on_first_run)) is None:
        return pair_events(starts, ends, pairing, delay=delay, hot_keys=hot_keys)
    recent_pairs = pair_events(
        starts.where(
            _is_after(pairing.start_time, backlog["until"] - to_micros(pairing.max_gap))
        ),
        ends.where(_is_after(pairing.end_time, backlog["until"])),
        pairing,
        delay=delay,
        hot_keys=hot_keys,
    )
    backlog_pairs = target.spark.readStream.schema(recent_pairs.schema).parquet(
        backlog["path"]
    )
    return recent_pairs.unionByName(backlog_pairs)


def _pair_backlog(
    starts: DataFrame,
    ends: DataFrame,
    pairing: IntervalJoinSpec,
    delay: timedelta,
    hot_keys: HotKeys,
    target: Table,
) -> dict | None:
    """Write the first micro-batch's pairs that end at or before the cutoff to Parquet.

    Returns the cutoff in epoch microseconds (``until``) and the output ``path``, or ``None`` if
    either side has no events and therefore no watermark.
    """
    backlog_dir = target.folder / f"backlog_{uuid.uuid4().hex}"
    backlog = {}
    start_col = pairing.start_time
    end_col = pairing.end_time

    def write_backlog(events: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            return
        max_ts = events.agg(
            F.max(unix_micros(start_col)), F.max(unix_micros(end_col))
        ).first()
        if any(ts is None for ts in max_ts):
            return
        cutoff = min(max_ts) - to_micros(delay + _MARGIN)
        path = (backlog_dir / "pairs").path
        # The watermark starts at the Unix epoch, so events at or before it are always late.
        pair_events(
            events.where(_is_after(start_col, 0)).select(*starts.columns),
            events.where(~_is_after(end_col, cutoff)).select(*ends.columns),
            pairing,
            ordered=True,
            hot_keys=hot_keys,
            tasks=estimate_sort_partitions(events),
        ).write.parquet(path)
        backlog.update(until=cutoff, path=path)

    events = starts.unionByName(ends, allowMissingColumns=True)
    writer = events.where(col(pairing.key).isNotNull()).writeStream.foreachBatch(
        write_backlog
    )
    await_all(
        [start_query(writer, backlog_dir / "checkpoint", state=target.warehouse.state)]
    )
    return backlog or None


def _is_after(time_col: str, epoch_micros: int) -> Column:
    return col(time_col) > timestamp_micros(lit(epoch_micros))
