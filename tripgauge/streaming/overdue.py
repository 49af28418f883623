"""Detect start events that have no match in the end stream by their deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, unix_micros

from tripgauge.functions.predicates import all_present
from tripgauge.functions.times import to_micros
from tripgauge.operators.pairing import IntervalJoinSpec, find_unmatched_starts
from tripgauge.streaming.queries import await_all
from tripgauge.streaming.sinks import for_each_new_batch
from tripgauge.tables.merge import append_partition, create_partitioned
from tripgauge.tables.table import VersionedTable

TOO_LATE = "too_late"


def refresh_overdue_starts(
    starts: DataFrame,
    ends: DataFrame,
    pairing: IntervalJoinSpec,
    delay: timedelta,
    overdue_table: VersionedTable,
    pending_table: VersionedTable,
) -> None:
    """Append newly overdue start events to the partitioned ``overdue_table``.

    An unmatched start is overdue once both streams are more than ``delay`` past its deadline.
    Unexpired events, roughly one ``max_gap`` of data, are retained in ``pending_table``. A start
    that is already overdue on arrival is flagged ``too_late``, as its end may have been evicted.
    """
    start_time = pairing.start_time
    end_time = pairing.end_time
    events = starts.where(all_present(pairing.key, start_time)).unionByName(
        ends.select(pairing.key, end_time).dropna(), allowMissingColumns=True
    )

    def is_expired(event_time: Column, df: DataFrame) -> Column:
        max_ts = df.agg(
            *(unix_micros(F.max(col)) for col in (start_time, end_time))
        ).first()
        if None in tuple(max_ts):
            return lit(False)
        return unix_micros(event_time) < min(max_ts) - to_micros(
            delay + pairing.max_gap
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = pending_table.read()
        df = pending_df.unionByName(batch_df)
        expired = is_expired(coalesce(start_time, end_time), df)
        unmatched_df = find_unmatched_starts(
            df.where(expired).select(*starts.columns),
            df.select(pairing.key, end_time),
            pairing,
        )
        too_late = is_expired(F.col(start_time), pending_df)
        append_partition(
            overdue_table, unmatched_df.withColumn(TOO_LATE, too_late), batch_id
        )
        pending_table.publish(df.where(~expired), batch_id)

    pending_table.create(events.schema)
    create_partitioned(overdue_table, starts.withColumn(TOO_LATE, lit(False)).schema)
    await_all([for_each_new_batch(events, pending_table, process_batch)])
