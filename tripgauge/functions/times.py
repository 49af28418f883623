"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from tripgauge.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    truncated_div,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = DAY // HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(span: timedelta) -> int:
    return span // MICROSECOND


def format_interval(span: timedelta) -> str:
    """Format ``span`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(span)} microseconds"


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, truncated toward zero."""
    return truncated_div(unix_micros(time), to_micros(SECOND))


def epoch_second_start_micros(epoch_second: Column) -> Column:
    """Return the earliest epoch microsecond that ``epoch_seconds`` maps to ``epoch_second``."""
    micros_per_sec = to_micros(SECOND)
    return epoch_second * micros_per_sec - when(epoch_second > 0, 0).otherwise(
        micros_per_sec - 1
    )


def period_index(time: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing ``time``, counted from the Unix epoch."""
    return floor_div(unix_micros(time), to_micros(period))


def period_start(index: ColumnOrName, period: timedelta) -> Column:
    """Return the start timestamp of the period at ``index``."""
    return timestamp_micros(as_column(index).cast("bigint") * to_micros(period))


def floor_time(time: ColumnOrName, period: timedelta) -> Column:
    """Round ``time`` down to the start of its UTC minute, hour or other period."""
    return period_start(period_index(time, period), period)


def utc_date(time: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def shifted(time: ColumnOrName, span: timedelta) -> Column:
    """Shift ``time`` by exactly ``span``, even across a DST transition."""
    return timestamp_micros(unix_micros(time) + to_micros(span))


def plus_intervals(time: ColumnOrName, span: timedelta) -> Column:
    """Shift ``time`` forward like ``shifted``, using interval literals streaming joins can analyse.

    Each literal is shorter than a day, because whole-day intervals would follow DST transitions
    in the session time zone.
    """
    half_days, remainder = divmod(span, DAY / 2)
    steps = [DAY / 2] * half_days + [remainder]
    return sum(
        (expr(f"INTERVAL {format_interval(step)}") for step in steps), as_column(time)
    )


def local_hour(time: ColumnOrName, utc_offset_mins: ColumnOrName) -> Column:
    """Return the local hour of day (0-23) at ``utc_offset_mins`` minutes ahead of UTC."""
    local_minute = period_index(time, MINUTE) + as_column(utc_offset_mins)
    return pmod(floor_div(local_minute, HOUR // MINUTE), lit(HOURS_PER_DAY)).cast("int")


def format_utc_timestamp(time: ColumnOrName) -> Column:
    """Format ``time`` in UTC with microsecond precision, e.g. ``2025-03-07 08:15:02.250000``.

    Avoids ``date_format``, which uses the session time zone and cannot render times in a DST gap.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    whole_second = timestamp_add("SECOND", period_index(time, SECOND), epoch)
    fraction = pmod(unix_micros(time), lit(to_micros(SECOND))).cast("string")
    return concat(whole_second.cast("string"), lit("."), lpad(fraction, 6, "0"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for other input."""
    text = as_column(text)
    with_zone = when(text.rlike(_ISO_DATE_TIME + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(_ISO_DATE_TIME + _ISO_OFFSET + r"\z"), text
    )
    return with_zone.try_cast("timestamp")
