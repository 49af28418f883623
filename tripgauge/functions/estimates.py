"""Column expressions for durations and estimate errors.

Errors are summed as integer seconds and divided once, so the mean is independent of summation
order and offsetting errors sum to exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from tripgauge.functions.columns import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60


def duration_seconds(start_epoch: ColumnOrName, end_epoch: ColumnOrName) -> Column:
    """Return the elapsed seconds between two timestamps given as integer epoch seconds."""
    return as_column(end_epoch) - as_column(start_epoch)


def error_seconds(
    estimate: ColumnOrName,
    duration_s: ColumnOrName,
    unit_seconds: int = SECONDS_PER_MINUTE,
) -> Column:
    """Return estimate minus actual in seconds, with ``estimate`` in units of ``unit_seconds``."""
    return as_column(estimate).cast("bigint") * unit_seconds - as_column(duration_s)


def estimate_error(
    estimate: ColumnOrName,
    duration_s: ColumnOrName,
    unit_seconds: int = SECONDS_PER_MINUTE,
) -> Column:
    """Return estimate minus actual in the estimate's unit. Positive values are overestimates.

    The result is an integer when the unit is one second, and a double otherwise.
    """
    seconds = error_seconds(estimate, duration_s, unit_seconds)
    return seconds if unit_seconds == 1 else seconds / unit_seconds


def mean_error(
    total_seconds: ColumnOrName,
    count: ColumnOrName,
    unit_seconds: int = SECONDS_PER_MINUTE,
) -> Column:
    """Return the mean error in the estimate's unit, or null if ``count`` is zero."""
    return try_divide(as_column(total_seconds), as_column(count) * unit_seconds)
