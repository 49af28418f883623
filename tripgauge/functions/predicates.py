"""Predicates for building data quality rules."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column

from tripgauge.functions.columns import ColumnOrName, as_column


def all_present(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def is_strictly_ordered(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Check that ``later`` is strictly greater than ``earlier``."""
    return as_column(later) > as_column(earlier)


def positive(column: ColumnOrName) -> Column:
    return as_column(column) > 0


def is_between(column: ColumnOrName, low: float, high: float) -> Column:
    """Check that the value is between ``low`` and ``high``, inclusive."""
    return as_column(column).between(low, high)
