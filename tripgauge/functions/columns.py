"""Small helpers shared by the other column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, lit, pmod, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluated once even if several branches use it."""
    return transform(array(value), lambda x: func(x))[0]


def truncated_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward zero, without casting to double."""
    return call_function("div", as_column(value), lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    value = as_column(value)
    return truncated_div(value - pmod(value, lit(divisor)), divisor)
