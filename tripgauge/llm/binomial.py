"""Exact binomial test implemented as a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)


def lower_tail_p_value(successes: Column, trials: Column, rate: float) -> Column:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, rate)``, or 1 at or above the mean.

    The p-value is at most ``delta`` if and only if the Clopper-Pearson upper bound at confidence
    ``1 - delta`` is at most ``rate``. Terms are summed in descending order until Hoeffding's
    inequality bounds the remainder far below double precision.
    """
    failures = trials - successes
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(failures)
        + successes * math.log(rate)
        + failures * math.log1p(-rate)
    )

    def add_term(acc: Column, step: Column) -> Column:
        next_term = (
            acc["term"]
            * (successes - step)
            / (failures + step + 1)
            * ((1 - rate) / rate)
        )
        return struct(
            next_term.alias("term"), (acc["total"] + acc["term"]).alias("total")
        )

    steps = sequence(lit(0).cast("bigint"), least(successes, ceil(6 * sqrt(trials))))
    initial = struct(lit(1.0).alias("term"), lit(0.0).alias("total"))
    p_value = exp(log_max_term) * aggregate(steps, initial, add_term)["total"]
    return when(successes < trials * rate, p_value).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2
    correction = F.pow(n, -1) / 12 - F.pow(n, -3) / 360 + F.pow(n, -5) / 1260
    return when(n <= 20, log(factorial(n))).otherwise(stirling + correction)
