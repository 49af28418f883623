"""Named data quality rules that either drop or only report the rows that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

DROP = "drop"
WARN = "warn"

METRIC_PREFIX = "rule:"


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that every row should meet. A null result counts as a violation."""

    name: str
    condition: Column
    action: str = DROP

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ValueError(
                f"action must be {DROP!r} or {WARN!r}, not {self.action!r}"
            )

    @property
    def violated(self) -> Column:
        return ~coalesce(self.condition, lit(False))


def expect(
    df: DataFrame, rule: Rule, observation: Observation | None = None
) -> DataFrame:
    """Apply one rule: ``drop`` removes the violating rows and ``warn`` keeps them.

    A stream reports ``checked`` and ``failed`` counts per micro-batch in its query progress. A
    batch reports them only if given an ``observation``, since counting blocks predicate pushdown.
    """
    metrics = count("*").alias("checked"), count_if(rule.violated).alias("failed")
    if df.isStreaming:
        df = df.observe(METRIC_PREFIX + rule.name, *metrics)
    elif observation is not None:
        df = df.observe(observation, *metrics)
    return df.where(rule.condition) if rule.action == DROP else df


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that a row violates, or null if there is none."""
    return coalesce(*(when(rule.violated, rule.name) for rule in rules))


def all_violations(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of all rules that a row violates, or an empty string."""
    return concat_ws(",", *(when(rule.violated, rule.name) for rule in rules))


def count_rules(
    df: DataFrame, rules: Sequence[Rule], weight_col: str | None = None
) -> DataFrame:
    """Compute the ``checked``, ``failed`` and ``kept`` row counts per rule in a single pass.

    Rules are applied in order, each to the rows that no earlier rule dropped. If ``weight_col`` is
    given, each row is counted with that weight.
    """
    weight = col(weight_col) if weight_col else lit(1)

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    is_checked = lit(True)
    rule_metrics = []
    for rule in rules:
        is_kept = is_checked & ~rule.violated if rule.action == DROP else is_checked
        rule_metrics.append(
            struct(
                lit(rule.name).alias("rule_name"),
                lit(rule.action).alias("action"),
                count_where(is_checked).alias("checked"),
                count_where(is_checked & rule.violated).alias("failed"),
                count_where(is_kept).alias("kept"),
            )
        )
        is_checked = is_kept
    return df.agg(array(*rule_metrics).alias("lines")).select(inline("lines"))
