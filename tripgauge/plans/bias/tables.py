"""The pipeline of derived tables from raw ride events to each city's latest bias."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from tripgauge.functions.estimates import SECONDS_PER_MINUTE
from tripgauge.operators.quality import Rule
from tripgauge.operators.windows import NO_DELAY, get_latest_by_key
from tripgauge.plans.rides import (
    BIAS_DESCRIPTION,
    GOLD,
    SILVER,
    WINDOW_KEY,
    apply_steps,
    compute_steps,
    ride_event_log,
    scoring_steps,
    window_rule,
)
from tripgauge.plans.totals import as_totals, bias_windows, per_minute
from tripgauge.sources.files import Source
from tripgauge.streaming.sinks import reduce_new_rows, refresh_snapshot, refresh_table
from tripgauge.tables.table import StreamTable, Table, VersionedTable
from tripgauge.tables.warehouse import Warehouse

ALL_TABLES = ("paired", "epochs", "durations", "errors", "window_bias", "latest_bias")
UP_TO_WINDOWS = ("errors", "window_bias")
UP_TO_LATEST = ("errors", "window_bias", "latest_bias")

# Only these tables store or count pairs whose end precedes their start. A shared ride id
# produces a very large number of such pairs.
_TABLES_WITH_UNORDERED_PAIRS = ("paired", "epochs")


class BiasTables:
    """The derived bias tables, each maintained by a query that streams from its upstream table.

    The first table joins events from its own event log, so they are paired regardless of lateness.

    Args:
        stored: The tables to materialize, each with its quality rule counts. An omitted scoring
            step runs in the next stored table's query, which avoids writing a copy of every ride.
        unit_seconds: The number of seconds per estimate unit.
        delay: The watermark delay, i.e. how long a window stays open for late rides.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        starts: Source,
        ends: Source,
        *,
        stored: Sequence[str] = ALL_TABLES,
        unit_seconds: int = SECONDS_PER_MINUTE,
        delay: timedelta = NO_DELAY,
    ) -> None:
        _validate_stored_tables(stored)
        self._starts, self._ends = starts, ends
        self._unit_seconds = unit_seconds
        self._delay = delay
        self._steps = scoring_steps(unit_seconds)
        self.tables: dict[str, Table] = {
            step.table: StreamTable(
                warehouse, step.table, step.comment, step.tier, step.partition_by
            )
            for step in self._steps
            if step.table in stored
        }
        summary_warehouse = warehouse.for_summaries()
        if "window_bias" in stored:
            self.tables["window_bias"] = StreamTable(
                summary_warehouse, "window_bias", BIAS_DESCRIPTION, SILVER
            )
        if "latest_bias" in stored:
            self.tables["latest_bias"] = VersionedTable(
                summary_warehouse,
                "latest_bias",
                "Each city's bias in its newest closed window",
                GOLD,
            )

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    def rules(self) -> dict[str, Rule]:
        """Return the quality rule for each stored table that has one."""
        rules = {step.table: step.rule for step in self._steps} | {
            "window_bias": window_rule()
        }
        return {name: rule for name, rule in rules.items() if name in self.tables}

    def refresh(self) -> None:
        """Process the input added since the last refresh through all tables, then return."""
        first_table = next(iter(self.tables))
        ordered_only = first_table not in _TABLES_WITH_UNORDERED_PAIRS
        log = ride_event_log(self._starts, self._ends, self[first_table])
        with log.new_pairs(ordered_only) as pairs:
            self._score(
                pairs, lambda: log.pairs_after(0, ordered_only), None, first_table
            )
        for source, name in pairwise(self.tables):
            self._refresh_from(source, name)

    def reset(self, from_table: str | None = None) -> None:
        """Delete the rows and checkpoints of all tables, or only from ``from_table`` onward.

        Downstream tables are reset first, so an interrupted reset never leaves stale rows in them.
        """
        names = list(self.tables)
        for name in reversed(names[names.index(from_table) :] if from_table else names):
            self[name].reset()

    def _refresh_from(self, source: str, name: str) -> None:
        table = self[name]
        source_df = table.follow(self[source])
        if name == "latest_bias":
            refresh_snapshot(
                get_latest_by_key(source_df, ["city"], ["bias"], "window_end"), table
            )
        elif name == "window_bias":
            totals = as_totals(source_df, self._unit_seconds)
            minute_totals = reduce_new_rows(
                totals, per_minute, table.folder / "minutes"
            )
            windows = bias_windows(minute_totals, self._unit_seconds, self._delay)
            refresh_table(
                windows.select(*WINDOW_KEY, "rides", "bias"), table, [window_rule()]
            )
        else:
            self._score(source_df, self[source].read, source, name)

    def _score(
        self,
        rides: DataFrame,
        read_all_rides: Callable[[], DataFrame],
        source: str | None,
        name: str,
    ) -> None:
        """Apply the scoring steps after table ``source`` (or from the start) through ``name``."""
        start_index = ALL_TABLES.index(source) + 1 if source else 0
        *prior_steps, final_step = self._steps[start_index : ALL_TABLES.index(name) + 1]

        def transform_rides(df: DataFrame) -> DataFrame:
            return compute_steps(apply_steps(df, prior_steps), [final_step]).select(
                *final_step.columns
            )

        refresh_table(
            transform_rides(rides),
            self[name],
            [final_step.rule],
            writers=self[name].plan_writers(self._starts.read),
            all_rows=lambda: transform_rides(read_all_rides()),
        )


def _validate_stored_tables(stored: Sequence[str]) -> None:
    if unknown := sorted(set(stored) - set(ALL_TABLES)):
        raise ValueError(f"unknown tables {unknown}; choose from {ALL_TABLES}")
    for source, table in pairwise(UP_TO_LATEST):
        if table in stored and source not in stored:
            raise ValueError(f"{table} streams from {source}, which must be stored too")
