"""Jobs that stream the raw tables into the derived tables.

When rerun with the same ``output_dir``, a job processes only the newly landed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tripgauge.functions.estimates import SECONDS_PER_MINUTE
from tripgauge.operators.quality import Rule
from tripgauge.operators.windows import NO_DELAY
from tripgauge.plans.bias.tables import UP_TO_LATEST, UP_TO_WINDOWS, BiasTables
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import (
    BRONZE,
    EVENT_DELAY,
    UNCONVERTED_UNIT_SECONDS,
    join_stream_pairs,
)
from tripgauge.streaming.rule_counts import rule_counts
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.catalog import (
    TIER_PROPERTY,
    describe_table,
    list_tables,
    read_table,
)
from tripgauge.tables.table import StreamTable, Table
from tripgauge.tables.warehouse import Warehouse


def refresh_bias_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unit_seconds: int = SECONDS_PER_MINUTE,
    delay: timedelta = NO_DELAY,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh all six derived tables and return each city's bias in its latest closed window.

    A positive bias means that durations were overestimated. An idle city keeps its last value.
    ``full_refresh`` rebuilds the tables from all raw rows.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    tables = BiasTables(
        warehouse, inputs.starts, inputs.ends, unit_seconds=unit_seconds, delay=delay
    )
    if full_refresh:
        tables.reset()
    tables.refresh()
    return tables["latest_bias"].read()


def refresh_bias_tables_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all six tables with the unconverted formula, which subtracts seconds from minutes.

    Only rides of about a minute pass the quality rules. The formula is kept to reproduce
    legacy outputs.
    """
    return refresh_bias_tables(spark, data_dir, output_dir, UNCONVERTED_UNIT_SECONDS)


def stream_paired_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the start and end streams into a bronze table of complete pairs, partitioned by city."""
    return _refresh_and_read(spark, data_dir, output_dir, ["paired"])


def stream_ride_epochs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of ride times in epoch seconds, dropping non-positive durations."""
    return _refresh_and_read(spark, data_dir, output_dir, ["epochs"])


def stream_ride_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of actual ride durations, keeping those from 1 to 3,600 seconds."""
    return _refresh_and_read(spark, data_dir, output_dir, ["durations"])


def stream_ride_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of each ride's estimate error in minutes, dropping errors over an hour."""
    return _refresh_and_read(spark, data_dir, output_dir, ["errors"])


def stream_window_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each city's bias to the feature table, using 30-minute windows sliding every minute.

    Each window is written once, as soon as a ride in any city ends at or after the window end.
    """
    windows = _refresh_and_read(spark, data_dir, output_dir, UP_TO_WINDOWS)
    return windows.select("city", "bias", "window_end")


def stream_paired_bounded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delay: timedelta = EVENT_DELAY,
) -> DataFrame:
    """Pair starts and ends in a watermarked join that evicts events once they can no longer match.

    State is bounded to about an hour of traffic. The trade-off is that events more than ``delay``
    late, and ends that precede their start, remain unmatched. No quality rule is applied.
    """
    inputs = RideInputs(spark, data_dir)
    comment = (
        "Each ride start with the ends that followed it within an hour and came on time"
    )
    table = StreamTable(inputs.warehouse(output_dir), "paired_bounded", comment, BRONZE)
    refresh_table(join_stream_pairs(inputs.starts, inputs.ends, table, delay), table)
    return table.read()


def full_refresh_bias_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables with the unconverted formula, then rebuild them with the units corrected.

    The errors table and all downstream tables are rebuilt in place from the stored durations.
    Returns each city's scored ride count, closed window count and latest bias.
    """
    inputs = RideInputs(spark, data_dir)
    table_args = inputs.warehouse(), inputs.starts, inputs.ends
    table_names = ("durations", *UP_TO_LATEST)
    BiasTables(
        *table_args, stored=table_names, unit_seconds=UNCONVERTED_UNIT_SECONDS
    ).refresh()

    tables = BiasTables(*table_args, stored=table_names)
    tables.reset("errors")
    tables.refresh()

    def count_by_city(table_name: str, count_col: str) -> DataFrame:
        return (
            tables[table_name].read().groupBy("city").agg(count("*").alias(count_col))
        )

    return (
        count_by_city("errors", "rides")
        .join(count_by_city("window_bias", "closed_windows"), "city", "left")
        .join(tables["latest_bias"].read(), "city", "left")
        .fillna({"closed_windows": 0})
    )


def table_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the six derived tables and return their catalog metadata and row counts."""
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    BiasTables(warehouse, inputs.starts, inputs.ends).refresh()
    entries = [
        _catalog_entry(warehouse, name)
        for name in list_tables(spark, warehouse.namespace)
    ]
    return reduce(DataFrame.unionByName, entries)


def refresh_rule_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshes: int = 2,
) -> DataFrame:
    """Report the quality rule counts recorded by refreshes alongside each table's row count.

    ``stored_rows`` should equal ``checked`` minus the dropped rows. The tables are first refreshed
    ``refreshes`` times, so 0 only reports on the existing tables in ``output_dir``.
    """
    inputs = RideInputs(spark, data_dir)
    tables = BiasTables(inputs.warehouse(output_dir), inputs.starts, inputs.ends)
    for _ in range(refreshes):
        tables.refresh()
    summaries = [
        _build_rule_summary(name, tables[name], rule)
        for name, rule in tables.rules().items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def _build_rule_summary(table_name: str, table: Table, rule: Rule) -> DataFrame:
    row_count_df = table.read().agg(count("*").alias("stored_rows"))
    labels = {"table_name": table_name, "rule_name": rule.name, "action": rule.action}
    count_cols = ("checked", "failed", "stored_rows")
    return row_count_df.unionByName(
        rule_counts(table), allowMissingColumns=True
    ).select(
        *(lit(value).alias(column) for column, value in labels.items()),
        *(zeroifnull(F.sum(column)).alias(column) for column in count_cols),
    )


def _catalog_entry(warehouse: Warehouse, table_name: str) -> DataFrame:
    description = describe_table(warehouse.spark, warehouse.qualify(table_name))
    metadata = {
        "table_name": table_name,
        "tier": description.properties.get(TIER_PROPERTY),
        "partitioned_by": ",".join(description.partitioned_by) or None,
        "table_comment": description.comment,
    }
    return read_table(warehouse.spark, warehouse.qualify(table_name)).select(
        *(
            lit(value).cast("string").alias(column)
            for column, value in metadata.items()
        ),
        count("*").alias("row_count"),
    )


def _refresh_and_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_names: Sequence[str],
) -> DataFrame:
    inputs = RideInputs(spark, data_dir)
    tables = BiasTables(
        inputs.warehouse(output_dir), inputs.starts, inputs.ends, stored=table_names
    )
    tables.refresh()
    return tables[table_names[-1]].read()
