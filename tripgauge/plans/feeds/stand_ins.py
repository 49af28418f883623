"""Synthetic ride events for load tests, matching the row counts of the raw tables.

The i-th start and end events share ride ID i and are ten seconds apart.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripgauge.functions.times import MINUTE
from tripgauge.plans.inputs import RideInputs
from tripgauge.sources.generator import (
    DEFAULT_PARTITIONS,
    choice_from,
    generate,
    stream_into_table,
    timestamp_steps,
    uniform_int,
)
from tripgauge.tables.table import StreamTable

# Timestamp ranges, timestamp step and estimate range of the synthetic events.
START_TIMES = datetime(2023, 1, 2, 0, 9, 0, tzinfo=UTC), datetime(
    2023, 12, 31, tzinfo=UTC
)
END_TIMES = datetime(2023, 1, 2, 0, 9, 10, tzinfo=UTC), datetime(
    2026, 12, 31, tzinfo=UTC
)
TIME_STEP = 5 * MINUTE
ESTIMATES = 10, 15

_ROWS_PER_PARTITION = 10_000_000


def generate_table_from_rules(
    spark: SparkSession, data_dir: str, partitions: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate synthetic ride starts that cycle through the cities in the lookup table."""
    inputs = RideInputs(spark, data_dir)
    row_count = inputs.starts.read().count()
    rules = {
        "start_ts": timestamp_steps(*START_TIMES, TIME_STEP),
        "estimate_mins": uniform_int(*ESTIMATES),
        "city": choice_from(inputs.cities.read(), "city"),
    }
    partitions = partitions or max(
        DEFAULT_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION)
    )
    schema = "ride_id bigint, start_ts timestamp, estimate_mins int, city string"
    return generate(spark, schema, rules, row_count, partitions, seed)


def generate_stream_from_rules(
    spark: SparkSession, data_dir: str, rows_per_second: int | None = None
) -> DataFrame:
    """Stream synthetic ride ends into a table. The default rate emits all rows in one second."""
    inputs = RideInputs(spark, data_dir)
    row_count = inputs.ends.read().count()
    table = StreamTable(
        inputs.warehouse(), "generated_ends", "Stand-in ride ends for a load test"
    )
    rules = {"end_ts": timestamp_steps(*END_TIMES, TIME_STEP)}
    rate = rows_per_second or max(row_count, 1)
    stream_into_table(table, "ride_id string, end_ts timestamp", rules, rate, row_count)
    return table.read()
