"""Generate synthetic tables and streams of any size from one rule per column.

Rows depend only on their index and the seed, so the output is deterministic across retries,
partition counts and rates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, timestamp_micros, xxhash64
from pyspark.sql.types import StructType

from tripgauge.functions.times import EPOCH, to_micros
from tripgauge.operators.running import number_rows
from tripgauge.streaming.sinks import append_to_table
from tripgauge.tables.table import StreamTable

# A rule takes the row index and 64 pseudo-random bits that differ for every row and column.
ColumnRule = Callable[[Column, Column], Column]

DEFAULT_PARTITIONS = 20

_POLL_INTERVAL = timedelta(milliseconds=50)


def sequence_id() -> ColumnRule:
    """Use the row index as the value. This is the default rule, so ids match across tables."""
    return lambda index, random_bits: index


def timestamp_steps(begin: datetime, end: datetime, step: timedelta) -> ColumnRule:
    """Generate timestamps ``step`` apart from ``begin``, wrapping around instead of passing ``end``."""
    if end < begin or step <= timedelta(0):
        raise ValueError("the steps must lead forward from begin to end")
    num_steps = (end - begin) // step + 1
    return lambda index, random_bits: timestamp_micros(
        index % num_steps * to_micros(step) + to_micros(begin - EPOCH)
    )


def uniform_int(low: int, high: int) -> ColumnRule:
    """Generate uniformly distributed integers from ``low`` to ``high``, inclusive."""
    if high < low:
        raise ValueError("high must not be below low")
    return lambda index, random_bits: pmod(random_bits, lit(high - low + 1)) + low


def choice(values: Sequence, random: bool = False) -> ColumnRule:
    """Pick from ``values`` in round-robin order or at random."""
    if not values:
        raise ValueError("there must be a value to choose")
    return lambda index, random_bits: get(
        lit(list(values)),
        _position(random_bits if random else index, len(values)).cast("int"),
    )


def choice_from(lookup_df: DataFrame, column: str, random: bool = False) -> ColumnRule:
    """Pick from a column's sorted values in round-robin order or at random.

    Values are looked up with a join. The result is null if ``lookup_df`` is empty.
    """
    row_count = lookup_df.count()
    indexed_df = number_rows(
        lookup_df.select(col(column).alias("_value")), "_value", "_position"
    )

    def rule(index: Column, random_bits: Column) -> Column:
        position = _position(
            random_bits if random else index, max(row_count, 1)
        ).outer()
        return (
            indexed_df.where(col("_position") == position)
            .select(F.max("_value"))
            .scalar()
        )

    return rule


def generate(
    spark: SparkSession,
    schema: str,
    rules: Mapping[str, ColumnRule],
    rows: int,
    num_partitions: int = DEFAULT_PARTITIONS,
    seed: int = 0,
) -> DataFrame:
    """Generate a batch DataFrame with ``rows`` rows."""
    index_df = spark.range(rows, numPartitions=num_partitions).select(
        col("id").alias("_index")
    )
    return _generate_columns(index_df, schema, rules, seed)


def generate_stream(
    spark: SparkSession,
    schema: str,
    rules: Mapping[str, ColumnRule],
    rows_per_second: int,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Stream the same rows as ``generate``. If ``rows`` is set, the stream idles after that many."""
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)
    index_df = rate_df.select(col("value").alias("_index"))
    if rows is not None:
        index_df = index_df.where(col("_index") < rows)
    return _generate_columns(index_df, schema, rules, seed)


def stream_into_table(
    table: StreamTable,
    schema: str,
    rules: Mapping[str, ColumnRule],
    rows_per_second: int,
    rows: int,
    seed: int = 0,
) -> None:
    """Append a generated stream to ``table`` and stop once ``rows`` rows are written.

    Checkpointed offsets are measured in seconds, so a resumed stream keeps its original rate.
    """
    rate = table.setting("rows_per_second", lambda: rows_per_second)
    stream = generate_stream(table.spark, schema, rules, rate, rows, seed)
    query = append_to_table(stream, table, every=_POLL_INTERVAL)

    def count_processed_rows() -> int:
        progress = query.lastProgress
        return int(progress.sources[0].endOffset) * rate if progress else 0

    try:
        while count_processed_rows() < rows:
            if query.awaitTermination(_POLL_INTERVAL.total_seconds()):
                raise RuntimeError(f"the stream into {table.name} was stopped early")
    finally:
        query.stop()


def _position(value: Column, size: int) -> Column:
    return pmod(value, lit(size))


def _generate_columns(
    index_df: DataFrame, schema: str, rules: Mapping[str, ColumnRule], seed: int
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    if unknown_cols := sorted(set(rules) - set(fields.names)):
        raise ValueError(f"the schema has no column for the rules {unknown_cols}")
    index = col("_index")
    columns = []
    for field in fields:
        rule = rules.get(field.name, sequence_id())
        random_bits = xxhash64(index, lit(seed), lit(field.name))
        columns.append(rule(index, random_bits).cast(field.dataType).alias(field.name))
    return index_df.select(columns)
