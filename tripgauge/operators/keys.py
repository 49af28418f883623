"""Primary key validation and key comparison between incoming and existing records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    when,
    zeroifnull,
)

from tripgauge.functions.predicates import all_present

# Keys are bucketed into ranges by their leading bits, giving about 10,000 ranges in total.
_RANGE_LEADING_BITS = 8
_MIN_RANGE_BITS = 16

_RANGES_PER_FILTER = 32


@dataclass(frozen=True)
class KeyReport:
    row_count: int
    distinct_keys: int
    repeated_keys: int
    null_key_rows: int

    @property
    def is_valid(self) -> bool:
        return self.repeated_keys == 0 and self.null_key_rows == 0


def check_key(df: DataFrame, keys: Sequence[str]) -> KeyReport:
    """Count duplicate non-null keys and rows with a null key column across the whole table."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    summary = key_counts.agg(
        zeroifnull(F.sum("_rows")).alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if((col("_rows") > 1) & all_present(*keys)).alias("repeated_keys"),
        zeroifnull(F.sum(when(~all_present(*keys), col("_rows")))).alias(
            "null_key_rows"
        ),
    )
    return KeyReport(**summary.first().asDict())


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``extra_aggs``."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts.where((col("row_count") > 1) | ~all_present(*keys))


def find_new_records(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key missing from ``existing``, with the minimum of each non-key column.

    Key comparison is null-safe. Both inputs share a single shuffle, and duplicate keys are
    combined map-side.
    """
    min_aggs = [
        F.min(name).alias(name) for name in incoming.columns if name not in keys
    ]
    existing_keys = existing.select(*keys, lit(True).alias("_stored"))
    return (
        incoming.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("_stored").alias("_stored"), *min_aggs)
        .where(col("_stored").isNull())
        .select(*incoming.columns)
    )


def key_range(key: str) -> Column:
    """Return the start of the key's range. For large keys, its width is at most 1% of the key."""
    value = col(key).cast("bigint")
    bit_length = length(F.bin(greatest(value, bitwise_not(value))))
    low_bits = greatest(bit_length - _RANGE_LEADING_BITS, lit(_MIN_RANGE_BITS))
    return call_function(
        "shiftleft", call_function("shiftright", value, low_bits), low_bits
    )


@dataclass(frozen=True)
class KeyRanges:
    """Integer key ranges of incoming rows, used to prune scans of a large history table.

    Sequentially assigned IDs are clustered, so even a large batch touches few ranges.
    """

    key: str
    ranges: Sequence[int]
    spans: Sequence[tuple[int, int]]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyRanges:
        range_stats = df.groupBy(key_range(key)).agg(F.min(key), F.max(key)).collect()
        spans = {
            start: (min_key, max_key)
            for start, min_key, max_key in range_stats
            if start is not None
        }
        return cls(
            key, sorted(spans), sorted(spans.values()), len(spans) < len(range_stats)
        )

    def holds_key(self) -> Column:
        """Return a predicate matching a superset of the keys, to skip Parquet row groups and pages."""
        spans = self.spans
        indices_by_gap = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )
        splits = sorted({0, *indices_by_gap[: _RANGES_PER_FILTER - 1], len(spans)})
        key = col(self.key)
        predicates = [
            key.between(spans[a][0], spans[b - 1][1])
            for a, b in zip(splits, splits[1:])
        ]
        return reduce(or_, predicates, key.isNull() if self.has_null else lit(False))
