"""Approximate detection of a column's frequent values (heavy hitters) using top-k sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Tracking this many values keeps the sketch's error below 0.1% of the row count.
_MAX_TRACKED_VALUES = 3000
_SKETCH_GROUPS = 256


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find values of ``column`` with an estimated share of at least ``min_share`` per ``by`` group.

    Returns ``by``, the value, its ``estimate`` and the group's exact ``total``. Counts are never
    underestimated. Each task emits one fixed-size sketch, and the sketches are merged in two
    stages, which avoids shuffling the distinct values. Nulls are excluded.
    """
    max_tracked = lit(_MAX_TRACKED_VALUES)
    max_results = lit(min(2 * math.ceil(1 / min_share), _MAX_TRACKED_VALUES))
    sketches = (
        df.where(col(column).isNotNull())
        .withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy(*by, "_group")
        .agg(
            call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy(*by)
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        sketches.select(*by, "total", inline(top_k))
        .where(col("count") >= col("total") * min_share)
        .select(*by, col("item").alias(column), col("count").alias("estimate"), "total")
    )
