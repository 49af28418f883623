"""Exact statistics for integer values, computed from histograms instead of raw rows.

A histogram has one row per key and distinct ``value_col``, with the row count in ``count_col``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tripgauge.operators.running import sum_before

_VALUES_PER_BLOCK = 100_000


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the per-key ``total`` and the ``cumulative`` count up to and including each value.

    Supports any number of distinct values per key. The histogram is scanned multiple times.
    """
    totals = histogram.groupBy(*keys).agg(F.sum(count_col).alias("total"))
    exclusive_sums = sum_before(
        histogram, keys, value_col, count_col, "cumulative", _VALUES_PER_BLOCK
    )
    inclusive_sums = exclusive_sums.withColumn(
        "cumulative", col("cumulative") + col(count_col)
    )
    return inclusive_sums.join(totals, list(keys))


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    return F.min(
        when(col("cumulative") * 100 >= col("total") * percent, col(value_col))
    )


def compute_bounded_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``total`` and the named percentiles per key. The value range must be bounded."""
    key_window = Window.partitionBy(*keys)
    cumulative_histogram = histogram.withColumns(
        {
            "cumulative": F.sum(count_col).over(key_window.orderBy(value_col)),
            "total": F.sum(count_col).over(key_window),
        }
    )
    return cumulative_histogram.groupBy(*keys).agg(
        F.sum(count_col).alias("total"),
        *(
            histogram_percentile(value_col, percent).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def with_cdf_difference(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    other_count_col: str,
) -> DataFrame:
    """Add ``share_gap``, the absolute difference between two samples' empirical CDFs at each value.

    Its maximum per key is the Kolmogorov-Smirnov distance. It is null if either sample is empty.
    The value range must be bounded.
    """
    key_window = Window.partitionBy(*keys)

    def compute_cdf(sample_col: str) -> Column:
        return try_divide(
            F.sum(sample_col).over(key_window.orderBy(value_col)),
            F.sum(sample_col).over(key_window),
        )

    return histogram.withColumn(
        "share_gap", F.abs(compute_cdf(count_col) - compute_cdf(other_count_col))
    )


def clip_outliers(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    deviations: int,
) -> DataFrame:
    """Apply sigma clipping per key, dropping values more than ``deviations`` standard deviations
    from the mean until convergence.

    Returns the ``total`` and ``kept`` row counts, the number of ``passes`` that dropped rows, and
    ``kept_sum``, ``kept_min`` and ``kept_max``. The value range must be bounded so that all passes
    for a key can run on its histogram in a single task, instead of one Spark job per pass.
    """

    def clip_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bins = list(zip(pdf[value_col].tolist(), pdf[count_col].tolist()))
        total = sum(count for _, count in bins)
        passes = 0
        while True:
            kept_count = sum(count for _, count in bins)
            kept_sum = sum(count * x for x, count in bins)
            # Square and scale by the count so the comparison uses integers and is exact at the limit.
            limit = deviations**2 * (
                kept_count * sum(count * x * x for x, count in bins) - kept_sum**2
            )
            inliers = [
                (x, count)
                for x, count in bins
                if (kept_count * x - kept_sum) ** 2 <= limit
            ]
            if len(inliers) == len(bins):
                summary = (
                    total,
                    kept_count,
                    passes,
                    kept_sum,
                    min(bins)[0],
                    max(bins)[0],
                )
                return pd.DataFrame([key + summary])
            bins, passes = inliers, passes + 1

    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1, or every value could be dropped"
        )
    schema = (
        f"{histogram.select(*keys).schema.toDDL()}, total bigint, kept bigint, passes int, "
        "kept_sum bigint, kept_min bigint, kept_max bigint"
    )
    return histogram.groupBy(*keys).applyInPandas(clip_group, schema)
