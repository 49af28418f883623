"""Tests for histograms, frequent values and two-way effects."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows, make_df, collect_rows
from tripgauge.operators.effects import fit_two_way_effects
from tripgauge.operators.frequent import find_frequent_values
from tripgauge.operators.histograms import (
    clip_outliers,
    with_cumulative_counts,
    compute_bounded_percentiles,
    histogram_percentile,
    with_cdf_difference,
)

HISTOGRAM_SCHEMA = "key string, value bigint, count bigint"


def test_percentiles_are_exact_for_bounded_and_unbounded_ranges(spark):
    values = sorted(random.Random(4).sample(range(-(10**6), 10**6), 100))
    histogram_df = make_df(
        spark, HISTOGRAM_SCHEMA, [("a", value, 2) for value in values]
    )
    args = histogram_df, ["key"], "value", "count"
    unbounded_df = with_cumulative_counts(*args).agg(
        histogram_percentile("value", 50), histogram_percentile("value", 99)
    )
    bounded_df = compute_bounded_percentiles(*args, {"p50": 50, "p99": 99})
    assert_rows(unbounded_df, [(values[49], values[98])])
    assert_rows(bounded_df, [("a", 200, values[49], values[98])])


def test_max_cdf_difference_is_zero_for_identical_and_one_for_disjoint_distributions(
    spark,
):
    rows = [
        ("same", 1, 1, 3),
        ("same", 2, 2, 6),
        ("apart", 1, 4, 0),
        ("apart", 2, 0, 1),
    ]
    histogram_df = make_df(
        spark, f"{HISTOGRAM_SCHEMA}, other bigint", [*rows, ("alone", 1, 1, 0)]
    )
    cdf_diff_df = with_cdf_difference(histogram_df, ["key"], "value", "count", "other")
    expected = [("same", 0.0), ("apart", 1.0), ("alone", None)]
    assert_rows(cdf_diff_df.groupBy("key").max("share_gap"), expected)


def test_clip_outliers_iterates_and_keeps_values_at_threshold(spark):
    rows = [
        ("on the limit", 0, 9),
        ("on the limit", 10, 1),
        ("twice", 0, 50),
        ("twice", 20, 1),
        ("twice", 3000, 1),
        ("equal", 7, 10**15),
    ]
    assert_rows(
        clip_outliers(
            make_df(spark, HISTOGRAM_SCHEMA, rows),
            ["key"],
            "value",
            "count",
            deviations=3,
        ),
        [
            ("on the limit", 10, 10, 0, 10, 0, 10),
            ("twice", 52, 50, 2, 0, 0, 0),
            ("equal", 10**15, 10**15, 0, 7 * 10**15, 7, 7),
        ],
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    permille = col("id") % 1000
    value = (
        when(permille < 333, "third")
        .when(permille < 343, "1%")
        .when(permille < 347, "0.4%")
    )
    df = spark.range(500_000).select(
        value.otherwise(col("id").cast("string")).alias("value")
    )
    actual = sorted(collect_rows(find_frequent_values(df, "value", 0.0075)))
    assert actual == [
        ("1%", pytest.approx(5_000, abs=1000), 500_000),
        ("third", pytest.approx(166_500, abs=1000), 500_000),
    ]


def test_recovers_additive_effects_and_defaults_unseen_effects_to_zero(spark):
    group_effects = {"a": -2.0, "b": 2.0}
    level_effects = {0: -1.0, 2: 1.0}
    rows = [
        (group, level, 10 + group_effects[group] + level_effects[level])
        for group in group_effects
        for level in level_effects
    ]
    schema = "group string, level int, value double"
    model = fit_two_way_effects(
        make_df(spark, schema, rows),
        "group",
        "level",
        3,
        col("value"),
        lit(1),
        iterations=5,
    )
    rows += [("new", 0, 9.0), ("a", 1, 8.0)]
    predictions_df = model.predict(make_df(spark, schema, rows), "prediction")
    assert_rows(predictions_df, [(*row, row[-1]) for row in rows])
