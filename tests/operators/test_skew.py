from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tests.support import assert_rows, make_df, make_hot_keys, collect_rows
from tripgauge.operators import skew
from tripgauge.operators.skew import (
    HotKeys,
    repartition_with_salt,
    compute_salt_counts,
    salted_lookup_join,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third zero, one third null and one third unique."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id"))
    return spark.range(300_000).withColumn("key", key)


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE (skew join handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_labelled_plan(label):
    return lambda starts_df, ends_df: starts_df.select("key", lit(label).alias("plan"))


def test_only_frequent_keys_are_salted_and_only_on_skewed_side(spark, skewed):
    hot_keys = HotKeys.find(skewed, spark.range(300_000).toDF("key"), "key")
    ((key, start_salt_count, end_salt_count),) = collect_rows(hot_keys.lanes)
    assert (key, end_salt_count) == (0, 1) and start_salt_count >= 8


def test_join_explosion_is_flagged_only_for_keys_frequent_on_both_sides(spark):
    starts_df = make_df(spark, "key bigint", [(0,), (1,), (2,)] * 100)
    ends_df = make_df(spark, "key bigint", [(0,)] * 100 + [(1,)] * 3)
    hot_keys = make_hot_keys(spark, "key", [(key, 2, 1) for key in range(3)])
    assert_rows(hot_keys.multiplying(starts_df, ends_df).lanes, [(0, 2, 1)])


def test_each_row_is_routed_to_exactly_one_plan(spark):
    df = make_df(spark, "key bigint", [(0,), (1,), (None,)])
    hot_keys = make_hot_keys(spark, "key", [(0, 2, 1)])
    routed_df = hot_keys.route(
        df, df, make_labelled_plan("ordinary"), make_labelled_plan("hot")
    )
    assert_rows(routed_df, [(0, "hot"), (1, "ordinary"), (None, "ordinary")])


def test_salting_scales_to_thousands_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_PROBE", 1)
    monkeypatch.setattr(skew, "_ROWS_PER_LANE", 20)
    starts_df = spark.range(3000 * 60).withColumn("key", col("id") % 3000)
    ends_df = spark.range(3000).toDF("key")
    starts_df, ends_df, salt_cols = HotKeys.find(starts_df, ends_df, "key").spread(
        starts_df, ends_df
    )
    grouped_by_key = starts_df.join(ends_df, ["key", *salt_cols]).groupBy("key")
    counts_df = grouped_by_key.agg(count("*"), count_distinct(*salt_cols))
    assert_rows(counts_df, [(key, 60, 3) for key in range(3000)])


def test_salted_lookup_join_spreads_hot_and_null_keys_without_aqe(unaided):
    key = expr("case id % 3 when 0 then 0 when 1 then id end")
    df = unaided.range(300_000).withColumn("key", key)
    lookup_df = unaided.range(300_000).selectExpr("id as key", "id + 1 as value")
    grouped_by_partition = salted_lookup_join(df, lookup_df, ["key"], "left").groupBy(
        spark_partition_id()
    )
    partition_stats = collect_rows(
        grouped_by_partition.agg(count("*"), count_if(expr("value = key + 1")))
    )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (300_000, 200_000)
    assert max(row_counts) < 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "_ROWS_PER_PROBE", 1)
    monkeypatch.setattr(skew, "_ROWS_PER_LANE", 2)
    keys = [(0, "a"), (0, "unlisted"), (None, "a")] * 30 + [(1, "a"), (2, "a")]
    df = make_df(
        spark, "a int, b string, n int", [(*key, n % 7) for n, key in enumerate(keys)]
    )
    lookup_rows = [(0, "a", 1), (0, "a", 2), (1, "a", 3), (None, "a", 4), (9, "a", 5)]
    lookup_df = make_df(spark, "a int, b string, value int", lookup_rows)
    assert_rows(
        salted_lookup_join(df, lookup_df, ["a", "b"], how),
        collect_rows(df.join(lookup_df, ["a", "b"], how)),
    )
    assert_rows(salted_lookup_join(df.limit(0), lookup_df, ["a", "b"], how), [])


def test_salted_lookup_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="unmatched"):
        salted_lookup_join(skewed, skewed, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        salted_lookup_join(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_repartition_with_salt_splits_only_hot_keys(skewed):
    df = skewed.dropna().withColumn("key", col("key") % 999)
    repartitioned_df = repartition_with_salt(
        df, "key", compute_salt_counts(df, "key", 8), 8
    )
    key_partition_pairs = set(
        collect_rows(repartitioned_df.select("key", spark_partition_id()))
    )
    partitions_per_key = Counter(key for key, _ in key_partition_pairs)
    assert partitions_per_key.pop(0) == 8
    assert set(partitions_per_key.values()) == {1}
