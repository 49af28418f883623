import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.support import assert_rows, make_df
from tripgauge.operators.keys import (
    KeyReport,
    KeyRanges,
    check_key,
    key_range,
    find_key_violations,
    find_new_records,
)


@pytest.fixture
def table(spark):
    return make_df(spark, "a int, b int", [(1, 1), (1, 2), (2, 3), (None, 4)])


def test_key_is_valid_only_if_unique_and_non_null(table):
    assert check_key(table, ["a"]) == KeyReport(4, 3, repeated_keys=1, null_key_rows=1)
    assert check_key(table.union(table), ["a"]) == KeyReport(
        8, 3, repeated_keys=2, null_key_rows=2
    )
    assert not check_key(table, ["a", "b"]).is_valid
    assert check_key(table, ["b"]).is_valid
    assert check_key(table.limit(0), ["a"]) == KeyReport(0, 0, 0, 0)


def test_find_key_violations_returns_duplicate_and_null_keys(table):
    assert_rows(
        find_key_violations(table, ["a"], F.max("b")), [(1, 2, 2), (None, 1, 4)]
    )


def test_find_new_records_deduplicates_and_is_null_safe(spark, table):
    existing_df = make_df(spark, "a int", [(2,), (2,), (None,), (9,)])
    assert_rows(find_new_records(table, existing_df, ["a"]), [(1, 1)])


def test_key_ranges_prune_out_of_range_history(spark):
    history_df = spark.range(-500_000, 500_000).union(
        make_df(spark, "id bigint", [(None,)])
    )
    new_rows = [(None,), (-77_777,), *((key,) for key in range(499_000, 500_000))]
    key_ranges = KeyRanges.of(make_df(spark, "id bigint", new_rows), "id")
    assert_rows(history_df.where(key_ranges.holds_key()), new_rows)
    assert_rows(
        history_df.where(KeyRanges.of(history_df.limit(0), "id").holds_key()), []
    )


def test_key_ranges_cover_sparse_and_extreme_keys_with_compact_predicate(spark):
    sparse_df = spark.range(50_000).select(xxhash64("id").alias("id"))
    new_df = sparse_df.union(
        make_df(spark, "id bigint", [(-(2**63),), (2**63 - 1,), (-1,), (0,)])
    )
    key_ranges = KeyRanges.of(new_df, "id")
    in_range_df = new_df.where(
        key_ranges.holds_key() & key_range("id").isin(key_ranges.ranges)
    )
    assert in_range_df.count() == 50_004
    assert (
        len(key_ranges.ranges) < 11_000
        and str(key_ranges.holds_key()).count("<=") <= 32
    )
