import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit, raise_error

from tests.support import assert_rows, delete_last_commit
from tripgauge.functions.predicates import positive, is_between
from tripgauge.functions.times import HOUR
from tripgauge.operators.quality import WARN, Rule
from tripgauge.storage import Location
from tripgauge.streaming.queries import StateSettings, await_all
from tripgauge.streaming.rule_counts import rule_counts
from tripgauge.streaming.sinks import (
    append_to_table,
    refresh_distinct,
    refresh_snapshot,
    refresh_table,
    split_into_tables,
)
from tripgauge.tables.table import StreamTable, VersionedTable
from tripgauge.tables.warehouse import Warehouse


@pytest.fixture
def numbers(inbox):
    return inbox("n int")


def test_retried_batch_is_written_and_counted_once(numbers, warehouse):
    table = StreamTable(warehouse, "numbers", "Numbers")
    rules = [
        Rule("positive", positive("n")),
        Rule("small", is_between("n", 0, 2), WARN),
    ]
    numbers.add((1,), (1,), (-1,))
    refresh_table(numbers.stream(), table, rules)
    delete_last_commit(table.checkpoint)
    numbers.add((3,), (None,))
    refresh_table(numbers.stream(), table, rules)
    refresh_table(numbers.stream(), table, rules)
    assert_rows(table.read(), [(1,), (1,), (3,)])
    assert_rows(rule_counts(table), [("positive", 5, 2), ("small", 3, 1)])


@pytest.mark.parametrize("before_commit", [False, True])
def test_recovers_missing_rule_counts_after_crash(numbers, warehouse, before_commit):
    table = StreamTable(warehouse, "numbers", "Numbers")
    rules = [Rule("positive", positive("n"))]

    def add_and_refresh(*rows):
        numbers.add(*rows)
        refresh_table(numbers.stream(), table, rules, all_rows=numbers.read)

    add_and_refresh((1,), (-1,))
    numbers.add((2,), (-2,), (-3,))
    await_all([append_to_table(numbers.stream(), table, rules=rules)])
    if before_commit:
        delete_last_commit(table.checkpoint)
    add_and_refresh((3,))
    add_and_refresh((-4,))
    assert_rows(rule_counts(table), [("positive", 7, 4)])


def test_interrupted_multi_table_write_resumes_without_duplicates(
    numbers, warehouse, monkeypatch
):
    tables = {name: StreamTable(warehouse, name, "Numbers") for name in ("odd", "even")}
    for table in tables.values():
        table.create(numbers.read().schema)
    routed_df = numbers.stream().withColumn("to", expr("if(n % 2 = 0, 'even', 'odd')"))
    original_move_to = Location.move_to

    def fail_at_second_table(file, target):
        assert "to=even" not in file.path, "crashed"
        original_move_to(file, target)

    numbers.add((1,), (2,), (3,))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Location, "move_to", fail_at_second_table)
        await_all([split_into_tables(routed_df, "to", tables)])
    await_all([split_into_tables(routed_df, "to", tables)])
    assert_rows(tables["odd"].read(), [(1,), (3,)])
    assert_rows(tables["even"].read(), [(2,)])


def test_full_refresh_resets_data_and_checkpoint(numbers, warehouse):
    table = StreamTable(warehouse, "numbers", "Numbers")
    string_df = numbers.stream().select(col("n").cast("string"))
    numbers.add((1,))
    refresh_table(numbers.stream(), table)
    with pytest.raises(ValueError, match="reset it"):
        refresh_table(string_df, table)
    refresh_table(string_df, table, full_refresh=True)
    numbers.add((2,))
    refresh_table(string_df, StreamTable(warehouse, "numbers", "Numbers"))
    assert_rows(table.read(), [("1",), ("2",)])


@pytest.mark.parametrize("on_disk", [False, True])
def test_snapshot_matches_aggregate_after_retry(spark, numbers, output_dir, on_disk):
    warehouse = Warehouse.open(spark, output_dir, state=StateSettings(2, on_disk))
    table = VersionedTable(warehouse, "counts", "Counts")
    counts_df = numbers.stream().groupBy("n").count()
    numbers.add((1,), (2,))
    refresh_snapshot(counts_df, table)
    delete_last_commit(table.checkpoint)
    numbers.add((2,), (3,))
    refresh_snapshot(counts_df, table)
    assert_rows(table.read(), [(1, 1), (2, 2), (3, 1)])


def test_deduplication_keeps_first_record_per_key(inbox, warehouse):
    source = inbox("n int, run string")
    table = VersionedTable(warehouse, "seen", "Seen numbers", partition_by="batch_id")
    source.add((1, "first"), (1, "first"), (None, "first"))
    refresh_distinct(source.stream(), table, ["n"])
    delete_last_commit(table.checkpoint)
    source.add((1, "again"), (None, "again"), (2, "again"))
    refresh_distinct(source.stream(), table, ["n"])
    assert_rows(table.read(), [(1, "first", 0), (None, "first", 0), (2, "again", 1)])


def test_failed_query_stops_concurrent_queries(spark, numbers, warehouse):
    numbers.add((0,))
    failing_df = numbers.stream().select(
        raise_error(lit("broken")).cast("int").alias("n")
    )
    failing_query = append_to_table(
        failing_df, StreamTable(warehouse, "broken", "Never filled")
    )
    hourly_query = append_to_table(
        numbers.stream(), StreamTable(warehouse, "hourly", "Numbers"), HOUR
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        await_all([failing_query, hourly_query])
    assert not spark.streams.active


def test_starting_query_preserves_session_config(spark, numbers, warehouse):
    original_conf = spark.conf.getAll
    refresh_table(numbers.stream(), StreamTable(warehouse, "numbers", "Numbers"))
    assert spark.conf.getAll == original_conf


def test_state_is_always_on_disk_and_partitions_scale_with_input(spark):
    small, large = (
        StateSettings.for_growing_input(spark, size) for size in (2**20, 2**40)
    )
    assert large.on_disk and small.on_disk
    assert (
        large.partitions
        == 16 * spark.sparkContext.defaultParallelism
        > small.partitions
    )


def test_summary_state_partition_count_is_capped():
    assert StateSettings(100_000).for_summaries() == StateSettings(64)
    assert StateSettings(8).for_summaries() == StateSettings(8)
