import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, input_file_name, regexp_extract

from tests.odd_rides import LONG_CITY, EDGE_CASE_CITIES
from tests.support import assert_rows, unregister_tables, make_df, get_executed_plan
from tripgauge.storage import Location
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.catalog import describe_table
from tripgauge.tables.merge import insert_missing, upsert
from tripgauge.tables.table import StreamTable, VersionedTable
from tripgauge.tables.warehouse import Warehouse

COUNTS_SCHEMA = "id int, count bigint, day int"


def test_arbitrary_string_partition_values_round_trip(inbox, warehouse):
    cities = [
        *EDGE_CASE_CITIES,
        LONG_CITY,
        LONG_CITY + "2",
        "Alder",
        "alder",
        "007",
        "..",
        None,
    ]
    source = inbox("number int, city string")
    source.add(*enumerate(cities))
    table = StreamTable(warehouse, "by_city", "Rows by city", partition_by="city")
    refresh_table(source.stream(), table)

    assert_rows(table.read(), enumerate(cities))
    assert describe_table(table.spark, table.name).partitioned_by == ["city"]
    for city in ("", "Alder", LONG_CITY):
        assert_rows(table.read_partition(city), [(cities.index(city), city)])
    assert "PartitionFilters: [isnotnull(city_folder" in get_executed_plan(
        table.read_partition("Alder")
    )


def test_failed_publish_leaves_table_unchanged(spark, warehouse):
    table = VersionedTable(warehouse, "numbers", "Numbers")
    table.publish(spark.range(3))
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.publish(
            spark.range(9).where(assert_true(col("id") < 8, "broken").isNull())
        )
    assert_rows(spark.table(table.name), [(0,), (1,)])
    assert VersionedTable(warehouse, "numbers", "Numbers").version == 1


def test_tables_are_reregistered_after_catalog_loss(spark, inbox, warehouse):
    def open_tables():
        return (
            StreamTable(warehouse, "appended", "Counts", "bronze"),
            VersionedTable(
                warehouse, "replaced", "Counts", "bronze", partition_by="day"
            ),
        )

    source = inbox(COUNTS_SCHEMA)
    source.add((1, 5, 1), (2, 6, 2))
    stream_table, versioned_table = open_tables()
    refresh_table(source.stream(), stream_table)
    versioned_table.publish(make_df(spark, COUNTS_SCHEMA, [(1, 5, 1), (2, 0, 2)]))
    versioned_table.publish(make_df(spark, COUNTS_SCHEMA, [(2, 6, 2)]))
    unregister_tables(warehouse)
    for table in open_tables():
        assert_rows(table.read(), [(1, 5, 1), (2, 6, 2)])
        assert describe_table(spark, table.name).properties["quality"] == "bronze"


def test_partitioned_table_can_be_streamed_after_reregistration(
    spark, inbox, warehouse
):
    source = inbox("number int, city string")
    for row in [(1, "Alder"), (2, "Birch")]:
        table = StreamTable(warehouse, "by_city", "Rows by city", partition_by="city")
        downstream_table = StreamTable(warehouse, "copy", "The same rows")
        source.add(row)
        refresh_table(source.stream(), table)
        assert describe_table(spark, table.name).partitioned_by == ["city"]
        refresh_table(table.stream(), downstream_table)
        assert_rows(downstream_table.read(), source.read())
        unregister_tables(warehouse)


def test_publish_rejects_table_registered_at_another_location(
    spark, warehouse, tmp_path
):
    VersionedTable(warehouse, "numbers", "Numbers").publish(spark.range(1))
    other_warehouse = Warehouse.open(
        spark, str(tmp_path), namespace=warehouse.namespace
    )
    with pytest.raises(ValueError, match="already names a table"):
        VersionedTable(other_warehouse, "numbers", "Numbers").publish(spark.range(5))
    assert spark.table(warehouse.qualify("numbers")).count() == 1


def test_reading_unwritten_table_raises(warehouse):
    with pytest.raises(LookupError, match="not been written"):
        StreamTable(warehouse, "nothing", "Nothing").read()


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, warehouse):
    table = VersionedTable(warehouse, "counts", "Counts", partition_by="day")

    def upsert_rows(version, *rows):
        upsert(
            table,
            make_df(spark, COUNTS_SCHEMA, rows),
            ["id"],
            [F.sum("count").alias("count")],
            version,
        )

    upsert_rows(10, (1, 1, 1), (2, 1, 2), (3, 1, 2))
    upsert_rows(20, (2, 5, 2), (4, 1, 3))
    upsert_rows(20, (2, 5, 2), (4, 1, 3))
    version_col = regexp_extract(input_file_name(), r"version_(\d+)", 1)
    expected = [(1, 1, 1, "10"), (2, 6, 2, "20"), (3, 1, 2, "20"), (4, 1, 3, "20")]
    assert_rows(table.read().withColumn("version", version_col), expected)


def test_insert_missing_is_idempotent(spark, warehouse):
    table = VersionedTable(warehouse, "ids", "Ids", partition_by="merge_no")
    for ids in ([1, 1, None], [1, None, 2], [1, None, 2]):
        insert_missing(table, make_df(spark, "id int", zip(ids)), ["id"])
    assert_rows(table.read(), [(1, 0), (None, 0), (2, 1)])


@pytest.mark.parametrize("entries", [0, 1, 2, 3, 4, 7, 8, 100])
def test_finds_last_numbered_entry_without_directory_listing(spark, tmp_path, entries):
    for number in range(1, entries + 1):
        (tmp_path / str(number)).touch()
    assert Location(spark, str(tmp_path)).last_number() == entries
