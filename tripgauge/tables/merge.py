"""Merge rows into a partitioned table without rewriting unaffected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tripgauge.operators.keys import KeyRanges, find_new_records
from tripgauge.session import materialize
from tripgauge.tables.table import VersionedTable


def create_partitioned(table: VersionedTable, schema: StructType) -> None:
    """Create a table for ``append_partition`` so that it can be read while still empty."""
    table.create(StructType([*schema, StructField(table.partition_by, LongType())]))


def append_partition(
    table: VersionedTable, df: DataFrame, version: int | None = None
) -> None:
    """Append ``df`` as a new partition, using the table version as the partition value."""
    new_version = table.next_version if version is None else version
    table.publish(
        df.withColumn(table.partition_by, lit(new_version).cast("bigint")), new_version
    )


def insert_missing(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    version: int | None = None,
) -> None:
    """Insert one row for each key not already in the table, as returned by ``find_new_records``.

    The first key column must be an integer. Files are sorted by it so that scans can skip
    existing rows outside the incoming key ranges. The operation is idempotent.
    """
    create_partitioned(table, df.schema)
    existing_df = table.read().where(KeyRanges.of(df, keys[0]).holds_key())
    new_df = find_new_records(df, existing_df, keys)
    append_partition(table, new_df.sortWithinPartitions(keys[0]), version)


def upsert(
    table: VersionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    version: int,
) -> None:
    """Insert changes with new keys, and merge the rest into their existing rows using ``aggs``.

    The partition column must be determined by the key. Already published versions are skipped,
    so repeated or retried calls are idempotent.
    """
    if table.has_reached(version):
        return
    if table.version is not None:
        changes = materialize(changes)
        partitions = [
            row[0] for row in changes.select(table.partition_by).distinct().collect()
        ]
        existing_df = table.read().where(col(table.partition_by).isin(partitions))
        merged_df = (
            existing_df.unionByName(changes)
            .groupBy(*keys, table.partition_by)
            .agg(*aggs)
        )
        changes = merged_df.select(*changes.columns)
    table.publish(changes, version)
