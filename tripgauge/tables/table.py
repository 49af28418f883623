"""Output table types: append-only streaming tables and versioned overwrite tables.

Both are external catalog tables stored under ``<warehouse>/<name>/generation_<n>``. That directory
holds both the data and the checkpoint of the query that writes it, so neither can be reset
without the other.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripgauge.functions.text import to_folder_name
from tripgauge.operators.skew import (
    SaltCounts,
    repartition_with_salt,
    compute_salt_counts,
)
from tripgauge.sources.files import Source, bind_checkpoint_to_sources
from tripgauge.storage import Location
from tripgauge.tables.catalog import (
    PARTITION_COLUMN_SUFFIX,
    TIER_PROPERTY,
    TableDescription,
    add_partitions,
    annotate_table,
    create_external_table,
    describe_table,
    set_partition_locations,
    read_table,
    set_location,
)
from tripgauge.tables.warehouse import Warehouse

_HOME_PROPERTY = "tripgauge.home"
_GENERATION_PROPERTY = "tripgauge.generation"
_CURRENT_COMMIT_PROPERTY = "tripgauge.commit"


class Table(ABC):
    """A named table with a comment, an optional quality tier and at most one partition column."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        comment: str,
        tier: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.name = warehouse.qualify(name)
        self.comment = comment
        self.tier = tier
        self.partition_by = partition_by
        self._home = warehouse.root / name
        self._open(
            max(map(_parse_folder_number, self._home.glob("generation_*")), default=1)
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def checkpoint(self) -> Location:
        return self.folder / "checkpoint"

    @property
    def identity(self) -> str:
        """The generation's identifier. It changes on reset, so readers must start from scratch."""
        return self.folder.path

    @property
    @abstractmethod
    def partition_columns(self) -> list[str]:
        """The columns the table is physically partitioned by."""

    def exists(self) -> bool:
        return self._in_catalog or self._columns_file.exists()

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist. An existing table must have the same schema."""
        schema_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self._columns_file.write_once(schema_ddl)
        if (stored_ddl := self._columns_file.read_text()) != schema_ddl:
            raise ValueError(
                f"{self.name} holds ({stored_ddl}); reset it to write ({schema_ddl})"
            )
        self._attach()

    def reset(self) -> None:
        """Start a new generation with no data or checkpoint, leaving the old directory intact."""
        self._open(self._generation + 1)
        self.folder.make_folder()

    def read(self) -> DataFrame:
        """Return the table's current contents as a batch DataFrame."""
        self._attach()
        return read_table(self.spark, self.name)

    def setting(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a JSON setting, computed on first use and persisted alongside the checkpoint."""
        return (self.folder / f"{name}.json").remember(default_factory)

    def bind_to(self, *sources: Source | str) -> None:
        """Bind the table to ``sources``, raising if it was populated from different ones."""
        bind_checkpoint_to_sources(self.folder, *sources)

    def follow(self, source: Source) -> DataFrame:
        """Bind the table to a single source and return that source's streaming DataFrame."""
        self.bind_to(source)
        return source.stream()

    def _open(self, generation: int) -> None:
        self._generation = generation
        self._in_catalog = False
        self.folder = self._home / f"generation_{generation}"
        self._columns_file = self.folder / "columns.ddl"

    def _attach(self) -> None:
        """Register this generation in the catalog, which starts empty if there is no metastore."""
        if self._in_catalog:
            return
        if not self.exists():
            raise LookupError(f"{self.name} has not been written yet")
        if not self._keep_listing():
            properties = {
                _HOME_PROPERTY: self._home.path,
                _GENERATION_PROPERTY: self.folder.name,
            }
            if self.tier:
                properties[TIER_PROPERTY] = self.tier
            # Use an empty directory: a table created on partitioned stream output loses its schema.
            empty_dir = (self.folder / "blank").make_folder()
            description = TableDescription(
                empty_dir.path, self.comment, properties, self.partition_columns
            )
            schema_ddl = self._columns_file.read_text()
            create_external_table(
                self.spark,
                self.name,
                schema_ddl,
                self.warehouse.file_format,
                description,
            )
        self._point_catalog_at_rows()
        self._in_catalog = True

    @abstractmethod
    def _point_catalog_at_rows(self) -> None:
        """Update the catalog with this generation's data locations."""

    def _keep_listing(self) -> bool:
        """Return whether this generation is already registered, dropping a stale catalog entry."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        properties = describe_table(self.spark, self.name).properties
        if properties.get(_HOME_PROPERTY) != self._home.path:
            raise ValueError(
                f"{self.name} already names a table outside {self._home.path}"
            )
        if properties[_GENERATION_PROPERTY] == self.folder.name:
            return True
        self.spark.sql(f"DROP TABLE {self.name}")
        return False


class StreamTable(Table):
    """An append-only, exactly-once sink for one streaming query, also usable as a streaming source.

    Not every string is a valid partition directory name: empty strings read back as null and long
    ones fail. The original column therefore stays in the data files, and the table is partitioned
    by a sanitized copy.
    """

    @property
    def partition_columns(self) -> list[str]:
        return (
            [self.partition_by + PARTITION_COLUMN_SUFFIX] if self.partition_by else []
        )

    @property
    def files(self) -> Location:
        return self.folder / "data"

    def read(self) -> DataFrame:
        return super().read().drop(*self.partition_columns)

    def read_partition(self, value: str) -> DataFrame:
        """Return the rows whose partition column equals ``value``, using partition pruning."""
        (partition_column,) = self.partition_columns
        predicate = (col(partition_column) == to_folder_name(lit(value))) & (
            col(self.partition_by) == value
        )
        return super().read().where(predicate).drop(partition_column)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing rows, followed by later appends."""
        self._attach()
        return read_table(self.spark, self.name, streaming=True).drop(
            *self.partition_columns
        )

    def arrange(self, df: DataFrame, salt_counts: SaltCounts) -> DataFrame:
        """Repartition ``df`` for writing and add the sanitized partition column, if partitioned.

        ``salt_counts`` gives the number of write tasks for each partition value.
        """
        if not self.partition_by:
            return df
        (partition_column,) = self.partition_columns
        repartitioned_df = repartition_with_salt(
            df, self.partition_by, salt_counts, self.warehouse.state.partitions
        )
        return repartitioned_df.withColumn(
            partition_column, to_folder_name(self.partition_by)
        )

    def plan_writers(self, load_history: Callable[[], DataFrame]) -> SaltCounts:
        """Return the number of write tasks for each partition value.

        Counts are based on each value's share of the historical data on the first run.
        """
        if not self.partition_by:
            return {}
        num_tasks = self.warehouse.state.partitions
        return self.setting(
            "writers",
            lambda: compute_salt_counts(load_history(), self.partition_by, num_tasks),
        )

    def _point_catalog_at_rows(self) -> None:
        set_location(self.spark, self.name, self.files.make_folder().path)


class VersionedTable(Table):
    """A table that is overwritten by publishing numbered versions.

    Each version is written to a new directory before the catalog location is updated, so readers
    never see missing data and a failed write has no effect. In a partitioned table, a version
    overwrites only the partitions it contains; partition values must be numbers or dates.
    """

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def version(self) -> int | None:
        """The latest published version."""
        return self._version

    @property
    def next_version(self) -> int:
        return 0 if self.version is None else self.version + 1

    def has_reached(self, version: int) -> bool:
        return self.version is not None and self.version >= version

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as ``version``, which defaults to the next version.

        The write is skipped if the table is already at or past ``version``.
        """
        self.create(df.schema)
        if version is None:
            version = self.next_version
        elif self.has_reached(version):
            return
        version_dir = self.folder / f"version_{version}_{uuid.uuid4().hex[:8]}"
        writer = df.write.partitionBy(self.partition_columns)
        writer.save(version_dir.path, self.warehouse.file_format)
        partition_dirs = (
            version_dir.glob(f"{self.partition_by}=*") if self.partition_by else []
        )
        partition_values = [
            directory.name.partition("=")[2] for directory in partition_dirs
        ]
        commit = {
            "version": version,
            "folder": version_dir.name,
            "partitions": partition_values,
        }
        (self._commits / str(self._last_commit + 1)).write_once(json.dumps(commit))
        self._last_commit, self._version = self._last_commit + 1, version
        self._show_commits_after(self._last_commit - 1)

    def _open(self, generation: int) -> None:
        super()._open(generation)
        self._commits = self.folder / "commits"
        self._last_commit = self._commits.last_number()
        self._version = (
            self._commit(self._last_commit)["version"] if self._last_commit else None
        )

    def _commit(self, commit_number: int) -> dict:
        return json.loads((self._commits / str(commit_number)).read_text())

    def _point_catalog_at_rows(self) -> None:
        if self._last_commit:
            properties = describe_table(self.spark, self.name).properties
            self._show_commits_after(int(properties.get(_CURRENT_COMMIT_PROPERTY, 0)))

    def _show_commits_after(self, last_applied_commit: int) -> None:
        """Apply pending commits to the catalog. Unpartitioned tables need only the latest one."""
        if not self.partition_by:
            latest_dir = self.folder / self._commit(self._last_commit)["folder"]
            set_location(self.spark, self.name, latest_dir.path)
            return
        partition_paths = {
            value: (
                self.folder / commit["folder"] / f"{self.partition_by}={value}"
            ).path
            for commit in map(
                self._commit, range(last_applied_commit + 1, self._last_commit + 1)
            )
            for value in commit["partitions"]
        }
        add_partitions(self.spark, self.name, self.partition_by, partition_paths)
        if last_applied_commit:
            set_partition_locations(
                self.spark, self.name, self.partition_by, partition_paths
            )
        properties = {_CURRENT_COMMIT_PROPERTY: str(self._last_commit)}
        annotate_table(self.spark, self.name, properties=properties)


def _parse_folder_number(folder: Location) -> int:
    return int(folder.name.split("_")[1])
