"""A warehouse directory and the catalog namespace its tables are registered in."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tripgauge.storage import Location
from tripgauge.streaming.queries import StateSettings
from tripgauge.tables.catalog import ensure_schema


@dataclass(frozen=True)
class Warehouse:
    """Storage for a job's tables and checkpoints. Only one job may write to a table at a time."""

    root: Location
    namespace: str
    state: StateSettings
    file_format: str = "parquet"

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        *,
        namespace: str | None = None,
        state: StateSettings | None = None,
        file_format: str = "parquet",
    ) -> Warehouse:
        """Open a new or existing warehouse at ``folder``, creating its namespace if needed.

        The namespace defaults to the sanitized directory name.
        """
        root = Location(spark, folder).qualified()
        namespace = namespace or to_catalog_name(root)
        ensure_schema(spark, namespace)
        return cls(
            root,
            namespace,
            state or StateSettings.for_growing_input(spark),
            file_format,
        )

    def for_summaries(self) -> Warehouse:
        """Return a copy of this warehouse configured for queries with little streaming state."""
        return replace(self, state=self.state.for_summaries())

    def qualify(self, table_name: str) -> str:
        return f"`{self.namespace}`.`{table_name}`"


def to_catalog_name(folder: Location) -> str:
    """Convert the directory name to a valid catalog identifier."""
    return re.sub(r"\W", "_", folder.name, flags=re.ASCII).lower()
