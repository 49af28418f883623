"""Namespaces, table metadata and feature registration in the session's catalog."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripgauge.operators.keys import KeyReport, check_key

TIER_PROPERTY = "quality"
FEATURE_KEYS_PROPERTY = "feature.primary_keys"
FEATURE_DESCRIPTION_PROPERTY = "feature.description"

# Partitioning by free text keeps the original column and adds a partition column with this suffix.
PARTITION_COLUMN_SUFFIX = "_folder"

_PARTITIONS_PER_STATEMENT = 100


@dataclass(frozen=True)
class TableDescription:
    location: str
    comment: str | None
    properties: Mapping[str, str]
    partition_columns: Sequence[str]
    namespace: str | None = None
    file_format: str | None = None

    @property
    def partitioned_by(self) -> list[str]:
        """The source columns that the table is partitioned by."""
        return [
            column.removesuffix(PARTITION_COLUMN_SUFFIX)
            for column in self.partition_columns
        ]


class InvalidKeyError(ValueError):
    """Raised when a proposed primary key contains duplicates or nulls."""

    def __init__(self, table: str, keys: Sequence[str], report: KeyReport) -> None:
        super().__init__(
            f"({', '.join(keys)}) is no key of {table}: {report.repeated_keys} values repeat "
            f"and {report.null_key_rows} rows have a null"
        )
        self.report = report


def ensure_schema(spark: SparkSession, name: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": f"`{name}`"})


def create_external_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    file_format: str,
    description: TableDescription,
) -> None:
    """Register files as an external table. Dropping the table does not delete its files."""
    clause, params = _properties_clause(description.properties)
    if description.partition_columns:
        clause += f" PARTITIONED BY ({', '.join(description.partition_columns)})"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING {file_format} "
        f"LOCATION :location COMMENT :text {clause}",
        {
            "name": name,
            "location": description.location,
            "text": description.comment,
            **params,
        },
    )


def set_location(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", {"name": name, "path": path}
    )


def add_partitions(
    spark: SparkSession, name: str, column: str, paths: Mapping[str, str]
) -> None:
    """Register missing partitions. ``paths`` maps each partition value to its location."""
    entries = list(paths.items())
    for start in range(0, len(entries), _PARTITIONS_PER_STATEMENT):
        clauses, params = [], {"name": name}
        for i, (value, path) in enumerate(
            entries[start : start + _PARTITIONS_PER_STATEMENT]
        ):
            clauses.append(f"PARTITION (`{column}` = :value{i}) LOCATION :path{i}")
            params |= {f"value{i}": value, f"path{i}": path}
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(clauses)}",
            params,
        )


def set_partition_locations(
    spark: SparkSession, name: str, column: str, paths: Mapping[str, str]
) -> None:
    for value, path in paths.items():
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) PARTITION (`{column}` = :value) SET LOCATION :path",
            {"name": name, "value": value, "path": path},
        )


def read_table(spark: SparkSession, name: str, streaming: bool = False) -> DataFrame:
    """Read the table's current rows. With ``streaming``, also read rows appended later."""
    if streaming:
        return spark.readStream.table(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def annotate_table(
    spark: SparkSession,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Set a table's comment and add properties. All properties are set in a single statement."""
    if comment is not None:
        spark.sql(
            "COMMENT ON TABLE IDENTIFIER(:name) IS :text",
            {"name": name, "text": comment},
        )
    if properties:
        clause, params = _properties_clause(properties)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET {clause}", {"name": name, **params}
        )


def describe_table(spark: SparkSession, name: str) -> TableDescription:
    result_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(result_df.first()[0])
    return TableDescription(
        location=metadata.get("location", ""),
        comment=metadata.get("comment"),
        properties=metadata.get("table_properties", {}),
        partition_columns=metadata.get("partition_columns", []),
        namespace=metadata.get("schema_name"),
        file_format=metadata.get("provider"),
    )


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)", {"name": f"`{namespace}`"}
    )
    return [table.tableName for table in tables_df.collect() if not table.isTemporary]


def register_features(
    spark: SparkSession, name: str, primary_keys: Sequence[str], description: str
) -> KeyReport:
    """Validate an existing table's primary key across all rows and register it as a feature table.

    Raises ``InvalidKeyError`` without modifying the table if the key contains duplicates or nulls.
    """
    report = check_key(read_table(spark, name), primary_keys)
    if not report.is_valid:
        raise InvalidKeyError(name, primary_keys, report)
    annotate_table(
        spark,
        name,
        properties={
            FEATURE_KEYS_PROPERTY: ",".join(primary_keys),
            FEATURE_DESCRIPTION_PROPERTY: description,
        },
    )
    return report


def _properties_clause(properties: Mapping[str, str]) -> tuple[str, dict[str, str]]:
    """Return a ``TBLPROPERTIES`` clause and its bind parameters, so no strings need escaping."""
    params = {}
    for i, (key, value) in enumerate(properties.items()):
        params |= {f"key{i}": key, f"value{i}": value}
    entries = ", ".join(f":key{i} = :value{i}" for i in range(len(properties)))
    return f"TBLPROPERTIES ({entries})", params
