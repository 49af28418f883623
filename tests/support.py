"""Test helpers for building small inputs and comparing results with expected rows or SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripgauge.operators.skew import HotKeys
from tripgauge.sources.files import FileSource
from tripgauge.storage import Location
from tripgauge.tables.catalog import list_tables
from tripgauge.tables.warehouse import Warehouse

Rows = DataFrame | Iterable[tuple]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = {
    "sequence_no": pa.int64(),
    "shard": pa.string(),
    "partition_key": pa.string(),
    "arrival_ts": _TIMESTAMP_TYPE,
    "data": pa.binary(),
}
TABLE_SCHEMAS = {
    "ride_starts": {
        "ride_id": pa.int64(),
        "start_ts": _TIMESTAMP_TYPE,
        "estimate_mins": pa.int32(),
        "city": pa.string(),
        "landed_ts": _TIMESTAMP_TYPE,
    },
    "ride_ends": {
        "ride_id": pa.int64(),
        "end_ts": _TIMESTAMP_TYPE,
        "landed_ts": _TIMESTAMP_TYPE,
    },
    "start_messages": _MESSAGE_SCHEMA,
    "end_messages": _MESSAGE_SCHEMA,
    "cities": {
        "city": pa.string(),
        "market": pa.string(),
        "utc_offset_mins": pa.int32(),
    },
}


def at(time: str, day: str = "2025-03-08") -> datetime:
    return datetime.fromisoformat(f"{day} {time}").replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_TIMESTAMP_TYPE) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def evaluate_column(
    spark: SparkSession, column: Column, data_type: str, values: Sequence
) -> list:
    """Evaluate ``column`` for each value, supplied in an input column named ``x``."""
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [value for (value,) in collect_rows(input_df.select(column))]


def assert_rows(result: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (result, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_hot_keys(
    spark: SparkSession, key: str, salt_counts: Sequence[tuple[int, int, int]]
) -> HotKeys:
    """Build ``HotKeys`` from key values and their salt bucket counts for starts and ends."""
    ddl = f"{key} bigint, _start_lanes int, _end_lanes int"
    return HotKeys(key, make_df(spark, ddl, salt_counts) if salt_counts else None)


def read_tables(folder: str) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(
            pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
        )
        for name, columns in TABLE_SCHEMAS.items()
    }


def write_tables(
    folder: Path, only: Iterable[str] = TABLE_SCHEMAS, **rows: Iterable[tuple]
) -> str:
    """Append one file to each input table in ``folder``. The file is empty if no rows are given."""
    for name in only:
        table = make_arrow_table(rows.pop(name, []), pa.schema(TABLE_SCHEMAS[name]))
        _write_file_atomically(folder / f"{name}.parquet", table)
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``result_df`` matches the DuckDB result of ``sql`` and return the row count."""
    expected = run_sql(sql, data_dir)
    assert sorted(result_df.columns) == sorted(expected.column_names)
    assert_rows(result_df, collect_rows(expected.select(result_df.columns)))
    return expected.num_rows


def delete_last_commit(checkpoint: Location) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint.path.removeprefix("file:")) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def unregister_tables(warehouse: Warehouse) -> None:
    """Drop catalog entries but keep data files, simulating a restart without a metastore."""
    for name in list_tables(warehouse.spark, warehouse.namespace):
        warehouse.spark.sql(f"DROP TABLE {warehouse.qualify(name)}")


class FileStreamInput(FileSource):
    def add(self, *rows: tuple) -> None:
        schema = to_arrow_schema(StructType.fromDDL(self.schema))
        _write_file_atomically(Path(self.location.path), make_arrow_table(rows, schema))


def _write_file_atomically(folder: Path, table: pa.Table) -> None:
    """Write a hidden file and rename it, so a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table, folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
