"""Data quality rule counts for each micro-batch, stored alongside the validated table.

Each micro-batch has one small file, so retries are not double-counted. Counts are read from the
query progress after the rows are committed, so a crash between the two steps leaves the last batch
without a file. The next refresh detects this and writes totals that supersede all earlier files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tripgauge.operators.quality import METRIC_PREFIX
from tripgauge.storage import Location
from tripgauge.tables.table import Table

_SCHEMA = (
    "batch_id bigint, is_total boolean, rule_name string, checked bigint, failed bigint"
)


def rule_counts(table: Table) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts per rule since the table was last reset."""
    counts_df = table.spark.read.json(_folder(table).make_folder().path, _SCHEMA)
    last_total_id = F.max(when(col("is_total"), col("batch_id")).otherwise(0))
    return (
        counts_df.withColumn(
            "last_total", last_total_id.over(Window.partitionBy("rule_name"))
        )
        .where("batch_id >= last_total")
        .groupBy("rule_name")
        .agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    )


def is_missing_counts(table: Table) -> bool:
    """Return whether the last micro-batch started by the table's query has no stored counts."""
    last_id = _last_batch_id(table)
    return last_id >= 0 and not _counts_file(table, last_id).exists()


def record_progress(table: Table, query: StreamingQuery) -> None:
    last_id = _last_batch_id(table)
    # A trigger with no input reports progress under the next batch ID.
    for progress in (
        progress for progress in query.recentProgress if progress.batchId <= last_id
    ):
        records = [
            {"rule_name": name.removeprefix(METRIC_PREFIX)} | row.asDict()
            for name, row in progress.observedMetrics.items()
            if name.startswith(METRIC_PREFIX)
        ]
        _write_counts(table, progress.batchId, records, is_total=False)


def record_totals(table: Table, totals: DataFrame) -> None:
    """Store cumulative counts for all micro-batches so far, with one row per rule."""
    records = [
        row.asDict()
        for row in totals.select("rule_name", "checked", "failed").collect()
    ]
    _write_counts(table, _last_batch_id(table), records, is_total=True)


def _write_counts(
    table: Table, batch_id: int, records: list[dict], is_total: bool
) -> None:
    metadata = {"batch_id": batch_id, "is_total": is_total}
    _counts_file(table, batch_id).write_once(
        "\n".join(json.dumps(metadata | r) for r in records)
    )


def _last_batch_id(table: Table) -> int:
    """Return the last started batch ID, or -1. Spark purges old offsets, so listing is cheap."""
    return max(
        (int(file.name) for file in table.checkpoint.glob("offsets/[0-9]*")), default=-1
    )


def _counts_file(table: Table, batch_id: int) -> Location:
    return _folder(table) / f"batch_{batch_id}.json"


def _folder(table: Table) -> Location:
    return table.folder / "rule_counts"
