"""Session setup and the shared folder that holds intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripgauge.storage import Location

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike Spark's default timestamp type, this one has statistics, which enable file skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # This is also the minimum split size, and even 1 MB of compressed JSON is expensive to parse.
    "spark.sql.files.openCostInBytes": "1m",
    # The default cache is too small to retain one refresh's generated classes for the next.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column doubles the time needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tripgauge", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_DEFAULTS | (config or {})).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder, because executors on
    other machines could not read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripgauge-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_scratch_dir(spark: SparkSession) -> Location:
    """A name in the shared folder that no other run uses."""
    return get_shared_checkpoint_dir(spark) / f"tripgauge_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, for results that several branches read.

    The files outlive any executor, and their real size lets Spark decide whether a later join
    may broadcast them.
    """
    path = new_scratch_dir(df.sparkSession).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_report_df(spark: SparkSession, rows: Sequence[dict], ddl: str) -> DataFrame:
    """Create a small report DataFrame via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
