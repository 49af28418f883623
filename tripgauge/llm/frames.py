"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tripgauge.session import new_scratch_dir

ROW_KEY = ["key_id", "key_hash"]
ROW_KEY_DDL = "key_id bigint, key_hash int"

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    return matches(text, f"{WORD_CHAR_PATTERN}+")


def row_key(*extra_cols: Column | str) -> list[Column]:
    """Build a two-column key that identifies a document even if ``doc_id`` is null or duplicated.

    Rows with the same ``doc_id``, ``text`` and ``extra_cols`` values get the same key.
    """
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, xxhash64("text")).alias("key_id"),
        F.hash(doc_id, "text", *extra_cols).alias("key_hash"),
    ]


def keyed(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Add the row key and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(*extra_cols), struct("*").alias("row"))


def filter_by_row_keys(keyed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join the output of `keyed` with ``keys_df`` and restore the original columns."""
    return keyed_df.join(keys_df.select(*ROW_KEY), ROW_KEY, "left_semi").select("row.*")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a compact table in the shared folder, which outlives executors."""
    path = new_scratch_dir(df.sparkSession).path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffle_files(spark: SparkSession) -> None:
    """Free the shuffle files of completed jobs between the steps of a shuffle-heavy pipeline.

    Spark deletes shuffle files after garbage collection, which it only triggers every 30 minutes.
    """
    spark._jvm.System.gc()


def task_count(n_items: int, items_per_task: int) -> int:
    return max(1, math.ceil(n_items / items_per_task))
