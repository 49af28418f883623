"""Message skew reports for shards and partition keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, struct

from tripgauge.functions.times import HOUR, floor_time
from tripgauge.operators.frequent import find_frequent_values
from tripgauge.plans.feeds.ingest import union_feeds
from tripgauge.plans.inputs import RideInputs

# Midpoint between 1% (overloads a shard) and 0.5% (safe). The margin far exceeds the sketch error.
MIN_REPORTED_SHARE = 0.0075


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly messages, bytes and top key per shard to detect producers with a constant key.

    ``feed_share`` is the shard's fraction of the feed's messages in that hour.
    """
    hour = floor_time("arrival_ts", HOUR).alias("arrival_hour")
    per_key = (
        _read_messages(spark, data_dir)
        .groupBy("feed", "shard", hour, "partition_key")
        .agg(count("*").alias("key_messages"), F.sum(length("data")).alias("key_bytes"))
    )
    top_key_order = struct(-col("key_messages"), "partition_key")
    per_shard = per_key.groupBy("feed", "shard", "arrival_hour").agg(
        F.sum("key_messages").alias("messages"),
        F.sum("key_bytes").alias("data_bytes"),
        count("*").alias("distinct_keys"),
        min_by("partition_key", top_key_order).alias("top_key"),
        F.max("key_messages").alias("top_key_messages"),
    )
    feed_messages = F.sum("messages").over(Window.partitionBy("feed", "arrival_hour"))
    return per_shard.withColumn("feed_share", col("messages") / feed_messages)


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partition keys with at least 1% of a feed's messages, using a single-pass sketch.

    The error in ``messages`` is under 0.1% of the feed. Keys somewhat below 1% may be included.
    """
    hot_keys = find_frequent_values(
        _read_messages(spark, data_dir),
        "partition_key",
        MIN_REPORTED_SHARE,
        by=["feed"],
    )
    return hot_keys.withColumnsRenamed(
        {"estimate": "messages", "total": "feed_messages"}
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(
        RideInputs(spark, data_dir), lambda event_format, feed: feed.read()
    )
