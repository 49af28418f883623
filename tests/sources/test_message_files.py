import pyarrow.parquet as pq
from pyspark.sql.functions import col, sha2, spark_partition_id

from tripgauge.sources.feeds import Feed, publish_messages
from tripgauge.sources.files import FileSource
from tripgauge.storage import Location
from tripgauge.streaming.queries import await_all


def test_published_file_is_splittable_across_tasks(spark, tmp_path):
    base_dir = Location(spark, str(tmp_path))
    input_df = spark.range(50_000).withColumn(
        "noise", sha2(col("id").cast("string"), 512)
    )
    input_df.coalesce(1).write.parquet((base_dir / "rows").path)
    stream_df = FileSource(base_dir / "rows", "id bigint, noise string").stream()
    feed = Feed.files(base_dir / "messages")
    await_all([publish_messages(stream_df, "id", feed, base_dir / "checkpoint")])

    file_metadata = map(pq.read_metadata, (tmp_path / "messages").glob("*.parquet"))
    assert max(metadata.num_row_groups for metadata in file_metadata) >= 4
    assert feed.read().select(spark_partition_id()).distinct().count() >= 4
    assert feed.read().count() == 50_000
    assert spark.conf.get("parquet.block.size", None) is None
