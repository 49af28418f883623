"""Test that daily jobs scale their join partition count with the number of events."""

import re

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.plans.test_against_sql import SQL_BY_JOB, job_name
from tests.plans.test_bias_tables import append_rides
from tests.support import assert_matches_sql
from tripgauge.operators import skew
from tripgauge.plans.bias import incremental
from tripgauge.plans.features import streams

DAILY_JOBS = [
    incremental.incremental_paired_rides,
    incremental.incremental_window_bias,
    incremental.latest_bias_snapshots,
    streams.stream_decayed_bias,
]


@pytest.mark.parametrize("job", DAILY_JOBS, ids=job_name)
def test_join_partition_count_scales_with_event_count(
    spark, tmp_path, monkeypatch, job
):
    partitionings = set()
    original_stop = StreamingQuery.stop

    def record_partitioning_and_stop(query):
        plan = query._jsq.explainInternal(False)
        partitionings.update(
            re.findall(r"hashpartitioning\(\w*ride_id#\w+, (\d+)\), (\w+)", plan)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_partitioning_and_stop)
    monkeypatch.setattr(skew, "_ROWS_PER_SORT", 10)
    rides = [(n, "Alder", 10, "10:00:00", f"10:{n:02}:00") for n in range(1, 46)]
    data_dir = append_rides(tmp_path, rides)
    assert assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir) > 0
    assert partitionings == {("9", "REPARTITION_BY_NUM")}
