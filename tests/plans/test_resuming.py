"""Two incremental runs in the same output directory must match a single run over all rows."""

import pytest

from tests.plans.test_against_sql import SQL_BY_JOB, job_name
from tests.support import (
    assert_matches_sql,
    at,
    unregister_tables,
    read_tables,
    write_tables,
)
from tripgauge.plans.bias import corrections, incremental, refresh
from tripgauge.plans.features import streams as feature_streams
from tripgauge.plans.feeds import ingest, payloads, publish
from tripgauge.plans.quality import rules
from tripgauge.plans.quality import streams as quality_streams
from tripgauge.tables.warehouse import Warehouse


def every_other_row(name, rows, half):
    return rows[half::2]


def by_landing_day(name, rows, half):
    midnight = at("00:00:00", "2025-03-09")
    return [
        row
        for row in rows
        if name.startswith("ride_") and (row[-1] >= midnight) == half
    ]


@pytest.mark.parametrize(
    "job, split",
    [
        (feature_streams.stream_decayed_bias, every_other_row),
        (payloads.quarantine_bad_messages, every_other_row),
        (rules.expectation_counts_per_refresh, every_other_row),
        (corrections.window_bias_upsert, every_other_row),
        (incremental.incremental_paired_rides, every_other_row),
        (publish.continuous_feed_roundtrip, every_other_row),
        (quality_streams.stream_dedup_starts, by_landing_day),
        (incremental.latest_bias_snapshots, by_landing_day),
    ],
    ids=job_name,
)
def test_incremental_runs_match_single_run(
    spark, odd_dir, tmp_path, output_dir, job, split
):
    for half in (0, 1):
        unregister_tables(Warehouse.open(spark, output_dir))
        tables = {
            name: split(name, rows, half) for name, rows in read_tables(odd_dir).items()
        }
        result_df = job(spark, write_tables(tmp_path, **tables), output_dir)
    assert_matches_sql(result_df, SQL_BY_JOB[job], odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        refresh.stream_paired_rides,
        ingest.ingest_ride_starts,
        payloads.quarantine_bad_messages,
        publish.publish_ride_ends,
        rules.warn_on_raw_starts,
        quality_streams.stream_dedup_starts,
        quality_streams.stream_unfinished_rides,
        feature_streams.approx_distinct_rides,
    ],
    ids=job_name,
)
def test_rejects_changed_input_path(spark, tmp_path, output_dir, job):
    assert job(spark, write_tables(tmp_path / "here"), output_dir).isEmpty()
    with pytest.raises(ValueError, match="reset it to read"):
        job(spark, write_tables(tmp_path / "there"), output_dir)
