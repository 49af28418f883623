"""Test the pipeline of derived bias tables against hand-calculated results."""

from contextlib import closing
from dataclasses import replace

import pytest

from tests.odd_rides import LANDED_AT, end_payload, messages, start_payload
from tests.support import (
    assert_rows,
    at,
    unregister_tables,
    collect_rows,
    run_sql,
    write_tables,
)
from tripgauge.functions.times import SECOND
from tripgauge.plans.bias import sql
from tripgauge.plans.bias.batch import latest_bias_batch, window_bias_backfill
from tripgauge.plans.bias.corrections import (
    backfill_then_follow_feeds,
    window_bias_upsert,
)
from tripgauge.plans.bias.end_to_end import (
    FeaturePipeline,
    continuous_bias_refresh,
    messages_to_bias_features,
)
from tripgauge.plans.bias.refresh import refresh_rule_report, table_catalog
from tripgauge.plans.bias.tables import BiasTables
from tripgauge.plans.feeds.ingest import ENDS, STARTS, Ingest, create_ingests
from tripgauge.plans.feeds.publish import publish_ride_ends, publish_ride_starts
from tripgauge.plans.feeds.recovery import ingest_replay_from_start
from tripgauge.plans.inputs import RideInputs
from tripgauge.sources.feeds import Feed
from tripgauge.streaming.queries import process_available_input
from tripgauge.streaming.rule_counts import rule_counts
from tripgauge.tables.catalog import FEATURE_KEYS_PROPERTY, describe_table
from tripgauge.tables.warehouse import Warehouse

# (ride_id, city, estimate, start, end)
MORNING_RIDES = [
    (1, "Alder", 12, "10:00:00", "10:10:00"),
    (2, "Alder", 10, "10:00:00", "10:15:00"),
    (3, "Birch", 15, "10:00:00", "11:00:00"),
    (4, None, 10, "10:00:00", "10:10:00"),
    (5, "Birch", 10, "10:00:00", "09:59:00"),
    (6, "Birch", 999, "10:00:00", "10:10:00"),
]
AFTERNOON_RIDES = [(7, "Cedar", 5, "14:00:00", "14:05:00")]

ALDER_WINDOWS = [
    (
        "Alder",
        at(f"10:{minute}:00"),
        2.0 if minute <= 15 else -1.5 if minute <= 40 else -5.0,
    )
    for minute in range(11, 46)
]
BIRCH_WINDOWS = [("Birch", at(f"11:{minute:02}:00"), -45.0) for minute in range(1, 31)]


def append_rides(folder, rides):
    """Append the rides to the raw tables and the feeds."""
    starts = [
        (ride_id, at(start), estimate, city)
        for ride_id, city, estimate, start, _ in rides
    ]
    ends = [(ride[0], at(ride[-1])) for ride in rides]
    return write_tables(
        folder,
        ride_starts=[(*start, LANDED_AT) for start in starts],
        ride_ends=[(*end, LANDED_AT) for end in ends],
        start_messages=messages(
            (start_payload(*start) for start in starts), first=rides[0][0]
        ),
        end_messages=messages((end_payload(*end) for end in ends), first=rides[0][0]),
    )


def test_batch_latest_bias_includes_open_windows(spark, tmp_path):
    latest = latest_bias_batch(
        spark, append_rides(tmp_path, MORNING_RIDES + AFTERNOON_RIDES)
    )
    assert_rows(latest, [("Alder", -5.0), ("Birch", -45.0), ("Cedar", 0.0)])


def test_incremental_refresh_processes_only_new_rides(spark, tmp_path, warehouse):
    inputs = RideInputs(spark, append_rides(tmp_path, MORNING_RIDES))
    tables = BiasTables(warehouse, inputs.starts, inputs.ends)
    tables.refresh()
    assert_rows(tables["latest_bias"].read(), [("Alder", -5.0)])

    files = {name: table.read().inputFiles() for name, table in tables.tables.items()}
    tables.refresh()
    assert {
        name: table.read().inputFiles() for name, table in tables.tables.items()
    } == files

    append_rides(tmp_path, AFTERNOON_RIDES)
    tables.refresh()
    assert_rows(
        tables["window_bias"].read().drop("rides"), ALDER_WINDOWS + BIRCH_WINDOWS
    )
    assert_rows(tables["latest_bias"].read(), [("Alder", -5.0), ("Birch", -45.0)])
    assert [
        row
        for table in tables.tables.values()
        for row in collect_rows(rule_counts(table))
    ] == [
        ("null_columns", 7, 1),
        ("timestamps_in_order", 6, 1),
        ("valid_ride_length", 5, 0),
        ("reasonable_difference", 5, 1),
        ("null_value", 65, 0),
    ]
    unregister_tables(warehouse)
    report = refresh_rule_report(spark, str(tmp_path), warehouse.root.path, refreshes=0)
    assert_rows(report.selectExpr("checked - failed - stored_rows"), [(0,)] * 5)


def test_messages_update_registered_features_after_restart(spark, tmp_path, output_dir):
    data_dir = append_rides(tmp_path, MORNING_RIDES)
    assert_rows(messages_to_bias_features(spark, data_dir, output_dir), ALDER_WINDOWS)
    warehouse = Warehouse.open(spark, output_dir)
    unregister_tables(warehouse)
    append_rides(tmp_path, AFTERNOON_RIDES)
    features = messages_to_bias_features(spark, data_dir, output_dir)
    assert_rows(features, ALDER_WINDOWS + BIRCH_WINDOWS)

    assert spark.table(warehouse.qualify("starts")).count() == len(
        MORNING_RIDES + AFTERNOON_RIDES
    )
    properties = describe_table(spark, warehouse.qualify("window_bias")).properties
    assert properties[FEATURE_KEYS_PROPERTY] == "city,window_end"


def test_feed_replay_does_not_duplicate_downstream_rows(spark, tmp_path, output_dir):
    data_dir = append_rides(tmp_path, MORNING_RIDES)
    messages_to_bias_features(spark, data_dir, output_dir)
    ingest_replay_from_start(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="reset it to read"):
        messages_to_bias_features(spark, data_dir, output_dir)

    features = messages_to_bias_features(spark, data_dir, output_dir, full_refresh=True)
    assert_rows(features, ALDER_WINDOWS)
    assert spark.table(Warehouse.open(spark, output_dir).qualify("errors")).count() == 3


def test_published_rides_join_only_when_quoted_ids_are_parsed(
    spark, tmp_path, warehouse
):
    data_dir = append_rides(tmp_path, MORNING_RIDES)
    start_feed, end_feed = (
        Feed.files(warehouse.root / name) for name in ("sent_1", "sent_2")
    )
    publish_ride_starts(spark, data_dir, feed=start_feed)
    publish_ride_ends(spark, data_dir, feed=end_feed)
    assert_rows(
        ENDS.parse(end_feed.read()).select("record.ride_id").distinct(), [(None,)]
    )

    end_ingest = Ingest(warehouse, replace(ENDS, quoted_integers=True), end_feed)
    pipeline = FeaturePipeline(Ingest(warehouse, STARTS, start_feed), end_ingest)
    pipeline.refresh()
    assert_rows(pipeline.features.read().drop("rides"), ALDER_WINDOWS)


def test_gold_table_updates_in_same_trigger_as_ingestion(spark, tmp_path, warehouse):
    ingests = create_ingests(
        RideInputs(spark, append_rides(tmp_path, MORNING_RIDES)), warehouse
    )
    pipeline = FeaturePipeline(*ingests)
    week_before = at("10:00:00", "2025-03-01")
    starts = [
        start_payload(7, at("14:00:00"), 5, "Cedar"),
        start_payload(8, week_before, 5, "Elm"),
    ]
    ends = [end_payload(7, at("14:05:00")), end_payload(8, week_before + 60 * SECOND)]
    write_tables(tmp_path, start_messages=messages(starts, first=7))
    with closing(pipeline.updates(every=5 * SECOND)) as updates:
        assert_rows(next(updates), [("Alder", -5.0)])
        write_tables(
            tmp_path, end_messages=messages(ends, first=7), only=["end_messages"]
        )
        assert_rows(next(updates), [("Alder", -5.0), ("Birch", -45.0)])
    assert not spark.streams.active
    # The join includes both the ride that arrived a week late and the one ending before its start.
    assert_rows(
        rule_counts(pipeline.derived["epochs"]), [("timestamps_in_order", 7, 1)]
    )


def test_continuous_refresh_stops_after_processing_available_input(spark, tmp_path):
    gold = continuous_bias_refresh(
        spark, append_rides(tmp_path, MORNING_RIDES + AFTERNOON_RIDES)
    )
    assert_rows(gold, [("Alder", -5.0), ("Birch", -45.0)])
    assert not spark.streams.active


def test_continuous_refresh_can_run_until_queries_are_stopped(
    spark, tmp_path, monkeypatch
):
    original_refresh = BiasTables.refresh
    pending_batches = [AFTERNOON_RIDES]

    def refresh_then_append_or_stop(tables):
        original_refresh(tables)
        if pending_batches:
            append_rides(tmp_path, pending_batches.pop())
            for query in spark.streams.active:
                process_available_input(query)
        else:
            for query in spark.streams.active:
                query.stop()

    monkeypatch.setattr(BiasTables, "refresh", refresh_then_append_or_stop)
    gold = continuous_bias_refresh(
        spark, append_rides(tmp_path, MORNING_RIDES), forever=True, every=SECOND
    )
    assert_rows(gold, [("Alder", -5.0), ("Birch", -45.0)])
    assert not spark.streams.active


def test_catalog_lists_all_six_tables(spark, odd_dir):
    catalog_df = table_catalog(spark, odd_dir)
    table_specs = [
        ("paired", "bronze", "city", sql.COMPLETE_PAIRS),
        ("epochs", "silver", None, sql.RIDE_EPOCHS),
        ("durations", "silver", None, sql.RIDE_DURATIONS),
        ("errors", "silver", None, sql.RIDE_ERRORS),
        ("window_bias", "silver", None, sql.CLOSED_WINDOWS),
        ("latest_bias", "gold", None, sql.LATEST_CLOSED_BIAS),
    ]
    expected = [
        (*metadata, run_sql(query, odd_dir).num_rows)
        for *metadata, query in table_specs
    ]
    assert_rows(catalog_df.drop("table_comment"), expected)
    assert all(
        comment for (comment,) in collect_rows(catalog_df.select("table_comment"))
    )


@pytest.mark.parametrize("job", [window_bias_backfill, window_bias_upsert])
def test_rerun_is_idempotent(spark, tmp_path, output_dir, job):
    data_dir = append_rides(tmp_path, MORNING_RIDES)
    first_run = collect_rows(job(spark, data_dir, output_dir))
    assert sum(row[2] for row in first_run) == 3 * 30
    assert_rows(job(spark, data_dir, output_dir), first_run)


def test_resumed_upsert_merges_new_rows_regardless_of_ingestion_time(
    spark, tmp_path, output_dir
):
    window_bias_upsert(spark, append_rides(tmp_path, MORNING_RIDES[:1]), output_dir)
    merged = window_bias_upsert(
        spark, append_rides(tmp_path, MORNING_RIDES[1:]), output_dir
    )
    assert_rows(
        merged.select("city", "window_end", "bias"), ALDER_WINDOWS + BIRCH_WINDOWS
    )


def test_ride_in_both_backfill_and_feed_is_deduplicated_after_restart(
    spark, tmp_path, output_dir
):
    append_rides(tmp_path, MORNING_RIDES[:1])
    data_dir = write_tables(
        tmp_path, ride_starts=[(2, at("10:00:00"), 10, "Alder", LANDED_AT)]
    )
    backfill_then_follow_feeds(spark, data_dir, output_dir)
    ends = [end_payload(1, at("10:10:00")), end_payload(2, at("10:15:00"))]
    write_tables(tmp_path, end_messages=messages(ends, first=2))
    windows = backfill_then_follow_feeds(spark, data_dir, output_dir)
    assert_rows(windows.select("city", "window_end", "bias"), ALDER_WINDOWS)
    assert_rows(windows.selectExpr("sum(rides)", "sum(bridged_rides)"), [(60, 30)])


def test_rejects_invalid_stored_table_configurations(spark, tmp_path, warehouse):
    inputs = RideInputs(spark, append_rides(tmp_path, MORNING_RIDES))
    args = warehouse, inputs.starts, inputs.ends
    with pytest.raises(ValueError, match="unknown tables"):
        BiasTables(*args, stored=["platinum"])
    with pytest.raises(ValueError, match="must be stored too"):
        BiasTables(*args, stored=["window_bias"])
    BiasTables(*args, stored=["errors"]).refresh()
    with pytest.raises(ValueError, match="reset it to read"):
        BiasTables(*args, stored=["durations", "errors"]).refresh()
