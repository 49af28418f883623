"""Tests for feed jobs with no SQL equivalent, and for the side outputs of other feed jobs."""

import gzip
import json
import zlib
from collections import Counter
from datetime import datetime

import pytest

from tests.odd_rides import BAD_START_PAYLOADS, messages, start_payload
from tests.support import assert_rows, at, read_tables, collect_rows, write_tables
from tripgauge.functions.times import MINUTE
from tripgauge.operators.messages import MALFORMED
from tripgauge.plans.feeds.ingest import (
    ingest_ride_ends,
    ingest_ride_starts,
    strict_ingest_gate,
)
from tripgauge.plans.feeds.load import approx_hot_partition_keys
from tripgauge.plans.feeds.payloads import decode_with_custom_decoder
from tripgauge.plans.feeds.publish import publish_ride_ends, publish_ride_starts
from tripgauge.plans.feeds.recovery import (
    redrive_quarantined_starts,
    replay_merge_starts,
)
from tripgauge.plans.feeds.stand_ins import generate_table_from_rules
from tripgauge.tables.catalog import read_table
from tripgauge.tables.warehouse import Warehouse

VALID_PAYLOAD = start_payload(1, at("10:00:00"), 12, "Alder")
INVALID_PAYLOADS = [
    (data, reason)
    for reason, payloads in BAD_START_PAYLOADS.items()
    for data in payloads
]


def read_output_table(spark, output_dir, table):
    return read_table(spark, Warehouse.open(spark, output_dir).qualify(table))


def assert_published(result_df, field_names, events):
    """Assert that each event's JSON payload holds its fields as typed values and as strings."""
    published_rows = collect_rows(result_df)
    assert_rows((row[2:] for row in published_rows), events)
    for key, payload, *values in published_rows:
        fields = {
            name: (
                f"{value:%Y-%m-%d %H:%M:%S.%f}"
                if isinstance(value, datetime)
                else value
            )
            for name, value in zip(field_names, values)
        }
        string_fields = {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        assert json.loads(payload) == fields | {"json": string_fields}
        assert key == (string_fields["ride_id"] or "none")


def test_publishes_each_start_once(spark, odd_dir):
    starts = read_tables(odd_dir)["ride_starts"]
    events = [
        (ts, ride_id, estimate, city) for ride_id, ts, estimate, city, _ in starts
    ]
    field_names = ["start_ts", "ride_id", "estimate_mins", "city"]
    assert_published(publish_ride_starts(spark, odd_dir), field_names, events)


def test_publishes_each_end_once_with_string_id(spark, odd_dir):
    ends = read_tables(odd_dir)["ride_ends"]
    events = [
        (ts, None if ride_id is None else str(ride_id)) for ride_id, ts, _ in ends
    ]
    assert_published(publish_ride_ends(spark, odd_dir), ["end_ts", "ride_id"], events)


def test_custom_decoder_matches_python_reference(spark, odd_dir):
    def decode(data):
        if data.startswith(b"\x1f\x8b"):
            try:
                return "gzip", gzip.decompress(data).decode()
            except (EOFError, OSError, UnicodeDecodeError, zlib.error):
                return "failed", None
        try:
            return "utf8", data.decode()
        except UnicodeDecodeError:
            return "latin1", data.decode("latin-1")

    expected = [
        (row[0], *decode(row[-1])) for row in read_tables(odd_dir)["start_messages"]
    ]
    assert_rows(decode_with_custom_decoder(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "feed, table", [("starts", "start_messages"), ("ends", "end_messages")]
)
def test_hot_partition_key_estimates_are_within_tolerance(
    spark, training_dir, feed, table
):
    exact_counts = Counter(row[2] for row in read_tables(training_dir)[table])
    total = exact_counts.total()
    report = collect_rows(
        approx_hot_partition_keys(spark, training_dir).where(f"feed = '{feed}'")
    )
    hot_keys = {key for key, count in exact_counts.items() if count >= total / 100}
    assert hot_keys and hot_keys <= {row[1] for row in report}
    for _, key, approx_count, feed_message_count in report:
        assert exact_counts[key] >= total / 200
        assert abs(approx_count - exact_counts[key]) <= total / 500
        assert feed_message_count == total


def test_synthetic_starts_follow_generation_rules(spark, odd_dir):
    tables = read_tables(odd_dir)
    cities = sorted(row[0] for row in tables["cities"])
    generated_df = generate_table_from_rules(spark, odd_dir)
    assert_rows(
        generated_df.drop("estimate_mins"),
        [
            (
                index,
                at("00:09:00", "2023-01-02") + index * 5 * MINUTE,
                cities[index % len(cities)],
            )
            for index in range(len(tables["ride_starts"]))
        ],
    )
    assert_rows(generated_df.select("estimate_mins").distinct(), zip(range(10, 16)))


@pytest.mark.parametrize(
    "job, feed, reasons",
    [
        (ingest_ride_starts, "starts", MALFORMED),
        (ingest_ride_ends, "ends", ["encoding"]),
    ],
)
def test_ingests_or_quarantines_each_message_once(
    spark, tmp_path, output_dir, job, feed, reasons
):
    def ingest(new_messages):
        data_dir = write_tables(
            tmp_path, start_messages=new_messages, end_messages=new_messages
        )
        return job(spark, data_dir, output_dir).count()

    rejected = [
        (data, reason) for data, reason in INVALID_PAYLOADS if reason in reasons
    ]
    assert ingest(messages(data for data, _ in INVALID_PAYLOADS)) == len(
        INVALID_PAYLOADS
    ) - len(rejected)
    assert (
        ingest(messages([VALID_PAYLOAD, VALID_PAYLOAD], first=100))
        == len(INVALID_PAYLOADS) - len(rejected) + 2
    )
    assert_rows(
        read_output_table(spark, output_dir, f"{feed}_quarantine").select(
            "data", "reason"
        ),
        rejected,
    )


def test_strict_ingest_writes_no_rows_from_failed_batch(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, start_messages=messages([VALID_PAYLOAD]))
    assert_rows(
        strict_ingest_gate(spark, data_dir, output_dir), [("odd", 1, 0, None, 1, False)]
    )
    write_tables(tmp_path, start_messages=messages([VALID_PAYLOAD], first=2))
    write_tables(
        tmp_path,
        start_messages=messages([INVALID_PAYLOADS[0][0], VALID_PAYLOAD], first=3),
    )
    assert_rows(
        strict_ingest_gate(spark, data_dir, output_dir), [("odd", 4, 1, 3, 2, True)]
    )
    assert_rows(
        read_output_table(spark, output_dir, "starts").select("sequence_no"), [(1,)]
    )


def test_replay_merge_is_idempotent(spark, tmp_path, output_dir):
    feed = messages(
        [VALID_PAYLOAD, VALID_PAYLOAD, *(data for data, _ in INVALID_PAYLOADS)]
    )
    data_dir = write_tables(tmp_path, start_messages=feed)
    for _ in range(2):
        merged_df = replay_merge_starts(spark, data_dir, output_dir)
        assert_rows(merged_df.select("ride_id", "inserted"), [(1, True)])
        assert_rows(
            read_output_table(spark, output_dir, "merge_quarantine").select(
                "data", "reason"
            ),
            INVALID_PAYLOADS,
        )


def test_redrives_only_recoverable_messages_exactly_once(spark, tmp_path, output_dir):
    # Deliberately malformed variants of the same start event.
    recoverable = [
        gzip.compress(VALID_PAYLOAD),
        VALID_PAYLOAD.replace(b"Al", b"\xc4l"),
        VALID_PAYLOAD.replace(b"12", b'"12"'),
    ]
    unrecoverable = [
        gzip.compress(VALID_PAYLOAD)[:-3],
        gzip.compress(b"[]"),
        VALID_PAYLOAD.replace(b"12", b"1.5"),
    ]
    event = at("10:00:00"), 1, 12
    expected = [
        (1, *event, "Alder", "encoding", "gzip"),
        (2, *event, "Älder", "encoding", "latin1"),
        (3, *event, "Alder", "field_type", "utf8"),
    ]
    for feed in (
        messages(recoverable),
        messages([*unrecoverable, VALID_PAYLOAD, VALID_PAYLOAD[:-1]], first=4),
    ):
        data_dir = write_tables(tmp_path, start_messages=feed)
        assert_rows(redrive_quarantined_starts(spark, data_dir, output_dir), expected)
