"""Tests for message encoding and parsing. All malformed payloads are synthetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from tests.odd_rides import BAD_START_PAYLOADS
from tests.support import assert_rows, at, make_df, get_executed_plan, collect_rows
from tripgauge.operators.messages import (
    MALFORMED,
    MALFORMED_ERROR,
    decode_messages,
    encode_messages,
    flatten,
    list_fields,
    parse_messages,
)

RECORD_SCHEMA = "start_ts timestamp, ride_id bigint, estimate_mins int, city string"

records = st.tuples(
    st.none() | st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.text(),
)


def messages(spark, *payloads):
    return make_df(spark, "data binary", [(payload,) for payload in payloads])


def parse(df, **options):
    return parse_messages(df, StructType.fromDDL(RECORD_SCHEMA), **options)


@settings(max_examples=8, deadline=None)
@given(st.lists(records, min_size=20))
def test_encode_and_parse_round_trip(spark, rows):
    encoded_df = encode_messages(
        make_df(spark, RECORD_SCHEMA, rows), "ride_id", repeat_as="json"
    )
    assert_rows(
        flatten(parse(encoded_df), "record", "reason"), [(*row, None) for row in rows]
    )


def test_invalid_payloads_are_tagged_with_failure_reason(spark):
    expected = [
        (payload, reason)
        for reason, payloads in BAD_START_PAYLOADS.items()
        for payload in payloads
    ]
    parsed_df = parse(messages(spark, *(payload for payload, _ in expected)))
    assert_rows(parsed_df.select("data", "reason"), expected)


def test_truncated_payloads_parse_to_all_null_fields(spark):
    payload = (
        b'{"ride_id": 1, "estimate_mins": "x", "city": "A", "json": {"a": [1, {}]}}'
    )
    parsed_df = parse(
        messages(spark, *(payload[:length] for length in range(1, len(payload))))
    )
    assert set(collect_rows(flatten(parsed_df, "record", "reason"))) == {
        (*[None] * 4, "not_object")
    }


def test_reports_type_mismatches_and_keeps_valid_fields(spark):
    payload = (
        b'{"ride_id": "7", "estimate_mins": [1, {}], "start_ts": "2025-03-08 10:00:00"}'
    )
    parsed_df = flatten(parse(messages(spark, payload)), "record", "bad_fields")
    assert_rows(
        parsed_df, [(at("10:00:00"), None, None, None, "estimate_mins,ride_id")]
    )


def test_quoted_integers_can_be_recovered(spark):
    payloads = (
        b'{"ride_id": " 7"}',
        b'{"ride_id": 8}',
        b'{"ride_id": "7.0"}',
        b'{"ride_id": 1e2}',
    )
    parsed_df = parse(messages(spark, *payloads), quoted_integers=True)
    expected = [(7, True), (8, False), (None, False), (None, False)]
    assert_rows(parsed_df.select("record.ride_id", "recovered"), expected)


@pytest.mark.parametrize("reason", MALFORMED)
def test_strict_parsing_fails_even_if_no_field_is_read(spark, reason):
    parsed_df = parse(
        messages(spark, b"{}", BAD_START_PAYLOADS[reason][0]), strict=True
    )
    with pytest.raises(Exception, match=f"{MALFORMED_ERROR}: {reason}"):
        parsed_df.count()


def test_strict_parsing_allows_blank_messages(spark):
    assert parse(messages(spark, b"", b" ", b"{}"), strict=True).count() == 3


def test_supports_python_udf_decoder(spark):
    utf16_decoder = udf(lambda payload: bytes(payload).decode("utf-16"), "string")
    messages_df = messages(spark, '{"city": "Ülm"}'.encode("utf-16"))
    assert decode_messages(messages_df, utf16_decoder).first().text == '{"city": "Ülm"}'
    assert parse(messages_df, decoder=utf16_decoder).first().record.city == "Ülm"


def test_default_decoder_does_not_use_python_udf(spark):
    assert "Python" not in get_executed_plan(parse(messages(spark, b"{}")))


def test_list_fields_returns_names_and_json_types(spark):
    payload = rb'{"a": "1", "b": -1.5, "c": true, "d": null, "e": [], "f:\"": {"x": "y"}, "a": "",'
    payload += rb' "g" : "true", "h": "{", "i": "", "j": "k:"}'
    fields_df = list_fields(messages(spark, payload, b"[1]", b'{"cut": 1', b"{}"))
    non_string_fields = [
        ("b", "number"),
        ("c", "boolean"),
        ("d", "null"),
        ("e", "array"),
        ('f:"', "object"),
    ]
    expected = non_string_fields + [(name, "string") for name in "aghij"]
    assert_rows(fields_df.select("field_name", "json_type"), expected)
