"""Tests for payload encoding and parsing. The malformed JSON is synthetic test data."""

import json
from itertools import product

import pytest
from pyspark.sql.types import LongType, MapType, StringType, StructType

from tests.support import at, evaluate_column, make_df
from tripgauge.functions.payloads import (
    encode_json,
    to_string_map,
    parse_integer,
    parse_json,
)


def test_encode_json_preserves_nulls_and_microseconds(spark):
    df = make_df(
        spark,
        "time timestamp, id int, name string",
        [(at("10:00:00.000001"), None, "é")],
    )
    encoded = df.select(encode_json(*df.columns)).first()[0]
    assert json.loads(encoded) == {
        "time": "2025-03-08 10:00:00.000001",
        "id": None,
        "name": "é",
    }


def test_to_string_map_casts_values_to_strings(spark):
    df = make_df(spark, "id bigint, name string, share double", [(2**40, None, 0.5)])
    string_map = df.select(to_string_map(*df.columns)).first()[0]
    assert string_map == {"id": str(2**40), "name": None, "share": "0.5"}


def test_parse_json_accepts_exactly_one_object(spark):
    cases = {
        ' {"k": 7, "other": {"k": 8}} ': {"k": 7},
        '{"k": "7"}': {"k": None},
        '{"k": 7.0}': {"k": None},
        '{"K": 7}': {"k": None},
        '{"k": 7} trailing': None,
        '{"k": 7}, {"k": 8}': None,
        '{"k": 7}]': None,
        "{'k': 7}": None,
        "": None,
    }
    parsed = parse_json("x", StructType.fromDDL("k int"))
    assert evaluate_column(spark, parsed, "string", list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    "schema", [StructType().add("k", "long"), MapType(StringType(), StringType())]
)
def test_parse_json_matches_python_on_spliced_payloads(spark, schema):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = ['{"k":7,"s":"a\\"}"}', '[{"k":1},{"k":{}},null] x', '{"k":[1,{}]} ']
    payloads.append('[{},{"_seal":""}]')
    prefixes = {
        payload[:offset] for payload in payloads for offset in range(len(payload) + 1)
    }
    suffixes = {
        payload[offset:] for payload in payloads for offset in range(len(payload) + 1)
    }
    texts = sorted(map("".join, product(prefixes, suffixes)))
    accepted = evaluate_column(
        spark, parse_json("x", schema).isNotNull(), "string", texts
    )
    assert [
        text
        for text, is_accepted in zip(texts, accepted)
        if is_accepted != is_json_object(text)
    ] == []


def test_parse_integer_accepts_only_in_range_integers(spark):
    cases = {" +12 ": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.0", "1e3", "1 2", "\t1", "٣", "-", ""])
    actual = evaluate_column(
        spark, parse_integer("x", LongType()), "string", list(cases)
    )
    assert actual == list(cases.values())
