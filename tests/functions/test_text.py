"""Tests for text decoding and normalisation. The invalid byte sequences are synthetic test data."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import evaluate_column, make_df
from tripgauge.functions.text import (
    MAX_FOLDER_NAME_LENGTH,
    decode_any,
    decode_text,
    normalise_name,
    to_folder_name,
    try_decode_text,
)


def decode_utf8_or_none(data):
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.binary(max_size=5) | st.text(max_size=5).map(str.encode), min_size=30)
)
def test_try_decode_text_matches_python_utf8_decoder(spark, payloads):
    payloads = [*payloads, b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    actual = evaluate_column(spark, try_decode_text("x"), "binary", payloads)
    assert actual == [decode_utf8_or_none(data) for data in payloads]


def test_strict_decoding_fails_on_invalid_bytes(spark):
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        make_df(spark, "data binary", [(b"\xff",)]).select(
            decode_text("data")
        ).collect()


def test_decode_any_detects_codec(spark):
    long_text = "é" * 200_000
    compressed = gzip.compress(long_text.encode())
    cases = {
        compressed: ("gzip", long_text),
        compressed[:-4]: ("failed", None),
        compressed[:-8] + bytes(8): ("failed", None),
        gzip.compress(b"\xff"): ("failed", None),
        b"\x1f\x8b": ("failed", None),
        b"\x1f": ("utf8", "\x1f"),
        b"": ("utf8", ""),
        " é ".encode(): ("utf8", " é "),
        b"\xe9\x80": ("latin1", "é\x80"),
    }
    actual = evaluate_column(spark, decode_any("x"), "binary", list(cases))
    assert [(value["codec"], value["text"]) for value in actual] == list(cases.values())


def test_normalise_name_changes_only_case_and_spaces(spark):
    names = ["  São   VIRELDO ", "a\tb", "ЗОРВ", ""]
    assert evaluate_column(spark, normalise_name("x"), "string", names) == [
        "são vireldo",
        "a\tb",
        "зорв",
        "",
    ]


def test_folder_names_are_length_limited_path_safe_and_non_empty(spark):
    names = evaluate_column(
        spark, to_folder_name("x"), "string", ["Alder", "", "a/b=c*%", "Ж" * 500]
    )
    assert names[0] == "Alder"
    for name in names:
        assert 0 < len(name) <= MAX_FOLDER_NAME_LENGTH
        assert name.isascii() and not set(name) & set("/=*%")
