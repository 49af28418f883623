"""Serialization of rows to and from keyed JSON messages, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    assert_true,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    map_keys,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tripgauge.functions.columns import ColumnOrName, as_column
from tripgauge.functions.payloads import (
    encode_json,
    json_type,
    parse_tagged_fields,
    to_string_map,
    parse_integer,
    parse_json,
)
from tripgauge.functions.predicates import all_present
from tripgauge.functions.text import try_decode_text
from tripgauge.functions.times import parse_iso_timestamp, format_utc_timestamp

Decoder = Callable[[Column], Column]

# Payload rejection reasons, in the order they are checked.
ENCODING = "encoding"
BLANK = "blank"
NOT_OBJECT = "not_object"
FIELD_TYPE = "field_type"

# A blank payload is treated as an empty record, not a malformed one.
MALFORMED = (ENCODING, NOT_OBJECT, FIELD_TYPE)
MALFORMED_ERROR = "malformed message"


def flatten(df: DataFrame, struct_column: str, *keep_cols: ColumnOrName) -> DataFrame:
    """Promote a struct's fields to top-level columns and drop all others except ``keep_cols``."""
    return df.select(f"{struct_column}.*", *keep_cols)


def encode_messages(
    df: DataFrame, key: ColumnOrName, repeat_as: str | None = None
) -> DataFrame:
    """Serialize each row to a message with a ``partition_key`` and UTF-8 JSON in ``data``.

    ``repeat_as`` names an extra object containing every field as a string, for consumers that need
    an untyped view of the record.
    """
    fields = [
        (
            format_utc_timestamp(field.name).alias(field.name)
            if _is_time(field)
            else field.name
        )
        for field in df.schema
    ]
    extra_fields = [to_string_map(*df.columns).alias(repeat_as)] if repeat_as else []
    return df.select(as_column(key).cast("string").alias("_key"), *fields).select(
        col("_key").alias("partition_key"),
        encode_json(*df.columns, *extra_fields).cast("binary").alias("data"),
    )


def decode_messages(
    messages: DataFrame, decoder: Decoder = try_decode_text
) -> DataFrame:
    """Decode ``data`` into a new ``text`` column.

    ``decoder`` is any function or UDF that converts a binary column to a string and returns null
    for undecodable bytes. It may instead return a struct with a ``text`` field, in which case all
    of the struct's fields are added.
    """
    decoded = messages.withColumn("text", decoder(col("data")))
    if isinstance(decoded.schema["text"].dataType, StructType):
        return decoded.select(*messages.columns, "text.*")
    return decoded


def parse_messages(
    messages: DataFrame,
    schema: StructType,
    *,
    decoder: Decoder = try_decode_text,
    strict: bool = False,
    quoted_integers: bool = False,
) -> DataFrame:
    """Decode each message and parse it against ``schema``.

    Adds ``text`` and these columns:

    * ``record``: the schema's fields. Missing or mistyped fields are null.
    * ``bad_fields``: the sorted, comma-separated names of mistyped fields, or null.
    * ``reason``: null for a valid message, otherwise ``encoding``, ``blank``, ``not_object`` or
      ``field_type``.
    * ``recovered``: whether an integer was parsed from a string (requires ``quoted_integers``).

    With ``strict``, the first malformed message fails the query, whichever columns are selected.
    """
    parsed = _read_fields(decode_messages(messages, decoder), schema)
    typed = col("_typed")
    raw = col("_written")
    record = col("record")
    values = [
        _value(field, typed, raw, quoted_integers).alias(field.name) for field in schema
    ]

    def is_present(name: str) -> Column:
        return typed[name].isNotNull() | raw[name].isNotNull()

    names = sorted(schema.names)
    mistyped = [when(record[name].isNull() & is_present(name), name) for name in names]
    recovered = [record[name].isNotNull() & typed[name].isNull() for name in names]
    validated = (
        _with_columns_no_inline(parsed, record=struct(*values))
        .withColumn("bad_fields", nullif(concat_ws(",", *mistyped), lit("")))
        .withColumns(
            {"reason": _rejection_reason(), "recovered": reduce(or_, recovered)}
        )
        .drop("_typed", "_written")
    )
    return _fail_on_malformed(validated) if strict else validated


def list_fields(messages: DataFrame, decoder: Decoder = try_decode_text) -> DataFrame:
    """Return one row per message and top-level ``field_name``, with its ``json_type``.

    For duplicate field names, the first occurrence is used. Non-object payloads produce no rows.
    """
    parsed = _with_columns_no_inline(
        decode_messages(messages, decoder), _fields=parse_tagged_fields("text")
    )
    return (
        parsed.withColumn("field_name", explode(array_distinct(map_keys("_fields"))))
        .withColumn("json_type", json_type(col("_fields")[col("field_name")]))
        .drop("_fields")
    )


def has_reason(*reasons: str) -> Column:
    """Return whether a parsed message's ``reason`` is in ``reasons``. The result is never null."""
    return coalesce(col("reason").isin(*reasons), lit(False))


def _read_fields(decoded: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload into ``_typed`` using the declared types, leaving timestamps as strings.

    Only payloads with a null field are parsed again into ``_written``, with every field as a
    string. This distinguishes missing fields from type mismatches.
    """
    string_fields = {
        field.name: StructField(field.name, StringType()) for field in schema
    }
    wire_fields = [
        string_fields[field.name] if _is_time(field) else field for field in schema
    ]
    is_complete = all_present(*(col("_typed")[name] for name in schema.names))
    fallback_parse = when(
        ~is_complete, parse_json("text", StructType(list(string_fields.values())))
    )

    parsed = _with_columns_no_inline(
        decoded, _typed=parse_json("text", StructType(wire_fields))
    )
    parsed = _with_columns_no_inline(parsed, _written=fallback_parse)
    is_object = is_complete | col("_written").isNotNull()
    return parsed.withColumn("_typed", when(is_object, col("_typed")))


def _value(
    field: StructField, typed: Column, raw: Column, quoted_integers: bool
) -> Column:
    if _is_time(field):
        return parse_iso_timestamp(typed[field.name])
    if quoted_integers and isinstance(field.dataType, IntegralType):
        return coalesce(
            typed[field.name], parse_integer(raw[field.name], field.dataType)
        )
    return typed[field.name]


def _is_time(field: StructField) -> bool:
    return field.dataType == TimestampType()


def _rejection_reason() -> Column:
    text = col("text")
    return (
        when(text.isNull(), ENCODING)
        .when(
            col("_typed").isNull(), when(text.rlike(r"\S"), NOT_OBJECT).otherwise(BLANK)
        )
        .when(col("bad_fields").isNotNull(), FIELD_TYPE)
    )


def _fail_on_malformed(parsed: DataFrame) -> DataFrame:
    error_message = concat_ws(": ", lit(MALFORMED_ERROR), "reason", "bad_fields")
    return parsed.where(assert_true(~has_reason(*MALFORMED), error_message).isNull())


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so later filters cannot inline and recompute them."""
    row = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(row)))
