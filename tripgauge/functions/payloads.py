"""JSON payload serialization and parsing with strict type checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tripgauge.functions.columns import ColumnOrName, as_column, evaluate_once
from tripgauge.functions.times import TIME_FORMAT

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def to_string_map(*columns: str) -> Column:
    """Build a map from each column's name to its value cast to string."""
    return create_map(
        *(expr for name in columns for expr in (lit(name), col(name).cast("string")))
    )


def encode_json(*columns: ColumnOrName) -> Column:
    """Serialize columns to a JSON object with explicit nulls and microsecond UTC timestamps."""
    return to_json(struct(*columns), _WRITE_OPTIONS)


def parse_json(text: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse ``text``, returning null unless it contains exactly one JSON object.

    Fields with mismatched types are null, so ``7.0`` and ``"7"`` are not coerced to integers. Only
    string fields accept any value, preserved as written. Map values must be strings.

    ``from_json`` stops after the first value. To detect trailing content, the input is wrapped as
    the first element of a two-element array. The second element is a sentinel holding a hash of
    the whole input, so input that closes the array itself cannot spoof it.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD}":"'), checksum, lit('"}]')
    )
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
        if is_struct
        else schema
    )

    def extract_payload(elements: Column) -> Column:
        payload = elements[0].dropFields(_SENTINEL_FIELD) if is_struct else elements[0]
        return when(
            (size(elements) == 2) & (get(elements, 1)[_SENTINEL_FIELD] == checksum),
            payload,
        )

    parsed = from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)
    return evaluate_once(parsed, extract_payload)


def parse_integer(text: ColumnOrName, data_type: IntegralType) -> Column:
    """Parse an integer, returning null on invalid input or overflow.

    Accepts ASCII digits with an optional sign and surrounding spaces.
    """
    text = as_column(text)
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def parse_tagged_fields(text: ColumnOrName) -> Column:
    """Parse top-level JSON fields into a map for ``json_type``, returning null for non-objects.

    String values are tagged by inserting a space after every quote that follows a colon. This
    preserves field names and keeps valid JSON valid.
    """
    tagged = regexp_replace(text, r':\s*+"', "$0 ")
    return parse_json(tagged, MapType(StringType(), StringType()))


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from ``parse_tagged_fields``.

    The result is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    first_char = substring(tagged_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
