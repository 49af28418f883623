"""Column expressions for decoding bytes, normalising text and building safe folder names."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    decode,
    left,
    lit,
    lower,
    nullif,
    regexp_replace,
    startswith,
    struct,
    translate,
    trim,
    try_validate_utf8,
    url_encode,
    validate_utf8,
    when,
)

from tripgauge.functions.columns import ColumnOrName, as_column

GZIP_MAGIC = b"\x1f\x8b"
MAX_FOLDER_NAME_LENGTH = 120

_MAX_DECOMPRESSED_BUFFER_BYTES = 8 * 2**20


def decode_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, failing the query on invalid input."""
    return validate_utf8(as_column(data).cast("string"))


def try_decode_text(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null on invalid input."""
    return try_validate_utf8(as_column(data).cast("string"))


def try_gunzip(data: ColumnOrName) -> Column:
    """Decompress a gzip payload, returning null if it is truncated or corrupt.

    Spark has no built-in expression for this. The UDF is nested so that it is pickled by value
    and executors do not need this package installed. It flushes its output every few megabytes,
    so a batch of highly compressed payloads is never decompressed into memory all at once.
    """

    def decompress(payload: bytes | None) -> bytes | None:
        try:
            return None if payload is None else gzip.decompress(payload)
        except (EOFError, OSError, zlib.error):
            return None

    @arrow_udf("binary")
    def decompress_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for payload in batch:
                if buffered_bytes > _MAX_DECOMPRESSED_BUFFER_BYTES:
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0
                buffer.append(decompress(payload.as_py()))
                buffered_bytes += len(buffer[-1] or b"")
            yield pa.array(buffer, pa.binary())

    return decompress_batches(as_column(data))


def decode_any(data: ColumnOrName) -> Column:
    """Decode gzip or UTF-8 bytes into a struct of ``codec`` and ``text``, falling back to Latin-1.

    Gzip that cannot be decoded yields codec ``failed`` and null text. Only gzip payloads are sent
    to the Python worker.
    """
    data = as_column(data)
    is_gzip = startswith(data, lit(GZIP_MAGIC))
    gzip_text = try_decode_text(try_gunzip(when(is_gzip, data)))
    utf8_text = try_decode_text(data)
    codec = (
        when(is_gzip, when(gzip_text.isNull(), "failed").otherwise("gzip"))
        .when(utf8_text.isNotNull(), "utf8")
        .otherwise("latin1")
    )
    text = when(is_gzip, gzip_text).otherwise(
        coalesce(utf8_text, decode(data, "ISO-8859-1"))
    )
    return struct(codec.alias("codec"), text.alias("text"))


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return lower(regexp_replace(trim(name), " +", " "))


def to_folder_name(value: ColumnOrName) -> Column:
    """Convert a value to a short, non-empty ASCII folder name. Distinct values may collide."""
    escaped = translate(url_encode(as_column(value).cast("string")), "%*", "~~")
    return coalesce(
        nullif(left(escaped, lit(MAX_FOLDER_NAME_LENGTH)), lit("")), lit("~")
    )
