"""Line-level deduplication across documents.

A first pass builds the seen-once and seen-twice Bloom filters. Only candidate lines that match the
seen-twice filter, and the documents containing them, are shuffled. Candidates are verified against
their full text, so the filter size affects performance but never the result.
"""

from __future__ import annotations

from itertools import compress
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tripgauge.functions.columns import evaluate_once
from tripgauge.llm.bloom import might_contain, build_duplicate_filter
from tripgauge.llm.frames import ROW_KEY, keyed, materialise, text_bytes, text_or_empty
from tripgauge.operators.skew import salted_lookup_join, aggregate_for_skew_join


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["smallest", "largest"] = "largest",
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    A line's deduplication key is the line with whitespace trimmed and A-Z lowercased. A key of at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only
    in the one with the smallest or largest ``doc_id``, according to ``keep``. ``max_filter_bytes``
    caps the size of the broadcast Bloom filter, at the cost of more false positives.

    Null and empty texts count as one empty line and are left unchanged. Rows with the same
    ``doc_id`` count as one document. So do all rows with a null ``doc_id``, which rank last. Other
    columns pass through, but existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    if min_documents < 2:
        raise ValueError("a shared line needs at least two documents")
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    flagged_docs = keyed(docs).withColumn(
        "suspects", _find_candidate_lines(docs, min_chars, max_filter_bytes)
    )
    candidate_docs = materialise(flagged_docs.where(size("suspects") > 0))

    candidate_lines = candidate_docs.select(*ROW_KEY, "row.doc_id", inline("suspects"))
    duplicate_keys = aggregate_for_skew_join(
        candidate_lines,
        ["key"],
        count_distinct(struct("doc_id")).alias("documents"),
        keep_agg("doc_id").alias("keeper"),
    ).where(col("documents") >= min_documents)
    lines_to_drop = (
        salted_lookup_join(candidate_lines, duplicate_keys, ["key"])
        .where(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(collect_set("number").alias("dropped"))
    )
    checked_docs = candidate_docs.join(lines_to_drop, ROW_KEY, "left").select(
        "row", "dropped"
    )
    unchanged_docs = flagged_docs.where(size("suspects") == 0).select("row")

    text = col("row.text")
    dropped = col("dropped")
    updated_row = (
        col("row")
        .withField(
            "text", when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped))
        )
        .withField("n_lines", _line_count(text_or_empty("row.text")))
        .withField("n_dropped", coalesce(array_size(dropped), lit(0)).cast("bigint"))
    )
    all_docs = checked_docs.unionByName(unchanged_docs, allowMissingColumns=True)
    return all_docs.select(updated_row.alias("row")).select("row.*")


def _find_candidate_lines(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> Column:
    """Return the index and key of each line in ``row.text`` that may occur in another document."""

    def hash_distinct_keys_per_doc(batch: pa.RecordBatch) -> np.ndarray:
        key_sets = (
            {key for _, key in _extract_line_keys(text.as_py(), min_chars)}
            for text in batch[0]
        )
        return np.fromiter((_hash(key) for keys in key_sets for key in keys), np.uint64)

    total_lines = docs.agg(F.sum(_line_count(text_or_empty()))).first()[0] or 0
    texts = docs.select(text_bytes().alias("text"))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(
            texts, hash_distinct_keys_per_doc, total_lines, max_filter_bytes
        )
    )

    @arrow_udf("array<struct<number: int, key: binary>>")
    def find_candidates(texts: pa.Array) -> pa.Array:
        candidates = []
        for text in texts:
            line_keys = _extract_line_keys(text.as_py(), min_chars)
            hashes = np.array([_hash(key) for _, key in line_keys], np.uint64)
            candidates.append(
                list(compress(line_keys, might_contain(broadcast_filter.value, hashes)))
            )
        return pa.array(
            candidates, pa.list_(pa.struct({"number": pa.int32(), "key": pa.binary()}))
        )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it to filter on its result.
    return find_candidates.asNondeterministic()(text_bytes("row.text"))


def _extract_line_keys(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    keys = enumerate(map(bytes.strip, text.lower().split(b"\n")))
    return [
        (i, key) for i, key in keys if len(key.decode(errors="replace")) >= min_chars
    ]


def _hash(key: bytes) -> int:
    return xxhash.xxh3_64_intdigest(key)


def _line_count(text: Column) -> Column:
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return (n_newlines + 1).cast("bigint")


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda i: get(lines, i)), "\n")

    return evaluate_once(split(text, "\n"), join_remaining_lines)
