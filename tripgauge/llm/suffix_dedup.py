"""Exact substring deduplication using a distributed sparse suffix array.

1. Sample suffixes at anchors (see `suffix_sampling`). A suffix with a unique seed (a hash of its
   leading bytes) cannot be part of a duplicate, so it is filtered out before its text is shuffled.
2. Range-partition the remaining suffixes by their leading bytes, using sampled boundaries. Each
   suffix includes the preceding bytes that its windows cover. Ties are broken by position to spread
   hot passages across partitions, and partitions too large for memory are split into buckets.
3. Sort each bucket with multikey quicksort. Two windows are equal if they match both before the
   anchor and from the anchor onward.
4. Compare boundary windows across buckets by 128-bit digest. A window can only match one in another
   bucket if its suffix has the same leading bytes as its bucket's first or last suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, isnull, substring

from tripgauge.llm.batches import (
    to_byte_matrix,
    flatten_bytes,
    rebatch,
    slice_batches_by_size,
)
from tripgauge.llm.frames import (
    ROW_KEY,
    ROW_KEY_DDL,
    release_shuffle_files,
    row_key,
    materialise,
    task_count,
    text_bytes,
)
from tripgauge.llm.suffix_sampling import (
    MAX_WINDOW_SIZE,
    MIN_WINDOW_SIZE,
    Anchors,
    find_anchors,
    seed_length,
)
from tripgauge.llm.suffix_sorting import PrefixClasses
from tripgauge.operators.skew import salted_lookup_join, aggregate_for_skew_join
from tripgauge.session import shuffle_partitions

_SUFFIXES_PER_PARTITION = 5_000_000

_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SPAN_DDL = f"{ROW_KEY_DDL}, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 200, bucket_rows: int = 60_000
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Text is processed as UTF-8 bytes. Matches never span documents, but may occur within the same
    document and overlap. All occurrences are removed. Returns one row per document: ``doc_id``,
    ``n_bytes``, ``removed`` (maximal byte ranges, end exclusive) and ``kept`` (the remaining bytes,
    which may end mid-character). ``bucket_rows`` limits the number of suffixes sorted in memory.

    Null text is treated as empty, and texts shorter than a window are unchanged. Identical rows
    count as duplicates. ``doc_id`` may be null or non-unique. Other columns are ignored.
    """
    if not MIN_WINDOW_SIZE <= window <= MAX_WINDOW_SIZE:
        raise ValueError(
            f"window must be from {MIN_WINDOW_SIZE} to {MAX_WINDOW_SIZE} bytes"
        )
    spark = docs.sparkSession
    texts = docs.select(
        *row_key(), col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    candidates = materialise(_find_candidate_suffixes(texts.drop("doc_id"), window))
    suffixes = candidates.where(col("suffix").isNotNull())
    num_partitions = max(
        shuffle_partitions(spark), task_count(suffixes.count(), _SUFFIXES_PER_PARTITION)
    )
    release_shuffle_files(spark)
    prefix = substring("suffix", 1, seed_length(window))
    bucket_spans = materialise(
        suffixes.repartitionByRange(num_partitions, prefix, "key_id", "start")
        .sortWithinPartitions(prefix)
        .mapInArrow(
            partial(_search_partition, window=window, bucket_rows=bucket_rows),
            f"{_SPAN_DDL}, border binary",
        )
    )
    spans = (
        candidates.where(isnull("suffix"))
        .select(*_SPAN_COLUMNS)
        .union(bucket_spans.where(isnull("border")).select(*_SPAN_COLUMNS))
        .union(_match_across_boundaries(bucket_spans.where(col("border").isNotNull())))
    )
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    return texts.join(spans_by_doc, ROW_KEY, "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
    )


def _find_candidate_suffixes(texts: DataFrame, window: int) -> DataFrame:
    seeds = materialise(
        texts.mapInArrow(
            partial(_list_seeds, window=window), f"{ROW_KEY_DDL}, seed bigint, uses int"
        )
    )
    duplicate_seeds = aggregate_for_skew_join(
        seeds, ["seed"], F.sum("uses").alias("uses")
    ).where("uses > 1")
    seeds_by_doc = (
        salted_lookup_join(seeds, duplicate_seeds, ["seed"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(collect_set("seed").alias("seeds"))
    )
    return texts.join(seeds_by_doc, ROW_KEY).mapInArrow(
        partial(_extract_suffixes, window=window),
        f"{_SPAN_DDL}, backwards binary, suffix binary",
    )


def _match_across_boundaries(boundary_spans: DataFrame) -> DataFrame:
    duplicate_digests = aggregate_for_skew_join(
        boundary_spans, ["border"], count("*").alias("buckets")
    ).where("buckets > 1")
    return salted_lookup_join(
        boundary_spans, duplicate_digests, ["border"], "left_semi"
    ).select(*_SPAN_COLUMNS)


def _list_seeds(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(ROW_KEY)
        for anchors in find_anchors(*flatten_bytes(batch["text"]), window):
            anchors = anchors.take(np.lexsort([anchors.seed, anchors.row]))
            group_starts = _run_starts(
                (np.diff(anchors.row) != 0) | (np.diff(anchors.seed) != 0)
            )
            counts = np.diff(group_starts, append=len(anchors.row)).astype(np.int32)
            yield _append_columns(
                keys.take(anchors.row[group_starts]),
                seed=anchors.seed[group_starts],
                uses=counts,
            )


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield suffixes whose seed occurs more than once. Nearby identical suffixes, as in periodic
    text, are deduplicated, and their spans are emitted as confirmed matches with a null suffix.
    """
    for batch in slice_batches_by_size(batches, "text"):
        keys = batch.select(ROW_KEY)
        data, offsets = flatten_bytes(batch["text"])
        text = data.tobytes()
        duplicate_seeds = np.sort(batch["seeds"].flatten().to_numpy())
        for anchors in find_anchors(data, offsets, window):
            nearest_seeds = duplicate_seeds.take(
                np.searchsorted(duplicate_seeds, anchors.seed), mode="clip"
            )
            anchors = anchors.take(nearest_seeds == anchors.seed)
            first_indices = _first_equal_run(text, anchors)
            distinct_runs = anchors.take(np.unique(first_indices))
            bounds = np.column_stack(
                [distinct_runs.start, distinct_runs.position, distinct_runs.end]
            ).tolist()
            yield _append_columns(
                _to_document_spans(keys, offsets, distinct_runs),
                backwards=pa.array(
                    [text[start:pos][::-1] for start, pos, _ in bounds], pa.binary()
                ),
                suffix=pa.array([text[pos:end] for _, pos, end in bounds], pa.binary()),
            )
            if len(bounds) < len(first_indices):
                duplicate_runs = _merge_runs(
                    anchors.take(np.bincount(first_indices)[first_indices] > 1)
                )
                nulls = pa.nulls(len(duplicate_runs.row), pa.binary())
                yield _append_columns(
                    _to_document_spans(keys, offsets, duplicate_runs),
                    backwards=nulls,
                    suffix=nulls,
                )


def _first_equal_run(text: bytes, anchors: Anchors) -> np.ndarray:
    seen: dict[bytes, int] = {}
    bounds = enumerate(zip(anchors.start.tolist(), anchors.end.tolist()))
    return np.array(
        [seen.setdefault(text[start:end], i) for i, (start, end) in bounds], int
    )


def _merge_runs(runs: Anchors) -> Anchors:
    group_starts = _run_starts(
        (np.diff(runs.row) != 0) | (runs.start[1:] > runs.end[:-1])
    )
    return runs.take(group_starts)._replace(
        end=np.maximum.reduceat(runs.end, group_starts)
    )


def _search_partition(
    batches: Iterable[pa.RecordBatch], window: int, bucket_rows: int
) -> Iterator[pa.RecordBatch]:
    for bucket in rebatch(batches, bucket_rows):
        yield from _search_bucket(bucket, window)


def _search_bucket(bucket: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a bucket and its distinct boundary windows.

    Byte-identical suffixes are full duplicates, so only one of them is sorted.
    """
    suffix_codes, preceding_codes = (
        bucket[column].dictionary_encode().indices.to_numpy()
        for column in ("suffix", "backwards")
    )
    _, first_indices, inverse, counts = np.unique_all(
        suffix_codes.astype(np.int64) * bucket.num_rows + preceding_codes
    )
    duplicates = bucket.select(_SPAN_COLUMNS).filter(counts[inverse] > 1)
    yield _append_columns(duplicates, border=pa.nulls(duplicates.num_rows, pa.binary()))
    yield from _sort_and_compare(bucket.take(first_indices), window)


def _sort_and_compare(bucket: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    keys = bucket.select(ROW_KEY)
    width = -(-window // 8) * 8
    suffixes, suffix_lengths = to_byte_matrix(bucket["suffix"], width)
    preceding, preceding_lengths = to_byte_matrix(bucket["backwards"], width)
    suffix_classes = PrefixClasses(suffixes)
    preceding_classes = PrefixClasses(preceding)
    anchor = bucket["start"].to_numpy() + preceding_lengths
    prefix_ids = suffix_classes.at(seed_length(window))
    is_boundary = (prefix_ids == 0) | (prefix_ids == prefix_ids.max())
    # Every window of a suffix contains its anchor, so its duplicate windows form a single range.
    start, end = anchor.copy(), anchor.copy()
    for bytes_before in range(window - seed_length(window) + 1):
        bytes_after = window - bytes_before
        rows = np.flatnonzero(
            (preceding_lengths >= bytes_before) & (suffix_lengths >= bytes_after)
        )
        window_ids = (
            suffix_classes.at(bytes_after)[rows] * len(anchor)
            + preceding_classes.at(bytes_before)[rows]
        )
        _, first_indices, inverse, counts = np.unique_all(window_ids)
        duplicate_rows = rows[counts[inverse] > 1]
        start[duplicate_rows] = anchor[duplicate_rows] - bytes_before
        end[duplicate_rows] = np.maximum(
            end[duplicate_rows], anchor[duplicate_rows] + bytes_after
        )

        boundary_rows = rows[first_indices][is_boundary[rows[first_indices]]]
        strings = np.hstack(
            [
                np.fliplr(preceding[boundary_rows, :bytes_before]),
                suffixes[boundary_rows, :bytes_after],
            ]
        )
        digests = [
            hashlib.blake2b(string.tobytes(), digest_size=16).digest()
            for string in strings
        ]
        spans = _build_span_batch(
            keys.take(boundary_rows),
            anchor[boundary_rows] - bytes_before,
            anchor[boundary_rows] + bytes_after,
        )
        yield _append_columns(spans, border=pa.array(digests, pa.binary()))
    matched_rows = np.flatnonzero(end > start)
    spans = _build_span_batch(
        keys.take(matched_rows), start[matched_rows], end[matched_rows]
    )
    yield _append_columns(spans, border=pa.nulls(len(matched_rows), pa.binary()))


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in slice_batches_by_size(batches, "text"):
        texts = batch["text"].to_pylist()
        removed = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        yield _append_columns(
            batch.select(["doc_id"]),
            n_bytes=pa.array(map(len, texts), pa.int64()),
            removed=pa.array(removed, span_list_type),
            kept=pa.array(map(_remove_ranges, texts, removed), pa.binary()),
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in ranges for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _run_starts(differs_from_previous: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], differs_from_previous]))


def _to_document_spans(
    keys: pa.RecordBatch, offsets: np.ndarray, runs: Anchors
) -> pa.RecordBatch:
    return _build_span_batch(
        keys.take(runs.row),
        runs.start - offsets[runs.row],
        runs.end - offsets[runs.row],
    )


def _build_span_batch(
    keys: pa.RecordBatch, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    return _append_columns(keys, start=start.astype(np.int32), end=end.astype(np.int32))


def _append_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
