"""A distributed pair of Bloom filters for detecting candidate duplicate hashes.

Both are blocked Bloom filters: each hash sets four bits in one 64-bit word. Partial filters from
different tasks are merged word by word. A bit is set in the merged ``twice`` filter if it is set
in either ``twice`` filter or in both ``once`` filters.

The filters grow with the input, so they are stored sparsely and sharded across tasks. Only the
``twice`` filter, which is nearly empty, is then folded to a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from tripgauge.llm.frames import materialise, task_count

# Oversize the filters to reduce false positives from unique hashes. Empty words are not stored.
_WORDS_PER_HASH = 16
_WORDS_PER_TASK = 2_000_000

_WORDS_SCHEMA = "word bigint, once bigint, twice bigint"


class SeenFilters(NamedTuple):
    """Sparse filter pair: indices of non-empty words and their ``once`` and ``twice`` bitmasks."""

    word: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, num_words: int) -> SeenFilters:
        indices, masks = _get_bit_positions(hashes, num_words)
        return cls.merge([cls(indices, masks, np.zeros_like(masks))])

    @classmethod
    def merge(cls, filters: Iterable[SeenFilters]) -> SeenFilters:
        """Merge filters by combining entries pairwise until each word index is unique."""
        indices, once, twice = map(np.concatenate, zip(*filters))
        order = np.argsort(indices)
        indices = indices[order]
        once = once[order]
        twice = twice[order]
        while (indices[1:] == indices[:-1]).any():
            is_left = (
                np.arange(len(indices)) - np.searchsorted(indices, indices)
            ) % 2 == 0
            right = np.flatnonzero(~is_left)
            twice[right - 1] |= twice[right] | once[right - 1] & once[right]
            once[right - 1] |= once[right]
            indices = indices[is_left]
            once = once[is_left]
            twice = twice[is_left]
        return cls(indices, once, twice)


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_hashes: int,
    max_bytes: int,
) -> np.ndarray:
    """Build a Bloom filter of at most ``max_bytes`` containing every duplicate hash in ``df``."""
    num_words = _floor_power_of_two(_WORDS_PER_HASH * max_hashes)

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(SeenFilters.of(hash_fn(batch), num_words)._asdict())

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        task_count(max_hashes, _WORDS_PER_TASK),
    )
    shards_df = df.mapInArrow(build_partial_filters, _WORDS_SCHEMA).repartition(
        num_partitions, "word"
    )
    nonzero_df = materialise(
        shards_df.mapInArrow(_merge_shard, _WORDS_SCHEMA)
        .where("twice != 0")
        .drop("once")
    )
    bloom_filter = np.zeros(
        _floor_power_of_two(min(2 * nonzero_df.count(), max_bytes // 8)), np.int64
    )
    folded_words = (
        nonzero_df.groupBy(col("word") % len(bloom_filter))
        .agg(bit_or("twice"))
        .toArrow()
    )
    bloom_filter[folded_words[0].to_numpy()] = folded_words[1].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices, masks = _get_bit_positions(hashes, len(bloom_filter))
    return bloom_filter[indices] & masks == masks


def _merge_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filters = [
        SeenFilters(*(column.to_numpy() for column in batch.columns))
        for batch in batches
    ]
    if filters:
        yield pa.record_batch(SeenFilters.merge(filters)._asdict())


def _get_bit_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each unsigned 64-bit hash."""
    masks = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 24) % num_words).view(np.int64), masks.view(np.int64)


def _floor_power_of_two(n: int) -> int:
    return 1 << max(0, n.bit_length() - 1)
