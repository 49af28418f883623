"""Helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, megabytes: int = 2
) -> Iterator[pa.RecordBatch]:
    """The same rows, a few megabytes of ``column`` at a time, for work that inflates them."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(ends // (megabytes * 2**20))) + 1
            for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, stop - start)


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, of which the last may be shorter."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        while held.num_rows >= rows:
            yield held.slice(0, rows)
            held = held.slice(rows)
    if held is not None and held.num_rows:
        yield held


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets at which they start and the last ends."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``width`` bytes per value, padded with zeros, and the values' lengths."""
    data, offsets = flatten_bytes(values)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), width), np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = data
    return matrix, lengths
