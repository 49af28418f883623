"""Minimizer sampling for a sparse suffix array that still finds every duplicate window.

A window is any substring of the target length. Its anchor (minimizer) is the position whose eight
bytes have the lowest hash. This depends only on the window's content, so equal windows have the
same anchor offset, and adjacent windows usually share an anchor. Only suffixes at anchors need to
be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MIN_WINDOW_SIZE = 8
MAX_WINDOW_SIZE = 4096

_WINDOWS_PER_CHUNK = 2**16
_POSITION_MASK = np.uint64(2**17 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Runs of windows that share an anchor. Positions are offsets into the concatenated data."""

    row: np.ndarray
    start: np.ndarray
    position: np.ndarray
    end: np.ndarray
    seed: np.ndarray
    """Hash of the leading bytes at the anchor, which every window in the run contains."""

    def take(self, indexer: np.ndarray) -> Anchors:
        return self._make(values[indexer] for values in self)


def seed_length(window: int) -> int:
    """Return the seed length in bytes: about a quarter of the window, as a multiple of 8."""
    return max(8, window // 32 * 8)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Anchors]:
    """Yield the anchors of all windows contained in a single text, in bounded-size chunks."""
    num_windows = len(data) - window + 1
    if num_windows <= 0:
        return
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    num_candidates = window - seed_length(window) + 1
    text_bounds = np.union1d(offsets, offsets - window + 1)
    for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, num_windows)
        minimizers = _sliding_min_hashes(
            words[chunk_start : chunk_end + num_candidates - 1], num_candidates
        )
        anchor_changes = (
            chunk_start + 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
        )
        chunk_text_bounds = text_bounds[
            slice(*np.searchsorted(text_bounds, [chunk_start, chunk_end]))
        ]
        run_bounds = np.unique(
            np.concatenate(
                [[chunk_start, chunk_end], anchor_changes, chunk_text_bounds]
            )
        )
        start = run_bounds[:-1]
        end = run_bounds[1:] + window - 1
        row = np.searchsorted(offsets, start, side="right") - 1
        position = chunk_start + (
            minimizers[start - chunk_start] & _POSITION_MASK
        ).astype(np.int64)
        anchors = Anchors(
            row,
            start,
            position,
            end,
            _extract_seeds(words, position, seed_length(window)),
        )
        within_text = end <= offsets[row + 1]
        if within_text.any():
            yield anchors.take(within_text)


def _sliding_min_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum of the word hashes, with its leftmost position in the low bits."""
    min_hashes = words * _GOLDEN_RATIO & ~_POSITION_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        current_width += step
    return min_hashes


def _extract_seeds(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    seeds = np.zeros(len(positions), np.uint64)
    for offset in range(0, length, 8):
        seeds = (seeds ^ words[positions + offset]) * _GOLDEN_RATIO
        seeds ^= seeds >> np.uint64(32)
    return seeds.view(np.int64)
