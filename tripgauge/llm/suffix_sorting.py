"""Multikey quicksort of the byte strings in one bucket."""

from __future__ import annotations

import numpy as np


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix whose width is a multiple of eight.

    Each row range is partitioned three ways on a pivot's next eight bytes, and only rows equal to
    the pivot advance to the following bytes. Each step is vectorized across all unsorted ranges.
    """
    words = strings.view(">u8").astype(np.uint64)
    order = np.arange(len(words))
    start = np.array([0])
    size = np.array([len(words)])
    depth = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (size > 1) & (depth < words.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        range_ids = np.repeat(np.arange(len(size)), size)
        positions = (
            np.arange(len(range_ids)) + (start - np.cumsum(size) + size)[range_ids]
        )
        pivots = words[order[start + rng.integers(size)], depth][range_ids]
        keys = words[order[positions], depth[range_ids]]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(size)).reshape(
            -1, 3
        )
        start = (
            start[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        size = partition_sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row (full width for the first)."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[0, :-1] = False
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


class PrefixClasses:
    """Assigns each string the dense rank of its prefix, for any prefix length."""

    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_quicksort(strings)
        self._shared = common_prefix_lengths(strings[order])
        self._rank = np.argsort(order)

    def at(self, length: int) -> np.ndarray:
        return np.cumsum(self._shared < length)[self._rank]
