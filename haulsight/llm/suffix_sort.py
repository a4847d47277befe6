"""Multikey quicksort for the suffixes in a single bucket."""

from typing import NamedTuple

import numpy as np

WORD_BYTES = 8


class SortedStrings(NamedTuple):
    """The ascending sort `order` of byte strings and their longest common prefix (LCP) array, `shared`."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return 1-based equivalence class ids in input order, grouping strings by their first `length` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shared < length)
        return class_ids


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range of rows is three-way partitioned around a pivot on one column. Smaller and larger rows are
    partitioned again on that column and equal rows on the next, so a common prefix is read only once. All ranges
    at the same recursion level are partitioned in one vectorized pass.
    """
    n_rows, n_cols = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < n_cols)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        shifts = starts - (sizes.cumsum() - sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(len(range_ids)) + shifts[range_ids]
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[partition_ids.argsort(kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        starts = sizes.cumsum() - sizes + np.repeat(shifts, 3)
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(data: np.ndarray, bounds: np.ndarray) -> SortedStrings:
    """Sort the byte strings concatenated in `data`, comparing eight bytes at a time.

    Requires at least one string. A string sorts before any longer string that it is a prefix of.
    """
    lengths = np.diff(bounds)
    padded = np.zeros(
        (len(lengths), (lengths.max() // WORD_BYTES + 2) * WORD_BYTES), np.uint8
    )
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    words = padded.view(">u8")
    # Break ties by length to distinguish padding from real zero bytes.
    words[:, -1] = lengths
    order = multikey_quicksort(words)

    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return SortedStrings(order, np.concatenate([[-1], lcp]))
