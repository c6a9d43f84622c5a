"""Shared NumPy helpers that the operators use inside executor tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier element gets its own slice."""
    bounds, start = lengths_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode distinct values, or distinct matrix rows, as zero-based codes in order of first appearance."""
    if values.ndim == 1:
        array = pa.array(values)
    else:
        row_type = pa.binary(values.shape[1] * values.itemsize)
        array = pa.Array.from_buffers(
            row_type, len(values), [None, pa.py_buffer(values.ravel())]
        )
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each of ``query_keys``, or ``default`` if it is not in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two sequences into a hash of their concatenation."""
    return mix64(left * 0x9E3779B97F4A7C15 + right)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` elements that lies within a single segment."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def rolling_hashes(hashes: np.ndarray, width: int, hash_width: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` elements, given hashes that cover ``hash_width`` elements each."""
    while hash_width < width:
        step = min(hash_width, width - hash_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        hash_width = hash_width + step
    return hashes


def rolling_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window. Identical windows select the same element."""
    packed = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width = current_width + step
    return (packed & 0xFFFFFFFF).view(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans [start, end) and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def merge_spans_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply :func:`merge_spans` within each group. Group ids and span endpoints must be in [0, 2**31)."""
    group_offsets = group_ids.astype(np.int64) << 32
    starts, ends = merge_spans(group_offsets + starts, group_offsets + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
