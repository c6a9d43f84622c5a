"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts of hashed keys in a few bits each.

Each count is quantized to a level on a logarithmic scale, and the events (key, 1) through (key, level) are inserted
into a Bloom filter. A lookup probes increasing levels until an event is missing, so a level is never underestimated
and is overestimated by d with a probability of about 0.005 ** d. Each event's bits are confined to two 64-bit words
because random memory access is slow.

The key space is partitioned into *shards*. Each has its own bit array, sized for its events, and is built by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tabletrend.llm.arrays import combine_hashes, mix64

_BITS_PER_EVENT = 12
_ONE_BIT_MASKS = 1 << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()
# Minimum count for each level: 1, 2, 3, 4, 6, 8, 12, 16, 23, ..., growing by a factor of sqrt(2).
LEVEL_LOWER_BOUNDS = np.unique(np.ceil(2 ** (np.arange(125) / 2)).astype(np.int64))
# Estimated count for each level: the geometric mean of its lower and upper bounds.
LEVEL_COUNTS = np.concatenate(
    ([0], np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0)))
)


def _scale_to_range(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return ((hashes >> 32) * size >> 32).view(np.int64)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return _scale_to_range(keys, shards)


def _iter_probes(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two probes for the (key, level) events, each a word index in the shard and a mask of up to four bits."""
    event_hashes = combine_hashes(keys, level)
    for hashes in (event_hashes, mix64(event_hashes)):
        signed_hashes = hashes.view(np.int64)
        yield _scale_to_range(hashes, num_words), _TWO_BIT_MASKS[
            signed_hashes & 4095
        ] | _TWO_BIT_MASKS[signed_hashes >> 12 & 4095]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right")
    words = np.zeros(8 + int(levels.sum()) * _BITS_PER_EVENT // 64, "<u8")
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for word_indices, masks in _iter_probes(keys, level, len(words)):
            np.bitwise_or.at(words, word_indices, masks)
    return words.tobytes()


def read_levels(data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if it is absent. ``bounds`` holds the shards' byte offsets in ``data``."""
    keys, inverse = np.unique(keys, return_inverse=True)
    words = data.view("<u8")
    shard_ids = get_shard_ids(keys, len(bounds) - 1)
    shard_offsets = (bounds // 8)[shard_ids]
    shard_sizes = (np.diff(bounds) // 8).astype(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.flatnonzero(shard_sizes)
    for level in range(1, len(LEVEL_COUNTS)):
        if not len(active_indices):
            break
        active_offsets = shard_offsets[active_indices]
        missing_bits = 0
        for word_indices, masks in _iter_probes(
            keys[active_indices], level, shard_sizes[active_indices]
        ):
            missing_bits = missing_bits | masks & ~words[active_offsets + word_indices]
        active_indices = active_indices[np.flatnonzero(missing_bits == 0)]
        levels[active_indices] = level
    return levels[inverse]


def read_counts(data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the estimated count of each key, based on its level from :func:`read_levels`."""
    return LEVEL_COUNTS[read_levels(data, bounds, keys)]
