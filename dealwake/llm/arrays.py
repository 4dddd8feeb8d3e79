"""Executor-side NumPy helpers for ragged arrays, hashing, hash table lookups and small graphs."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each span of ``data`` into one integer, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each span of ``data``."""
    lengths = ends - starts
    hashes = splitmix64(pack_leading_bytes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        span_indices = np.repeat(long_spans, tail_counts)
        words = pack_leading_bytes(
            data, starts[span_indices] + offsets, lengths[span_indices] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(words ^ splitmix64(offsets)),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return splitmix64(hashes)


def label_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the minimum vertex id in its connected component, given edges ``(left, right)``."""
    roots = np.arange(num_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_cross_edge = roots[left] != roots[right]
        left = roots[left[is_cross_edge]]
        right = roots[right[is_cross_edge]]
    return roots


class IntHashTable:
    """Vectorized linear-probing hash table that maps 64-bit keys to non-negative integers."""

    def __init__(self) -> None:
        self._allocate(12)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (values >= 0))
        while len(pending):
            slots[pending] = probe_slots = (slots[pending] + 1) % len(self._keys)
            values[pending] = probe_values = self._values[probe_slots]
            pending = pending[
                (self._keys[probe_slots] != keys[pending]) & (probe_values >= 0)
            ]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            occupied = self._values >= 0
            keys = np.concatenate([self._keys[occupied], keys])
            values = np.concatenate([self._values[occupied], values])
            self._allocate((2 * len(keys)).bit_length())
        self._size += len(keys)
        slots = self._home(keys)
        while len(keys):
            free = self._values[slots] < 0
            self._keys[slots[free]] = keys[free]
            inserted = free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _allocate(self, bits: int) -> None:
        self._keys, self._values = np.zeros(1 << bits, np.uint64), np.full(
            1 << bits, -1, np.int64
        )
        self._shift, self._size = np.uint64(64 - bits), 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _GOLDEN_GAMMA) >> self._shift).view(np.int64)
