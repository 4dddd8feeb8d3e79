"""Golomb coding of sorted integers with a power-of-two divisor (Golomb-Rice coding).

The deltas between sorted hashes are geometrically distributed, so this encoding is nearly optimal. All
remainders are stored first, followed by all unary quotients, so both can be decoded with vectorized operations.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe_size: int) -> bytes:
    """Encode ascending integers below ``universe_size``. Duplicates are allowed."""
    bit_width = _remainder_bits(len(values), universe_size)
    deltas = np.diff(values, prepend=0)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions.max(initial=-1) + 1, np.uint8)
    quotients[stop_positions] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, universe_size: int) -> np.ndarray:
    """Decode the ``count`` integers encoded by :func:`encode`."""
    bit_width = _remainder_bits(count, universe_size)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)


def _remainder_bits(count: int, universe_size: int) -> int:
    return max((universe_size // max(count, 1)).bit_length() - 1, 0)
