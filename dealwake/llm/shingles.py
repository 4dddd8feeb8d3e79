"""Word shingle sets, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import xxhash

from dealwake.llm.arrays import lengths_to_offsets, splitmix64
from dealwake.llm.texts import Words

# Number of four-byte MinHash values per shingle set. The sketch stores two bits per value.
NUM_MINHASHES = 128
SIGNATURE_SCHEMA = (
    "struct<n_shingles: bigint, digest: binary, tokens: binary, sketch: array<bigint>>"
)

_PERMUTATIONS = splitmix64(np.arange(NUM_MINHASHES)).astype(np.uint32) | np.uint32(1)

# Number of shared shingles counted per batch, which bounds the size of the document-shingle matrix.
_COLUMN_BATCH_SIZE = 4096


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = Words.between_spaces(texts)
    word_hashes = words.hashes()
    multipliers = splitmix64(np.arange(width)) | np.uint64(1)
    shingles = splitmix64(
        sum(
            words.neighbours(word_hashes, offset) * multiplier
            for offset, multiplier in enumerate(multipliers)
        )
    )
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        doc_shingles = np.sort(
            shingles[start : max(end - width + 1, min(start + 1, end))]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_signatures(texts: list[bytes], width: int) -> list[tuple]:
    """Return a ``SIGNATURE_SCHEMA`` tuple for each text. Identical shingle sets have the same digest."""
    shingle_sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    minhashes = np.zeros((len(shingle_sets), NUM_MINHASHES), np.uint32)
    if sizes.any():
        all_shingles = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minhashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(all_shingles * multiplier, offsets)
                for multiplier in _PERMUTATIONS
            ]
        )
    mixed_hashes = splitmix64(minhashes)
    sketches = (
        np.packbits(np.hstack([mixed_hashes & 1, mixed_hashes & 2]) > 0, axis=1)
        .view(np.int64)
        .tolist()
    )
    return [
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            doc_minhashes.tobytes(),
            sketch,
        )
        for shingles, doc_minhashes, sketch in zip(
            shingle_sets, minhashes, sketches, strict=True
        )
    ]


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the MinHash positions where two sketches differ. Two-bit values detect about 75% of true differences."""
    diff_bits = (left ^ right).view(np.uint64)
    return np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 2]) + np.bitwise_count(
        diff_bits[:, 1] | diff_bits[:, 3]
    )


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of non-empty sets whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    all_shingles = all_shingles[order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    equals_previous = np.concatenate([[False], all_shingles[1:] == all_shingles[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(~equals_previous[is_shared]) - 1

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    batch_starts = np.searchsorted(
        column_indices,
        np.arange(0, column_indices.max(initial=-1) + 1, _COLUMN_BATCH_SIZE),
    )
    for start, end in pairwise([*batch_starts, len(column_indices)]):
        membership = np.zeros(
            (len(shingle_sets), column_indices[end - 1] - column_indices[start] + 1),
            np.float32,
        )
        membership[
            set_indices[start:end], column_indices[start:end] - column_indices[start]
        ] = 1
        intersection_sizes += (membership @ membership.T).astype(np.int64)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    return np.nonzero(
        np.triu(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator,
            1,
        )
    )
