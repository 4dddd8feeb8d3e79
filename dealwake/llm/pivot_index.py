"""A pivot-permutation index for cosine similarity.

Each vector is represented by its nearest reference points, the *pivots*, ordered by distance. Similar vectors
have nearly the same nearest pivots, so an inverted index maps each pivot to its vectors, and two vectors form a
candidate pair if they share enough pivots (Tellez, Chávez and Navarro, 2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm.arrays import concat_ranges

# Minimum angle between pivots, as a multiple of the similarity threshold's angle, capped at _MAX_PIVOT_ANGLE
# radians. With many pivots in one dense cluster, noise would decide their ranking and its vectors would share none.
_PIVOT_SPACING = 4
_MAX_PIVOT_ANGLE = 1.0

# Number of vectors compared against all pivots per batch.
_VECTOR_BATCH_SIZE = 1024


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each by a power of two, without rounding, so squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize vectors, zero-padding or truncating the result to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    padded[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    padded = rescale_vectors(padded)
    return (padded / np.linalg.norm(padded, axis=1, keepdims=True))[
        :, :dimensions
    ].astype(np.float32)


@dataclass(frozen=True)
class PivotIndex:
    """Indexes vectors by their ``nearest`` pivots. Candidate pairs have at least ``shared`` pivots in common."""

    pivots: np.ndarray
    nearest: int
    shared: int

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        threshold: float,
        sample_size: int,
        nearest: int,
        shared: int,
    ) -> PivotIndex:
        """Select well-separated pivots from a sample of at most ``sample_size`` ``embedding`` values."""
        sample = (
            vectors_df.select("embedding")
            .orderBy(F.xxhash64("embedding"))
            .limit(sample_size)
            .toArrow()[0]
        )
        sample = sample.combine_chunks()
        candidates = _to_unit_vectors(
            sample, sample.value_lengths().to_numpy().max(initial=1)
        )
        max_similarity = math.cos(
            min(_PIVOT_SPACING * math.acos(threshold), _MAX_PIVOT_ANGLE)
        )
        is_eligible = np.ones(len(candidates), bool)
        for i, candidate in enumerate(candidates):
            if is_eligible[i]:
                is_eligible[i + 1 :] &= candidates[i + 1 :] @ candidate < max_similarity
        pivots = candidates[is_eligible]
        return cls(
            pivots, max(min(nearest, len(pivots)), 1), max(min(shared, len(pivots)), 1)
        )

    def permutation(self) -> Column:
        """Return the ids of the pivots nearest to each ``embedding``, closest first."""

        def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
            ranked_batches = [np.zeros((0, self.nearest), np.int64)]
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                unit_vectors = _to_unit_vectors(
                    vectors[start : start + _VECTOR_BATCH_SIZE], self.pivots.shape[1]
                )
                distances = -(unit_vectors @ self.pivots.T)
                nearest_ids = np.argpartition(distances, self.nearest - 1)[
                    :, : self.nearest
                ]
                ranked_batches.append(
                    np.take_along_axis(
                        nearest_ids,
                        np.take_along_axis(distances, nearest_ids, 1).argsort(),
                        1,
                    )
                )
            pivot_ids = np.concatenate(ranked_batches).astype(np.int32).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(pivot_ids) + 1, self.nearest), pivot_ids
            )

        return F.arrow_udf(find_nearest_pivots, "array<int>")("embedding")

    def key_size(self, num_vectors: int, target_list_size: int) -> int:
        """Return the number of pivots per key needed to limit posting lists to about ``target_list_size`` vectors.

        Candidate pairs share several pivots, so splitting a list by a second or third pivot loses no pairs.
        """
        for size in range(1, self.shared):
            if num_vectors * math.comb(
                self.nearest, size
            ) <= target_list_size * math.comb(len(self.pivots), size):
                return size
        return self.shared

    def postings(self, permutations_df: DataFrame, key_size: int) -> DataFrame:
        """Explode each vector's ``permutation`` into one row per posting ``list``, with the key's ``last_pivot``.

        Each pair is processed in the list keyed by its lowest shared pivot ids. A vector's highest pivot ids
        cannot be part of that key, so they get no postings.
        """
        key_exprs = []
        for positions in combinations(
            range(self.nearest - self.shared + key_size), key_size
        ):
            list_id_sql = " + ".join(
                f"pivots[{position}] * {len(self.pivots) ** power}L"
                for power, position in enumerate(positions)
            )
            key_exprs.append(
                f"struct({list_id_sql} AS list, pivots[{positions[-1]}] AS last_pivot)"
            )
        sorted_pivots_df = permutations_df.withColumn(
            "pivots", F.sort_array("permutation")
        )
        return sorted_pivots_df.select(
            *permutations_df.columns, F.expr(f"inline(array({', '.join(key_exprs)}))")
        )


def candidate_pairs(
    left: np.ndarray, right: np.ndarray, min_shared: int, key_size: int, last_pivot: int
) -> np.ndarray:
    """Return a mask of the permutation pairs in a posting list that share enough pivots and no earlier list."""
    unique_pivots, pivot_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    membership = np.zeros((len(unique_pivots), len(right)), np.uint8)
    membership[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = 1
    hits = membership[pivot_indices[: len(left)]]
    prefix_overlap = (hits * (left <= last_pivot)[:, :, None]).sum(
        axis=1, dtype=np.uint8
    )
    return (hits.sum(axis=1, dtype=np.uint8) >= min_shared) & (
        prefix_overlap == key_size
    )
