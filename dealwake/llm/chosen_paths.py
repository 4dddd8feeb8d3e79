"""Chosen Path trees for generating small candidate pools of near-duplicate documents.

Each node samples a few MinHash tokens and partitions its documents into one child per value, so the collision
probability of two documents increases with their similarity (Christiani, Pagh and Sivertsen, 2018). Small nodes
become leaves, where sketches are compared pairwise. A large cluster of near-duplicates would never shrink to leaf
size, so it is extracted from its node around a centre document. All trees are built together, one Spark job per step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm.arrays import label_components
from dealwake.llm.frames import Lookup, map_groups, to_matrix, uniform
from dealwake.llm.shingles import NUM_MINHASHES, sketch_distances
from dealwake.operators.joins import union_by_name
from dealwake.workspace import materialize

# The number of trees is estimated assuming at least this depth, and that node sizes only halve at each level.
_MIN_PLANNED_DEPTH = 8

# Fraction of the false negative budget allocated to sketch comparison.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01

# Approximate sample size for choosing a large node's centre. At least a quarter of the sample must be close to it.
_CENTRE_SAMPLE_SIZE = 40


@dataclass(frozen=True)
class ChosenPathIndex:
    """Chosen Path forest in which a pair at exactly ``similarity`` collides with probability ``recall``."""

    similarity: float
    recall: float
    leaf_size: int
    seed: int = 0

    def trees(self, num_documents: int) -> int:
        """Return the number of independent trees needed, based on a pair's survival probability at the planned depth."""
        min_splits, extra_prob = divmod(1 / self.similarity, 1)
        survival_prob = 1.0
        for _ in range(
            max(_MIN_PLANNED_DEPTH, (num_documents // self.leaf_size).bit_length())
        ):
            miss_prob = 1 - self.similarity * survival_prob
            survival_prob = 1 - miss_prob**min_splits * (
                1 - extra_prob + extra_prob * miss_prob
            )
        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_FALSE_NEGATIVE_RATE)
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(max_miss_rate) / math.log(1 - survival_prob))
        )

    def reach(self) -> int:
        """Return the sketch distance threshold that keeps missed pairs within the false negative budget."""
        p_diff = 0.75 * (1 - self.similarity)
        pmf = (
            math.comb(NUM_MINHASHES, n)
            * p_diff**n
            * (1 - p_diff) ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES)
        )
        return sum(
            1 - cdf > (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE
            for cdf in accumulate(pmf)
        )

    def pools(self, signatures: DataFrame, num_documents: int) -> DataFrame:
        """Return distinct ``(pool, doc_id, n_shingles)`` rows. Candidate pairs found in any tree share a pool.

        The pool id is the centre's ``doc_id`` for a cluster, and the minimum ``doc_id`` in the pool otherwise.
        """
        radius = round(0.75 * (1 - self.similarity) * NUM_MINHASHES)
        roots = F.array(
            *(
                F.xxhash64(F.lit(self.seed), F.lit(tree))
                for tree in range(self.trees(num_documents))
            )
        )
        frontier = signatures.select(
            "doc_id", "n_shingles", "tokens", "sketch", F.explode(roots).alias("node")
        )
        frontier = self._branch(frontier)
        leaves = []
        clusters = []
        while True:
            large_nodes = Lookup(
                frontier.groupBy("node").count().where(F.col("count") > self.leaf_size),
                "node",
            )
            leaves.append(
                large_nodes.join_to(
                    frontier.drop("tokens"), "left_anti", spread_by="doc_id"
                )
            )
            if not large_nodes.count:
                break
            node_docs = materialize(large_nodes.join_to(frontier, spread_by="doc_id"))
            joined = Lookup(
                _find_cluster_centres(node_docs, radius), "node", 48
            ).join_to(node_docs, "left", spread_by="doc_id")
            distance = _sketch_distance_expr(F.col("sketch"), F.col("centre"))
            # Prune documents within the radius. By the triangle inequality, the pool includes all their candidates.
            clusters.append(
                joined.where(distance <= radius + self.reach()).select(
                    "pool", "doc_id", "n_shingles"
                )
            )
            remaining = joined.where(
                F.col("centre").isNull() | (distance > radius)
            ).select(frontier.columns)
            frontier = self._branch(self._branch(remaining))
        return union_by_name(
            [
                _build_leaf_candidate_pools(
                    union_by_name(leaves), self.similarity, self.reach()
                ),
                *clusters,
            ]
        ).distinct()

    def _branch(self, df: DataFrame) -> DataFrame:
        """Assign each row to its child nodes. Each node samples ``1 / similarity`` tokens on average."""
        num_splits = F.floor(F.lit(1 / self.similarity) + uniform("node"))
        exploded = df.withColumn("pick", F.explode(F.sequence(F.lit(1), num_splits)))
        token_index = F.pmod(F.xxhash64("node", "pick"), F.lit(NUM_MINHASHES)).cast(
            "int"
        )
        token = F.col("tokens").substr(4 * token_index + 1, F.lit(4))
        return exploded.withColumn("node", F.xxhash64("node", "pick", token)).drop(
            "pick"
        )


def _build_leaf_candidate_pools(
    leaves: DataFrame, similarity: float, max_distance: int
) -> DataFrame:
    def compare_leaves(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[tuple]:
        return _compare_leaves(batch, offsets, similarity, max_distance)

    return map_groups(
        leaves,
        ["node"],
        compare_leaves,
        "pool bigint, doc_id bigint, n_shingles bigint",
    )


def _compare_leaves(
    batch: pa.RecordBatch, offsets: np.ndarray, similarity: float, max_distance: int
) -> Iterator[tuple]:
    """Compare sketches and shingle counts pairwise within each leaf, and emit the connected components as pools."""
    ids = batch["doc_id"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    sketches = to_matrix(batch["sketch"])
    leaf_ends = np.repeat(offsets[1:], np.diff(offsets))
    left = np.arange(len(ids))
    pairs = [np.zeros((2, 0), np.int64)]
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < leaf_ends[left]]
        matches = left[
            sketch_distances(sketches.take(left, 0), sketches.take(left + gap, 0))
            <= max_distance
        ]
        pairs.append([matches, matches + gap])
    pairs = np.concatenate(pairs, axis=1)
    pairs = pairs[
        :, sizes[pairs].min(axis=0) + 1 > similarity * sizes[pairs].max(axis=0)
    ]

    roots = label_components(len(ids), *pairs)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    has_match = np.bincount(roots)[roots] > 1
    yield min_ids[roots][has_match], ids[has_match], sizes[has_match]


def _sketch_distance_expr(left: Column, right: Column) -> Column:
    """Build the Column expression equivalent of :func:`sketch_distances`."""
    diff_bits = [left[word].bitwiseXOR(right[word]) for word in range(4)]
    return F.bit_count(diff_bits[0].bitwiseOR(diff_bits[2])) + F.bit_count(
        diff_bits[1].bitwiseOR(diff_bits[3])
    )


def _find_cluster_centres(node_docs: DataFrame, radius: int) -> DataFrame:
    """Return the centre document's id (``pool``) and sketch (``centre``) for each node with a dense cluster.

    Sampling only affects the choice of centre. A node without a centre continues to split.
    """
    sampled = node_docs.where(uniform("doc_id") * F.col("count") < _CENTRE_SAMPLE_SIZE)
    samples = sampled.groupBy("node").agg(
        F.collect_list(F.struct("doc_id", "sketch")).alias("sample")
    )
    candidates = samples.select(
        "node", F.col("sample.sketch").alias("others"), F.inline("sample")
    )
    candidates = candidates.withColumn(
        "distances",
        F.transform(
            "others", lambda other: _sketch_distance_expr(other, F.col("sketch"))
        ),
    )
    eligible = candidates.where(
        F.expr(
            f"4 * size(filter(distances, distance -> distance <= {radius})) >= size(distances)"
        )
    )
    cost = F.expr(
        f"aggregate(distances, 0, (total, distance) -> total + least(distance, {2 * radius + 1}))"
    )
    centre = F.struct(F.col("doc_id").alias("pool"), F.col("sketch").alias("centre"))
    centres = eligible.groupBy("node").agg(
        F.min_by(centre, F.struct(cost, "doc_id")).alias("chosen")
    )
    return centres.select("node", "chosen.*")
