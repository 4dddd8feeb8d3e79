"""Near-duplicate detection using a chosen-path set similarity join on word shingles.

Documents with identical shingle sets are deduplicated first. The trees use only MinHash tokens and short sketches.
Text is fetched only for documents in a candidate pool, every edge is verified against the full shingle sets, and
each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwake.llm.arrays import label_components
from dealwake.llm.chosen_paths import ChosenPathIndex
from dealwake.llm.components import connected_components
from dealwake.llm.frames import Lookup, map_groups
from dealwake.llm.shingles import (
    SIGNATURE_SCHEMA,
    compute_shingle_sets,
    compute_signatures,
    find_similar_pairs,
)
from dealwake.llm.texts import blocks, map_texts, text_bytes
from dealwake.workspace import materialize

# Approximate maximum number of shingles per block of a candidate pool. A single large document may exceed it.
_BLOCK_SHINGLES = 500_000


def group_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
    leaf_size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split into words on ASCII whitespace, and A-Z are lowercased. Two documents match if the Jaccard
    similarity of their ``width``-word shingle sets is at least ``similarity``. A pair exactly at the threshold is
    found with probability ``recall``, and pairs below it never match. The smallest id in each connected component
    is kept.

    Text shorter than ``width`` words forms a single shingle. Text that is null or has no words matches nothing.
    Rows with a null id match nothing and are kept. Rows with the same id belong to the same component. Other
    columns are ignored.
    """
    signatures, components = _compute_signatures_and_components(
        documents, width, ChosenPathIndex(similarity, recall, leaf_size, seed)
    )
    component_id = F.coalesce("component_id", "doc_id")
    return components.join_to(signatures, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates` with the given options, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(documents, **options).where("NOT kept").select("doc_id")
    )
    keyed_df = documents.select("doc_id", F.struct("*").alias("row"))
    return (
        Lookup(duplicate_ids, "doc_id").join_to(keyed_df, "left_anti").select("row.*")
    )


def _compute_signatures_and_components(
    documents: DataFrame, width: int, index: ChosenPathIndex
) -> tuple[DataFrame, Lookup]:
    """Return every row's signature and a connected-component lookup for documents with at least one match."""
    if not (
        0 < index.similarity <= 1
        and 0 < index.recall < 1
        and width > 0
        and index.leaf_size > 1
    ):
        raise ValueError(
            "similarity must be in (0, 1], recall in (0, 1), width positive and leaf_size at least 2"
        )

    def compute_batch_signatures(texts: list[bytes]) -> list[tuple]:
        return compute_signatures(texts, width)

    texts = documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    signatures = texts.select(
        "doc_id",
        map_texts(compute_batch_signatures, SIGNATURE_SCHEMA).alias("signature"),
    )
    signatures = materialize(signatures.select("doc_id", "signature.*"))
    unique_signatures, duplicate_edges = _deduplicate_signatures(
        signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    )

    pools = materialize(index.pools(unique_signatures, signatures.count()))
    candidate_ids = Lookup(pools.select("doc_id").distinct(), "doc_id")
    candidate_texts = materialize(candidate_ids.join_to(texts, "left_semi").distinct())
    verified_edges = _CandidateVerifier(
        candidate_texts, width, Fraction(str(index.similarity))
    ).links(pools, index.leaf_size)
    components = connected_components(
        verified_edges.union(duplicate_edges).toDF("left", "right")
    )
    return signatures, Lookup(
        components.withColumnRenamed("vertex", "doc_id"), "doc_id"
    )


def _deduplicate_signatures(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one signature per distinct shingle set, and edges from duplicates to their canonical document."""
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    canonical_lookup = Lookup(
        digest_groups.where("copies > 1").drop("copies"), "digest", 16
    )
    joined_df = canonical_lookup.join_to(signatures, "left", spread_by="doc_id")
    canonical_df = materialize(joined_df.where("doc_id = original").distinct())
    return joined_df.where("original IS NULL").union(canonical_df), joined_df.select(
        "doc_id", "original"
    )


class _CandidateVerifier:
    """Verify the candidates in each pool using exact Jaccard similarity."""

    def __init__(self, texts: DataFrame, width: int, similarity: Fraction) -> None:
        self._texts = texts
        self._width = width
        self._similarity = similarity.limit_denominator(1_000_000)

    def links(self, pools: DataFrame, block_size: int) -> DataFrame:
        """Return (``doc_id``, ``root``) edges with the same connectivity as the similar pairs in each pool.

        Each pool is hash-partitioned into blocks, and each block is compared with itself and the pool's center.
        Documents connected to the center are marked ``settled`` and need no further comparison with each other, so
        a large cluster of true near-duplicates takes linear work. The rest are compared with every block in the pool.
        """
        load = F.least(
            F.greatest(F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / block_size)),
            F.lit(1.0),
        )
        members = pools.withColumn("load", load)
        block_counts = members.groupBy("pool").agg(
            F.ceil(F.sum("load")).alias("blocks")
        )
        large_pools = Lookup(block_counts.where("blocks > 1"), "pool")
        members = large_pools.join_to(members, "left", spread_by="doc_id")
        tiles = members.selectExpr(
            "pool", "pmod(xxhash64(doc_id), coalesce(blocks, 1)) AS tile", "doc_id"
        )
        centers = large_pools.rows.selectExpr(
            "pool", "explode(sequence(0, blocks - 1)) AS tile", "pool AS doc_id"
        )
        intra_block_edges = materialize(self._compare(tiles.union(centers)))
        if not large_pools.count:
            return intra_block_edges.select("doc_id", "root")

        center_matches = (
            intra_block_edges.where("settled")
            .select("pool", "doc_id", "settled")
            .distinct()
        )
        members = members.where("blocks > 1").join(
            center_matches, ["pool", "doc_id"], "left"
        )
        cross_block_edges = self._compare(
            _build_pending_block_pairs(materialize(members.fillna({"settled": False})))
        )
        return intra_block_edges.union(cross_block_edges).select("doc_id", "root")

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Compare the documents in each tile and return those with a match.

        ``root`` is the smallest id in the document's component, and ``settled`` is true if that component
        contains the pool's center.
        """
        width, similarity = self._width, self._similarity

        def verify_candidates(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[tuple]:
            for start, end in pairwise(bounds):
                tile = batch[start:end].sort_by("doc_id")
                ids = tile["doc_id"].to_numpy()
                pool = tile["pool"].to_numpy()
                shingle_sets = [
                    shingles
                    for texts in blocks(tile["text"])
                    for shingles in compute_shingle_sets(texts, width)
                ]
                roots = label_components(
                    len(ids), *find_similar_pairs(shingle_sets, similarity)
                )
                matched = np.bincount(roots)[roots] > 1
                yield pool[matched], ids[matched], ids[roots][matched], np.isin(
                    roots[matched], roots[ids == pool]
                )

        schema = "pool bigint, doc_id bigint, root bigint, settled boolean"
        return map_groups(
            Lookup(tiles, "doc_id").join_to(self._texts),
            ["pool", "tile"],
            verify_candidates,
            schema,
        )


def _build_pending_block_pairs(members: DataFrame) -> DataFrame:
    """Build the block pairs that still need to be compared.

    Each pool is rehashed into blocks, with documents not connected to the center in the lowest-numbered blocks.
    Each of those blocks is paired with every later block.
    """
    block_counts = members.groupBy("pool").agg(
        F.expr("ceil(sum(if(settled, 0, load))) AS open"),
        F.expr("greatest(ceil(sum(if(settled, load, 0))), 1) AS closed"),
    )
    members = Lookup(block_counts.where("open > 0"), "pool").join_to(
        members, spread_by="doc_id"
    )
    block = F.expr(
        "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    )
    other_block = F.expr("explode(sequence(0, if(settled, open, open + closed) - 1))")
    pairs = (
        members.withColumn("block", block)
        .withColumn("other", other_block)
        .where("block != other")
    )
    return pairs.selectExpr(
        "pool",
        "least(block, other) * (open + closed) + greatest(block, other) AS tile",
        "doc_id",
    )
