"""Find near-duplicate embeddings with a pivot-permutation index, verifying candidates by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm.arrays import label_components
from dealwake.llm.components import connected_components
from dealwake.llm.frames import Lookup, map_groups, to_matrix
from dealwake.llm.pivot_index import PivotIndex, candidate_pairs, rescale_vectors
from dealwake.operators.joins import union_by_name
from dealwake.workspace import materialize

_VECTOR_COLUMNS = ("label", "embedding")


def group_similar_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    *,
    pivots: int = 2048,
    nearest: int = 10,
    shared: int = 3,
    block_size: int = 1000,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Rows with the same ``label`` are linked if they are a candidate pair in the index and the cosine similarity of
    their ``embedding`` is at least ``threshold``. The index is fitted on a sample of at most ``pivots`` vectors and
    applied to every row. Exact duplicates are indexed once but each counts toward ``n_links``. Posting lists longer
    than ``block_size`` are compared block by block.

    A row has no links if its id or label is null, or its vector is null, zero or has a null or non-finite
    element. Vectors of different dimensions are not linked. Duplicate rows are linked to each other, rows
    with the same id belong to the same component, and other columns are ignored.
    """
    input_df = embeddings_df.select(F.col("vec_id").cast("bigint"), *_VECTOR_COLUMNS)
    valid_df = input_df.where(_is_valid_embedding())
    deduplicated_df = valid_df.groupBy(*_VECTOR_COLUMNS).agg(
        F.min("vec_id").alias("original"), F.count("*").alias("copies")
    )
    entries_df = materialize(
        deduplicated_df.withColumn("entry", F.monotonically_increasing_id())
    )
    index = PivotIndex.fit(entries_df, threshold, pivots, nearest, shared)
    matches_df = materialize(
        _verify_candidates(index, entries_df, threshold, block_size)
    )

    duplicate_lookup = Lookup(
        entries_df.where("copies > 1"), _VECTOR_COLUMNS, 8 * F.size("embedding") + 64
    )
    singletons_df = entries_df.where("copies = 1").withColumn(
        "vec_id", F.col("original")
    )
    members_df = union_by_name(
        [singletons_df, duplicate_lookup.join_to(valid_df, spread_by="vec_id")]
    ).drop(*_VECTOR_COLUMNS)
    members_df = materialize(members_df)
    edges_df = (
        matches_df.select("original", "root")
        .union(members_df.select("original", "vec_id"))
        .toDF("left", "right")
    )
    component_lookup = Lookup(
        connected_components(edges_df).withColumnRenamed("vertex", "vec_id"), "vec_id"
    )
    degree_lookup = Lookup(
        matches_df.groupBy("entry").agg(F.sum("links").alias("links")), "entry"
    )

    joined_df = component_lookup.join_to(
        degree_lookup.join_to(members_df, "left", spread_by="vec_id"), "left"
    )
    return union_by_name(
        [joined_df, input_df.where(~_is_valid_embedding()).select("vec_id")]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def estimate_link_recall(
    embeddings_df: DataFrame,
    groups_df: DataFrame,
    threshold: float = 0.98,
    sample_interval: int = 100,
    block_size: int = 2000,
) -> float:
    """Estimate the link recall of ``groups_df``, using rows whose id is divisible by ``sample_interval`` as queries.

    Queries are compared with all rows by brute force, in blocks. Recall is 1 if there are no true links.
    """
    valid_df = (
        embeddings_df.select("vec_id", *_VECTOR_COLUMNS)
        .where(_is_valid_embedding())
        .withColumn("length", F.size("embedding"))
    )
    is_query = F.col("vec_id") % sample_interval == 0
    block_counts_df = valid_df.groupBy("label", "length").agg(
        F.ceil(F.count_if(is_query) / block_size).alias("rows"),
        F.ceil(F.count("*") / block_size).alias("columns"),
    )
    with_block_counts_df = Lookup(
        block_counts_df.where("rows > 0"), ["label", "length"], 64
    ).join_to(valid_df, spread_by="vec_id")

    def assign_tiles(
        df: DataFrame, partition_axis: str, replicate_axis: str
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            partition_axis, F.pmod(F.xxhash64("vec_id"), F.col(partition_axis))
        ).withColumn("asks", F.lit(partition_axis == "rows"))
        return bucketed_df.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    def count_true_links(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[tuple]:
        for tile in (batch[start:end] for start, end in pairwise(group_offsets)):
            query_mask = tile["asks"].to_numpy(zero_copy_only=False)
            tile_vectors = to_matrix(tile["embedding"])
            yield (
                np.array(
                    [
                        (
                            _cosine_similarities(
                                tile_vectors[query_mask], tile_vectors[~query_mask]
                            )
                            >= threshold
                        ).sum()
                    ]
                ),
            )

    tiles_df = assign_tiles(
        with_block_counts_df.where(is_query), "rows", "columns"
    ).union(assign_tiles(with_block_counts_df, "columns", "rows"))
    link_counts_df = map_groups(
        tiles_df,
        ["label", "length", "rows", "columns"],
        count_true_links,
        "links bigint",
    )
    num_true_links = (
        link_counts_df.agg(F.sum("links")).first()[0] or 0
    ) - valid_df.where(is_query).count()
    return (
        groups_df.where(is_query).agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links
        else 1.0
    )


def _is_valid_embedding() -> Column:
    all_finite_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return F.expr(
        f"(vec_id IS NOT NULL AND label IS NOT NULL AND {all_finite_sql} AND exists(embedding, x -> x != 0)) IS TRUE"
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _verify_candidates(
    index: PivotIndex, entries_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity within each tile (a pair of posting list blocks).

    Return one row per linked entry and tile, with its number of ``links`` and component ``root`` in that tile.
    """
    key_size = index.key_size(entries_df.count(), block_size)
    min_shared = index.shared
    permutations_df = entries_df.withColumns(
        {"permutation": index.permutation(), "length": F.size("embedding")}
    )
    postings_df = index.postings(materialize(permutations_df), key_size)
    group_keys = ["label", "length", "list"]

    block_counts_df = postings_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_counts_df = Lookup(
        block_counts_df.where("blocks > 1"), group_keys, 64
    ).join_to(postings_df, "left", spread_by="entry")
    tiles_df = (
        with_block_counts_df.fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(entry), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *postings_df.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )

    def verify_candidates(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[tuple]:
        (
            entry_ids,
            original_ids,
            copy_counts,
            block_ids,
            low_blocks,
            high_blocks,
            last_pivots,
        ) = (
            batch[name].to_numpy()
            for name in (
                "entry",
                "original",
                "copies",
                "block",
                "low",
                "high",
                "last_pivot",
            )
        )
        permutations = to_matrix(batch["permutation"])
        vectors = batch["embedding"]
        for start, end in pairwise(group_offsets):
            if end - start < 2:
                continue
            tile = slice(start, end)
            left = np.flatnonzero(block_ids[tile] == low_blocks[start])
            right = np.flatnonzero(block_ids[tile] == high_blocks[start])
            tile_permutations = permutations[tile]
            candidate_mask = candidate_pairs(
                tile_permutations[left],
                tile_permutations[right],
                min_shared,
                key_size,
                last_pivots[start],
            )
            if low_blocks[start] == high_blocks[start]:
                candidate_mask &= left[:, None] < right
            if not candidate_mask.any():
                continue
            active_indices = np.ix_(
                candidate_mask.any(axis=1), candidate_mask.any(axis=0)
            )
            left = left[active_indices[0].ravel()]
            right = right[active_indices[1].ravel()]
            tile_vectors = to_matrix(vectors[tile])
            src, dst = np.nonzero(
                candidate_mask[active_indices]
                & (
                    _cosine_similarities(tile_vectors[left], tile_vectors[right])
                    >= threshold
                )
            )
            src, dst = left[src], right[dst]
            weights = copy_counts[tile][np.concatenate([dst, src])]
            link_counts = np.bincount(
                np.concatenate([src, dst]), weights, end - start
            ).astype(np.int64)
            root_ids = original_ids[tile][label_components(end - start, src, dst)]
            yield tuple(
                column[link_counts > 0]
                for column in (
                    entry_ids[tile],
                    original_ids[tile],
                    link_counts,
                    root_ids,
                )
            )

    output_schema = "entry bigint, original bigint, links bigint, root bigint"
    return map_groups(
        tiles_df, [*group_keys, "low", "high"], verify_candidates, output_schema
    )
