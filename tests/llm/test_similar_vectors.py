"""Tests for embedding similarity links and connected components against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from dealwake.llm.queries import read_corpus_table, similar_vector_groups
from dealwake.llm.similar_vectors import group_similar_vectors, estimate_link_recall
from tests.llm.corpora import least_connected, table


def create_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<double>, label int")


def brute_force_groups(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = least_connected(ids, ids[np.argwhere(adjacency)])
    return {
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }


def vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert set(
        similar_vector_groups(spark, sample_dir).collect()
    ) == brute_force_groups(rows)


@pytest.mark.parametrize("pivots, block_size", [(2048, 40), (60, 25)])
def test_groups_dense_clusters_duplicates_and_chains_across_blocks(
    spark, without_broadcasts, pivots, block_size
):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    for _ in range(20):
        chain.append(vector_at_cosine(rng, chain[-1], 0.988))
    cluster = [
        vector_at_cosine(rng, centre, rng.uniform(0.98, 1)) * rng.uniform(0.1, 9)
        for _ in range(120)
    ]
    vectors = [*cluster, *[centre] * 50, *chain, *rng.normal(size=(200, 32))]
    rows = [
        (int(n), vector.tolist(), int(n % 7 == 0))
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    groups_df = group_similar_vectors(
        create_embeddings_df(spark, rows), pivots=pivots, block_size=block_size
    )
    assert set(groups_df.collect()) == brute_force_groups(rows)


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(3000, 64))
    paired_vectors = [
        vector_at_cosine(rng, base, 0.9801 if n < 2000 else 0.9799)
        for n, base in enumerate(base_vectors)
    ]
    df = create_embeddings_df(
        spark,
        [
            (n, vector.tolist(), 0)
            for n, vector in enumerate([*base_vectors, *paired_vectors])
        ],
    )
    groups_df = group_similar_vectors(df)
    linked_ids = [row.vec_id for row in groups_df.where("n_links > 0").collect()]
    assert all(n % 3000 < 2000 for n in linked_ids) and len(linked_ids) >= 0.99 * 4000
    half_recall_df = groups_df.selectExpr(
        "vec_id", "if(vec_id < 3000, n_links, 0) AS n_links"
    )
    assert (
        estimate_link_recall(df, half_recall_df, block_size=500)
        == sum(n % 100 == 0 and n < 3000 for n in linked_ids) / 40
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singleton_rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    singleton_rows += [
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
        (24, [-1.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1e200, 1e198], 1),
        (31, [1e-200, 0.0], 1),
        (32, [1.0, 0.0], 1),
        (32, [1.0, 0.0], 1),
    ]
    expected = [
        *((n, 0, n, True) for n, _, _ in singleton_rows),
        *((n, 3, 30, n == 30) for n, _, _ in linked_rows),
    ]
    assert Counter(
        group_similar_vectors(
            create_embeddings_df(spark, singleton_rows + linked_rows)
        ).collect()
    ) == Counter(expected)
    assert group_similar_vectors(create_embeddings_df(spark, [])).collect() == []
