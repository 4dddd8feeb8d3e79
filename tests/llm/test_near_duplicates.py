"""Tests for the Chosen Path similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dealwake.llm.chosen_paths import ChosenPathIndex
from dealwake.llm.near_duplicates import group_near_duplicates
from dealwake.llm.queries import near_duplicate_groups
from dealwake.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from dealwake.llm.shingles import SIGNATURE_SCHEMA, compute_signatures
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    least_connected,
    generate_text,
    table,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width, similarity):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    threshold = Fraction(str(similarity))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if x & y and len(x & y) >= threshold * len(x | y)
    ]
    roots = least_connected((doc_id for doc_id, _ in valid_docs), edges)
    return Counter(
        (n, len(shingle_set), roots.get(n, n), roots.get(n, n) == n)
        for n, shingle_set in shingle_sets
    )


def collect_duplicate_groups(spark, rows, **options):
    return Counter(
        map(
            tuple,
            group_near_duplicates(
                create_documents_df(spark, rows), **options
            ).collect(),
        )
    )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS, sample_dir
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Ba\tde"),
        (5, "ba  DE "),
        (6, "ba"),
        (7, "É"),
        (8, "é"),
        (None, "ba"),
    ]
    rows += [
        (9, long_text),
        (10, replace_random_words(rng, long_text, 100)),
        (11, long_text[: len(long_text) // 2] + generate_text(rng, 30_000)),
    ]
    rows += [
        (12, "ki lo"),
        (12, "ki lo"),
        (13, "mu na"),
        (13, "ba de"),
        (-(2**62), "mu na"),
    ]
    for pair in range(100):
        words = [f"w{pair}_{index}" for index in range(24)]
        # Sharing 16 of 20 shingles exactly meets the Jaccard threshold; 15 of 20 falls below it.
        rows += [
            (100 + 2 * pair, " ".join(words)),
            (101 + 2 * pair, " ".join(words[: 20 - pair % 2])),
        ]
    assert collect_duplicate_groups(spark, rows) == brute_force_groups(rows, 5, 0.8)


def test_matches_brute_force_on_dense_clusters_chains_and_shared_passages(
    spark, without_broadcasts
):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 40)
    revisions = [generate_text(rng, 150)]
    for _ in range(40):
        revisions.append(replace_random_words(rng, revisions[-1], 3))
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(1, 8)) for _ in range(150)),
        *revisions,
        *[generate_text(rng, 50)] * 100,
    ]
    texts += [f"{passage} {generate_text(rng, 60)}" for _ in range(100)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    assert collect_duplicate_groups(
        spark, rows, width=3, similarity=0.85, leaf_size=30
    ) == brute_force_groups(rows, 3, 0.85)


def test_candidate_buckets_limit_replication_and_exclude_unrelated_documents(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 200)
    texts = [
        (
            replace_random_words(rng, base_text, 1)
            if n < 1000
            else generate_text(rng, 50)
        ).encode()
        for n in range(3000)
    ]
    signatures_df = table(
        spark,
        enumerate(compute_signatures(texts, 3)),
        f"doc_id bigint, signature {SIGNATURE_SCHEMA}",
    )
    buckets_df = ChosenPathIndex(0.85, 0.99, 50).pools(
        signatures_df.select("doc_id", "signature.*"), len(texts)
    )
    num_memberships, num_docs, max_doc_id = buckets_df.agg(
        F.count("*"), F.countDistinct("doc_id"), F.max("doc_id")
    ).first()
    assert (num_docs, max_doc_id) == (1000, 999)
    assert num_memberships <= 10 * num_docs


def test_tree_count_grows_with_recall_and_corpus_size():
    assert ChosenPathIndex(1, 0.99, 500).trees(10**6) == 1
    baseline = ChosenPathIndex(0.85, 0.99, 500)
    assert (
        ChosenPathIndex(0.85, 0.9, 500).trees(10**4)
        < baseline.trees(10**4)
        < baseline.trees(10**10)
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert not collect_duplicate_groups(spark, [])
    with pytest.raises(ValueError, match="similarity"):
        collect_duplicate_groups(spark, [], similarity=85)
