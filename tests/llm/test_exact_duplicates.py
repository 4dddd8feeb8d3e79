"""Tests for Golomb coding round trips and for exact deduplication against a simple group-by reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealwake.llm import golomb
from dealwake.llm.exact_duplicates import (
    drop_exact_duplicates,
    group_exact_duplicates,
    flag_duplicate_candidates,
)
from dealwake.llm.queries import exact_duplicate_groups
from dealwake.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.comparison import assert_matches_sql
from tests.llm.corpora import create_documents_df

LONG_TEXT = "ba " * 400_000
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, "École"),
        (4, "ÉCOLE"),
        (5, "école"),
        (6, "école "),
        (None, "école"),
        (None, "alone"),
    ],
    *[
        (7, LONG_TEXT + "a"),
        (8, LONG_TEXT + "b"),
        (9, LONG_TEXT.upper() + "A"),
        (10, "twice"),
        (10, "twice"),
    ],
    *((100 + n, "hot" if n % 3 == 0 else f"text {n}") for n in range(300)),
]


def normal(text):
    return (text or "").encode().lower()


def expected_keep_ids():
    return {
        normal(text): doc_id
        for doc_id, text in sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0)
    }


@settings(deadline=None)
@given(
    st.integers(1, 2**50).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(0, size - 1)))
    )
)
def test_golomb_coding_round_trips(case):
    universe_size, values = case[0], sorted(case[1])
    assert (
        golomb.decode(
            golomb.encode(np.array(values, np.int64), universe_size),
            len(values),
            universe_size,
        ).tolist()
        == values
    )


def test_golomb_coding_uses_under_twelve_bits_per_fingerprint():
    values = np.sort(random.Random(1).sample(range(10_000_000), 10_000))
    assert len(golomb.encode(values, 10_000_000)) * 8 < 12 * len(values)


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir), EXACT_DUPLICATE_GROUPS, sample_dir
    )


@pytest.mark.parametrize("false_alarms", [0.001, 50])
def test_groups_edge_case_rows_regardless_of_fingerprint_collisions(
    spark, without_broadcasts, false_alarms
):
    group_sizes = Counter(normal(text) for _, text in EDGE_CASE_ROWS)
    keep_ids = expected_keep_ids()
    expected = Counter(
        (
            doc_id,
            keep_ids[text],
            group_sizes[text],
            doc_id == keep_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in ((doc_id, normal(text)) for doc_id, text in EDGE_CASE_ROWS)
    )
    assert (
        Counter(
            map(
                tuple,
                group_exact_duplicates(
                    create_documents_df(spark, EDGE_CASE_ROWS), false_alarms
                ).collect(),
            )
        )
        == expected
    )


def test_candidate_filter_is_selective_and_misses_no_duplicates_after_repartition(
    spark,
):
    df = create_documents_df(spark, [(n, f"text {n % 990}") for n in range(1000)])
    is_candidate = flag_duplicate_candidates(df)["suspect"].isNotNull()
    duplicate_ids = {*range(10), *range(990, 1000)}
    candidate_ids = {row.doc_id for row in df.where(is_candidate).collect()}
    assert duplicate_ids <= candidate_ids and len(candidate_ids) < 30
    assert duplicate_ids <= {
        row.doc_id for row in df.repartition(5, "doc_id").where(is_candidate).collect()
    }


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(deduplicated_df.select("doc_id", "suspect").collect()) == Counter(
        (n, "extra") for n in expected_keep_ids().values()
    )


def test_no_rows_are_lost_when_partition_ids_change_downstream(spark):
    df = create_documents_df(spark, [(n, f"text {n % 390}") for n in range(400)])
    deduplicated_df = drop_exact_duplicates(df)
    assert sorted(row.doc_id for row in deduplicated_df.coalesce(1).collect()) == list(
        range(10, 400)
    )
    assert len(df.union(deduplicated_df).collect()) == 400 + 390


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
