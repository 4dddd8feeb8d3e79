"""Tests for span hashing, the hash table, word spans, connected components and lookup joins."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dealwake.llm.arrays import IntHashTable, label_components, hash_spans
from dealwake.llm.components import connected_components
from dealwake.llm.frames import Lookup
from dealwake.llm.texts import Words
from dealwake.session import MAX_BROADCAST_BYTES_CONF
from tests.llm.corpora import least_connected, physical_plan, table


def test_span_hashes_match_iff_bytes_match():
    data = bytes(random.Random(1).choices(b"\0a", k=300))
    spans = [(start, start + length) for start in range(260) for length in range(40)]
    hashes = hash_spans(np.frombuffer(data, np.uint8), *np.transpose(spans))
    texts = [data[start:end] for start, end in spans]
    assert len(set(texts)) == len(set(hashes)) == len(set(zip(texts, hashes)))


def test_hash_table_preserves_entries_on_resize():
    keys = np.arange(30_000, dtype=np.uint64) << np.uint64(21)
    hash_table = IntHashTable()
    for batch in np.array_split(np.arange(20_000), 7):
        hash_table.add(keys[batch], batch)
    assert hash_table.get(keys).tolist() == [*range(20_000), *[-1] * 10_000]


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=6), st.integers(-3, 3))
def test_neighbours_do_not_cross_text_boundaries(lengths, offset):
    words = Words.between_spaces([b"w " * length for length in lengths])
    text_ids = words.owners().tolist()
    expected = [
        (
            index + offset + 1
            if 0 <= index + offset < len(text_ids)
            and text_ids[index + offset] == text_id
            else 0
        )
        for index, text_id in enumerate(text_ids)
    ]
    assert words.neighbours(np.arange(len(words)) + 1, offset).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_local_components_match_reference(edges):
    assert dict(
        enumerate(label_components(20, *np.transpose(edges)))
    ) == least_connected(range(20), edges)


def test_graph_contraction_finds_chain_and_star_components(spark, without_broadcasts):
    chain = random.Random(2).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (-5, 2**62),
    ]
    edges_df = table(
        spark, [*edges, edges[0], (900, 900), (None, 3)], "left bigint, right bigint"
    )
    vertices = {vertex for edge in edges for vertex in edge}
    assert dict(
        connected_components(edges_df, task_links=20).collect()
    ) == least_connected(vertices, edges)


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_BROADCAST_BYTES_CONF, 1000)
    assert "BroadcastHashJoin" in physical_plan(
        Lookup(spark.range(10), "id").join_to(spark.range(5))
    )
    assert "Broadcast" not in physical_plan(
        Lookup(spark.range(100), "id").join_to(spark.range(5))
    )
