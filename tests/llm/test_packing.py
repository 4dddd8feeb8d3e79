"""Tests for token ID parity with the reference tokenizer, packing plan optimality and packing round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealwake.llm.packing import assemble_sequences, pack_documents
from dealwake.llm.packing_plan import plan_windows, solve_repeats_nnls
from dealwake.llm.queries import (
    TRAINING_TOKENIZER,
    packed_pieces,
    read_corpus_table,
    tokenizer_path,
    training_pieces,
)
from dealwake.llm.token_ids import CachedWordEncoder
from tests.llm.corpora import create_documents_df, physical_plan, generate_text, table

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r'sa1!.,×éß\0\x1c\x85\xa0\u1680\u2003\u3000漢😀",
    " the",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return CachedWordEncoder(tokenizer_path(TRAINING_TOKENIZER))


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the lengths ordered by sequence ID."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [length for _, length in sorted(lengths.items())]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoder_matches_reference_tokenizer(encoder, library, texts):
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    combinations = np.array(
        [
            sizes
            for sizes in combinations_with_replacement(range(25), 3)
            if sum(sizes) == 24
        ]
    )
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=25)[1:] for sizes in combinations]
    )
    demand = (
        np.random.default_rng(seed).integers(0, 10 ** (2 * seed + 1), 24).astype(float)
    )
    repeats = solve_repeats_nnls(combinations, np.concatenate([[0], demand]))
    neg_gradient = packing_matrix @ (demand - repeats @ packing_matrix)
    tolerance = 2e-3 + 2e-9 * demand.max()
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < tolerance
        and np.abs(neg_gradient[repeats > 0]).max() < tolerance
    )


@settings(deadline=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 50), st.integers(1, 30) | st.integers(1, 10**10)
    ),
    depth=st.integers(1, 4),
    bins=st.integers(1, 60),
)
def test_plan_exactly_covers_length_histogram(histogram, depth, bins):
    planned_counts = Counter()
    for free_space, contents, repeats in plan_windows(histogram, 50, depth, bins):
        assert (
            0 <= free_space == 50 - sum(length * count for length, count in contents)
            and repeats > 0
        )
        for length, count in contents:
            planned_counts[length] += count * repeats
    assert planned_counts == histogram


def test_least_squares_fills_windows_that_greedy_packing_would_not():
    # Greedy longest-first packing would pair the 40-token pieces and leave 20 tokens unused in those windows.
    assert [
        (batch.room, batch.repeats)
        for batch in plan_windows({40: 1000, 30: 2000}, 100, 3, 100)
    ] == [(0, 1000)]


def test_packing_is_lossless_and_efficient_on_sample_data(spark, sample_dir, library):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pieces_df = packed_pieces(spark, sample_dir)
    pieces = pieces_df.collect()
    by_document = defaultdict(list)
    for piece in sorted(pieces):
        by_document[piece.doc_id].append(piece)
    assert by_document.keys() == texts.keys()
    for doc_id, doc_pieces in by_document.items():
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert [*(piece.start for piece in doc_pieces), len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(
                token_ids_to_bytes(ids[piece.start :][: piece.length])
            )
            assert piece.doc_tokens == len(ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
    assert "Exchange hashpartitioning" not in physical_plan(pieces_df)


def test_documents_that_cannot_share_a_window_are_split_and_reassembled(
    spark, without_broadcasts
):
    ids = {
        n: list(range(100 * n + 1, 100 * n + 1 + (37 if n < 16 else 64)))
        for n in range(20)
    }
    rows = [
        *((n, token_ids_to_bytes(token_ids)) for n, token_ids in ids.items()),
        (30, None),
        (31, b""),
    ]
    df = table(spark, rows, "doc_id bigint, ids binary")
    pieces_df = pack_documents(df, 64)
    assert sequence_lengths(pieces_df.collect()) == [64] * 13 + [16]
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pieces_df, 64).collect()
    ]
    assert sorted(sum(sequences, [])) == sum(ids.values(), [])
    padded = assemble_sequences(
        pack_documents(df.where("doc_id = 0"), 64), 64, pad_id=9
    ).first()
    assert (padded.ids, padded.tokens, padded.offsets) == (
        token_ids_to_bytes(ids[0] + [9] * 27),
        37,
        [0],
    )


def test_handles_edge_case_rows(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "ba"),
        (3, generate_text(random.Random(1), 50_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    pieces = training_pieces(create_documents_df(spark, rows)).collect()
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        actual[piece.doc_id] += piece.ids
    for doc_id, text in rows:
        expected[doc_id] += token_ids_to_bytes(
            [*library.encode(text or "", add_special_tokens=False).ids, 1]
        )
    assert actual == expected and max(sequence_lengths(pieces)) == 2048
    assert training_pieces(create_documents_df(spark, [])).collect() == []


def test_long_and_short_documents_are_evenly_distributed_across_sequences(spark):
    # Every ninth document fills an entire window, so long documents account for half of the tokens.
    tokenized_df = spark.range(4500).selectExpr(
        "id AS doc_id", "binary(repeat('abcd', if(id % 9 = 0, 64, 8))) AS ids"
    )
    pieces = pack_documents(tokenized_df, 64).select("sequence_id", "length").collect()
    assert {piece.sequence_id for piece in pieces} == set(range(1000))
    long_doc_buckets = [
        piece.sequence_id // 50 for piece in pieces if piece.length == 64
    ]
    assert all(22 <= long_doc_buckets.count(bucket) <= 28 for bucket in range(20))
