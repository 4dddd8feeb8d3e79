"""Tests that the transducer's token counts match the reference tokenizers library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealwake.llm import token_counts
from dealwake.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    read_corpus_table,
    tokenizer_path,
)
from dealwake.llm.queries import token_counts as token_counts_job
from dealwake.llm.token_counts import count_block_tokens, count_tokens
from dealwake.llm.transducer import CountingTransducer
from tests.llm.corpora import create_documents_df, physical_plan, generate_text

EDGE_CASE_FRAGMENTS = [
    *"'srevltdm S!.1²İΣßé\n\t\0\x1c\x85\xa0\u0301\u0338\u200b漢😀",
    "'ll",
    "aaaa",
    "</w>",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))


def expected_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    ),
    st.integers(1, 9),
)
def test_counts_match_reference_for_any_text_and_chunk_size(
    transducer, library, texts, chunk_chars
):
    assert count_block_tokens(
        transducer, texts, chunk_chars
    ).tolist() == expected_token_counts(library, texts)


def test_counts_match_reference_for_concatenated_vocab_tokens(transducer, library):
    rng = random.Random(1)
    subwords = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    texts = ["".join(rng.choices(subwords, k=3)) for _ in range(3000)]
    assert count_block_tokens(transducer, texts, 16).tolist() == expected_token_counts(
        library, texts
    )


def test_state_is_preserved_across_windows_and_cache_eviction(
    transducer, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_WINDOW_CHARS", 100)
    monkeypatch.setattr(token_counts, "_MAX_STATES", 20)
    texts = [
        generate_text(random.Random(2), 400).replace(" ", ""),
        "x" + "ha" * 999,
        "!" * 1001,
    ]
    assert count_block_tokens(transducer, texts, 7).tolist() == expected_token_counts(
        library, texts
    )


def test_counts_match_reference_on_sample_data(spark, sample_dir, library):
    doc_ids, texts = zip(
        *read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = expected_token_counts(library, texts)
    assert token_counts_job(spark, sample_dir).collect() == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]


def test_handles_edge_case_rows(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "x" + "a" * 300_000),
        (4, "It's 42"),
        (4, "It's 42"),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert [row.n_tokens for row in counts_df.collect()] == expected_token_counts(
        library, [text for _, text in rows]
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert (
        count_tokens(
            create_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(tokenizer_path(TRAINING_TOKENIZER))
