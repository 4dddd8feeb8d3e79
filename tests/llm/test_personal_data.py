"""Tests for PII seed detection against reference regexes and for pattern bootstrapping. All PII is synthetic."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dealwake.llm.personal_data import BOOTSTRAPPED_ENTITY_TYPE, find_personal_data
from dealwake.llm.queries import personal_data_spans, read_corpus_table
from dealwake.llm.seed_entities import SEED_ENTITY_TYPES, find_seed_spans
from tests.llm.corpora import create_documents_df, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(entity_type, text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn_sum = sum(
        digit * 2 - 9 * (digit > 4) if index % 2 else digit
        for index, digit in enumerate(digits)
    )
    if entity_type == "ip":
        return max(map(int, text.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[entity_type]


def find_reference_spans(text):
    matches = (
        (entity_type, match)
        for entity_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (entity_type, *match.span())
        for entity_type, match in matches
        if is_valid_match(entity_type, match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (aé٣1",
                "0000",
                "256",
                "1.2",
                "b.c",
                "@d.e",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
def test_seed_spans_equal_valid_leftmost_regex_matches(fragments):
    assert find_seed_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_detects_only_seed_entities_in_sample_data(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == entity_type for span in spans)
            for entity_type in SEED_ENTITY_TYPES
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_bootstrapping_discovers_new_identifiers_from_seeds(spark, without_broadcasts):
    rng = random.Random(1)
    handles = [f"@user_{n}" for n in range(8)]
    account_ids = ["QX-77120", "QX-90455"]
    phrases = [
        *(f"reach me: p{n}@mail.example" for n in range(10)),
        *(f"Reach me: {handle}" for handle in handles),
        # This pattern matches no seeds, so it can only be learned from the bootstrapped handles.
        *(f"account holder {entity}" for entity in [*handles, *account_ids]),
        # Low-precision pattern: a common word precedes many seeds, but far more ordinary words.
        *(f"ba q{n}@mail.example" for n in range(10)),
        "ba 2024-01-31",
        # Repeated occurrences of a single seed are not enough to support a pattern.
        *["order of solo@mail.example"] * 10,
        "order of 1234567",
    ]
    texts = [
        f"{generate_text(rng, 80)} {phrase} {generate_text(rng, 80)}"
        for phrase in phrases
    ]
    result = find_personal_data(create_documents_df(spark, enumerate(texts)))
    spans = [
        (row.doc_id, span)
        for row in result.spans.collect()
        for span in row.spans
        if span.kind == BOOTSTRAPPED_ENTITY_TYPE
    ]
    assert sorted(texts[n][span.start : span.end] for n, span in spans) == sorted(
        [*handles * 2, *account_ids]
    )
    assert all(row.confidence >= 0.5 for row in result.patterns.collect())


def test_bootstrapping_runs_to_convergence_on_long_pattern_chain(spark):
    # Synthetic emails and handles. Each pattern matches one group and the next, so each needs its own iteration.
    groups = [
        [f"p{n}@mail.example" for n in range(8)],
        *([f"@user{hop}_{n}" for n in range(8)] for hop in range(8)),
    ]
    pattern_chain = zip("abcdefgh", groups, groups[1:])
    texts = [
        f"{context}a {context}b {entity} {context}c {context}d"
        for context, known, new in pattern_chain
        for entity in known + new
    ]
    rows = find_personal_data(
        create_documents_df(spark, enumerate(texts))
    ).spans.collect()
    entities = {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == BOOTSTRAPPED_ENTITY_TYPE
    }
    assert entities == {entity for group in groups[1:] for entity in group}


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " 😀 x@y.example"
    rows = [
        (1, None),
        (2, ""),
        (None, "10.0.0.1"),
        (3, long_text),
        *[(4, "+1.2.3.4 555 010")] * 2,
        (5, "7"),
    ]
    overlapping_spans = [("phone", 0, 16), ("ip", 1, 8)]
    expected = [
        [],
        [],
        [("ip", 0, 8)],
        [("email", 600_004, 600_015)],
        overlapping_spans,
        overlapping_spans,
        [],
    ]
    actual = find_personal_data(create_documents_df(spark, rows)).spans.collect()
    assert sorted(actual, key=lambda row: row[0] or 0) == sorted(
        zip((doc_id for doc_id, _ in rows), expected), key=lambda row: row[0] or 0
    )
    assert find_personal_data(create_documents_df(spark, [])).spans.collect() == []
