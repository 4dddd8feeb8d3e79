"""Tests for CRF inference against brute-force enumeration, and for the tagger's held-out accuracy and edge cases."""

import random
from itertools import product

import numpy as np
import pytest

from dealwake.llm.crf import forward_backward
from dealwake.llm.queries import read_corpus_table, toxicity_scores
from dealwake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tests.llm.corpora import (
    TOXIC_WORDS,
    SYLLABLES,
    create_documents_df,
    replace_random_words,
    add_toxic_words,
    labels,
    physical_plan,
    generate_text,
)


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    log_odds = rng.normal(0, 3, length)
    follows_previous = rng.random(length) < 0.7
    coupling = rng.normal(0, 2)
    follows_previous[0] = False
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ follows_previous[1:]
    probabilities = np.exp(tag_sequences @ log_odds + coupling * pair_counts)
    probabilities /= probabilities.sum()
    marginals, expected_pairs = forward_backward(log_odds, follows_previous, coupling)
    assert marginals == pytest.approx(probabilities @ tag_sequences)
    assert expected_pairs == pytest.approx(probabilities @ pair_counts)


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    scores_df = toxicity_scores(spark, large_sample_dir)
    held_out_rows = (
        scores_df.join(read_corpus_table(spark, large_sample_dir, "labels"), "doc_id")
        .where("held_out")
        .collect()
    )
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        predictions = [row.predicted for row in held_out_rows if row.toxic == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic insults, including some with a shared stem, and many near-duplicates of one toxic text."""
    rng = random.Random(1)
    insults = [*TOXIC_WORDS * 3, *(f"zurkl{suffix}" for suffix in SYLLABLES[:8])]
    duplicated_text = f"harmless bystander grozzle {generate_text(rng, 60)} snarfwit"
    texts = [
        (
            add_toxic_words(rng, generate_text(rng, 60), insults)
            if n % 4 == 0
            else generate_text(rng, 60)
        )
        for n in range(400)
    ]
    texts += [
        f"{duplicated_text} {replace_random_words(rng, 'a b', 1)}" for _ in range(30)
    ]
    label_rows = [
        *((n, int(n % 4 == 0 or n >= 400)) for n in range(430)),
        (None, 1),
        (5, None),
        (0, 1),
        (500, 0),
    ]
    return fit_toxicity(
        create_documents_df(spark, [*enumerate(texts), (500, None)]),
        labels(spark, label_rows),
    )


def test_learns_spans_from_document_level_labels(spark, model):
    texts = [
        "😀 wé “GROZZLE” ba de snarfwit, ki",
        "ba zurklva de zurklwé ki zurkltu",
        "harmless bystander " * 3,
    ]
    tagged_df = model.tag(create_documents_df(spark, enumerate(texts)))
    rows = tagged_df.collect()
    assert [[row.text[start:end] for start, end in row.spans] for row in rows] == [
        ["GROZZLE", "snarfwit"],
        ["zurklva", "zurklwé", "zurkltu"],
        [],
    ]
    assert [row.score >= TOXICITY_THRESHOLD for row in rows] == [True, True, False]
    assert "Exchange" not in physical_plan(tagged_df)


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(2), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " !? "),
        (4, long_text),
        (5, f"{long_text} {' ba '.join(TOXIC_WORDS)}"),
        (None, "ba"),
        (2, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    scores = [row.score for row in model.tag(documents_df).select("score").collect()]
    assert scores[0] == scores[1] == scores[2] == min(scores)
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        doc_id == 5 for doc_id, _ in rows
    ]
    non_toxic_df = model.drop_toxic(documents_df)
    assert non_toxic_df.columns == documents_df.columns
    assert non_toxic_df.select("doc_id", "score").collect() == [
        (doc_id, "extra") for doc_id, _ in rows if doc_id != 5
    ]
    assert model.judge([b""]) == [(scores[0], 0, [])]


def test_learns_phrases_from_span_annotations(spark):
    rng = random.Random(3)
    prefixes = [generate_text(rng, 20) + " " for _ in range(100)]
    rows = [
        (n, f"{prefix}{'go fumble off ' * (n % 2)}{generate_text(rng, 20)}")
        for n, prefix in enumerate(prefixes)
    ]
    spans = [(n, len(prefixes[n]), len(prefixes[n]) + 13) for n in range(1, 100, 2)]
    annotations_df = spark.createDataFrame(spans, "doc_id bigint, start int, end int")
    model = fit_toxicity(
        create_documents_df(spark, rows),
        labels(spark, [(n, n % 2) for n in range(100)]),
        annotations_df,
    )
    assert model.chain.coupling > 0
    assert model.judge([b"ba go fumble off de"])[0][2] == [(3, 16)]


def test_model_trained_without_toxic_examples_drops_nothing(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df, labels(spark, []))
    assert model.tag(empty_df).collect() == []
    assert model.drop_toxic(create_documents_df(spark, [(1, "grozzle")])).count() == 1
