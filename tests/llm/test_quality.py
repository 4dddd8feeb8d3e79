"""Tests for the quality rule ensemble, covering held-out accuracy and edge-case rows."""

import math
import random

import pytest

from dealwake.llm.quality import (
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    extract_path_rules,
)
from dealwake.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpora import create_documents_df, labels, physical_plan, generate_text


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").collect()
    for label in (0, 1):
        predictions = [row.predicted for row in held_out if row.quality == label]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_sparse_ensemble_detects_low_quality_using_full_text(spark):
    rng = random.Random(1)
    # Generate synthetic low-quality texts by uppercasing them or repeating a single word.
    corruptions = [str.upper, lambda text: f"{text.split()[0]} " * 60]
    rows = [
        (
            n,
            (
                generate_text(rng, 60)
                if n % 2
                else corruptions[n // 2 % 2](generate_text(rng, 60))
            ),
        )
        for n in range(200)
    ]
    labels_df = labels(
        spark,
        [*((n, n % 2) for n in range(120)), (0, 0), (None, 1), (121, None), (999, 1)],
    )
    ensemble = fit_rule_ensemble(
        create_documents_df(spark, [*rows, rows[0]]), labels_df, per_class=50
    )
    assert 0 < len(ensemble.weights) < 40

    text_with_corrupt_suffix = (
        generate_text(rng, 500) + generate_text(rng, 100_000).upper()
    )
    edge_cases = [
        (300, None),
        (301, ""),
        (None, rows[1][1]),
        rows[1],
        (302, text_with_corrupt_suffix),
    ]
    scored_df = ensemble.score(create_documents_df(spark, [*rows[120:], *edge_cases]))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert all((scores[n] >= 0.5) == n % 2 for n in range(120, 200))
    assert 0 <= scores[300] == scores[301] <= 1
    assert scores[None] == scores[1] > 0.5 > scores[302]
    assert "Exchange" not in physical_plan(scored_df)


def test_score_is_sigmoid_of_weighted_rule_sum(spark):
    short_rule = Rule((("words", "<=", 2.0),))
    uppercase_rule = Rule((("upper_case_share", ">", 0.5), ("words", ">", 1.0)))
    scored_df = RuleEnsemble(0.5, {short_rule: -1.0, uppercase_rule: -2.0}).score(
        create_documents_df(spark, enumerate(["a b c", "AB", "AB CD"]))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in (0.5, -0.5, -2.5)]
    )


def test_extracts_one_rule_per_tree_path():
    tree = """header
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 1.0"""
    assert [rule.conditions for rule in extract_path_rules(tree)] == [
        (("words", "<=", 9.5),),
        (("words", "<=", 0.0001),),
        (("words", "<=", 9.5), ("words", ">", 0.0001)),
        (("words", ">", 9.5),),
    ]


def test_score_is_constant_when_a_class_is_missing(spark):
    assert fit_rule_ensemble(
        create_documents_df(spark, [(1, "ba")]), labels(spark, [(1, 1)])
    ) == RuleEnsemble(math.log(2), {})
    empty_df = create_documents_df(spark, [])
    assert (
        fit_rule_ensemble(empty_df, labels(spark, [])).score(empty_df).collect() == []
    )
