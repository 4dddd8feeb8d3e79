"""Toxic span detection with a linear-chain conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on token labels, taken directly from annotated spans when available. With only document-level
labels, token labels are first inferred from words and stems that are far more frequent in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealwake.llm.arrays import LOW_BYTE_MASKS, pack_leading_bytes, splitmix64
from dealwake.llm.crf import FEATURE_BITS, LinearChainCRF, fit_crf
from dealwake.llm.frames import sample_by_label, broadcast_object, with_struct_fields
from dealwake.llm.texts import Words, decode_utf8, build_case_folding_table, map_texts
from dealwake.llm.toxic_cues import tag_cue_tokens
from dealwake.workspace import materialize

# Documents scoring at or above this are toxic. False negatives cost more than false positives.
TOXICITY_THRESHOLD = 0.3

# Stem (prefix) lengths that let the CRF generalize to unseen word forms.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# An odd hash multiplier for each feature template: the word, its stems, and the previous and next words.
_TEMPLATE_MULTIPLIERS = splitmix64(np.arange(len(_STEM_LENGTHS) + 3)) | np.uint64(1)

# Marginals below this are excluded from a document's total, so long clean texts do not accumulate a toxic score.
_NOISE_FLOOR = 0.1

_PREDICTION_SCHEMA = "struct<score: double, toxic_tokens: double, spans: array<struct<start: bigint, end: bigint>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF with the calibration intercept and slope that map the log of summed marginals to document log odds."""

    chain: LinearChainCRF
    calibration: np.ndarray
    alphabet: np.ndarray

    def tag(self, documents: DataFrame) -> DataFrame:
        """Add each row's ``score`` (0 to 1), expected number of ``toxic_tokens`` and toxic ``spans``.

        Spans are runs of tokens with a toxic probability of at least 0.5, given as end-exclusive code point
        offsets. Texts are scored in full, without a shuffle. Null or empty text gets no spans and the lowest
        score, and identical texts get the same score. Existing columns with these names are replaced.
        """
        return with_struct_fields(
            documents, self._verdicts(documents), ("score", "toxic_tokens", "spans")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return documents.where(self._verdicts(documents)["score"] < threshold)

    def _verdicts(self, documents: DataFrame) -> Column:
        broadcast_model = broadcast_object(documents.sparkSession, self)

        def tag_toxic_spans(texts: list[bytes]) -> list[tuple]:
            return broadcast_model.value.judge(texts)

        return map_texts(tag_toxic_spans, _PREDICTION_SCHEMA)

    def judge(self, texts: list[bytes]) -> list[tuple]:
        """Predict the score, expected toxic token count and spans for each text in a block."""
        words = Words.folded([decode_utf8(text) for text in texts], self.alphabet)
        doc_indices = words.owners()
        marginals = self.chain.marginals(
            _extract_features(words), _has_previous_token(words)
        )
        totals = _totals(marginals, doc_indices, len(texts))
        scores = _sigmoid(self.calibration[0] + self.calibration[1] * np.log1p(totals))

        is_toxic = marginals >= 0.5
        first_tokens = np.flatnonzero(is_toxic & ~words.neighbours(is_toxic, -1))
        last_tokens = np.flatnonzero(is_toxic & ~words.neighbours(is_toxic, 1))
        spans: list[list[tuple]] = [[] for _ in texts]
        for doc_idx, start, end in zip(
            doc_indices[first_tokens],
            words.starts[first_tokens],
            words.ends[last_tokens],
            strict=True,
        ):
            spans[doc_idx].append(
                (start - words.origins[doc_idx], end - words.origins[doc_idx])
            )
        return list(zip(scores, totals, spans, strict=True))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    *,
    per_class: int = 3000,
    bytes_per_class: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``) and optional annotated ``spans`` (``doc_id, start, end``).

    Training uses at most ``per_class`` complete documents and ``bytes_per_class`` of text per label.
    Null labels are ignored. If no token is tagged toxic, e.g. when there are no toxic documents, every text
    is scored with the smoothed fraction of toxic labels.
    """
    sample, label_counts = sample_by_label(documents, labels, per_class)
    examples = _sample_within_budget(materialize(sample), bytes_per_class)
    is_toxic = np.array([example.label for example in examples], bool)
    folding_table = build_case_folding_table()
    words = Words.folded(
        [decode_utf8(example.text) for example in examples], folding_table
    )
    doc_indices = words.owners()
    tags = (
        tag_cue_tokens(_iter_token_forms(words), doc_indices, is_toxic)
        if spans is None
        else _tag_annotated_tokens(words, examples, spans)
    )

    features = _extract_features(words)
    has_previous = _has_previous_token(words)
    crf = fit_crf(features, has_previous, tags)
    totals = _totals(crf.marginals(features, has_previous), doc_indices, len(examples))
    return ToxicityModel(
        crf, _calibrate(np.log1p(totals), is_toxic, label_counts), folding_table
    )


def _sample_within_budget(sample: DataFrame, bytes_per_class: int) -> list[Row]:
    """Select documents in pseudorandom order, skipping any that exceed their label's remaining size budget."""
    remaining_budget = [bytes_per_class] * 2
    selected_ids = []
    sizes = sample.selectExpr("hash(doc_id)", "doc_id", "label", "length(text)")
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_budget[label]:
            remaining_budget[label] -= size
            selected_ids.append(doc_id)
    # Use an Arrow table: a plain list would start a second, long-lived Python worker pool on each executor.
    selected_df = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": selected_ids}), sample.select("doc_id").schema
    )
    examples = (
        sample.join(F.broadcast(selected_df), "doc_id")
        .withColumn("turn", F.xxhash64("doc_id", "label"))
        .collect()
    )
    return sorted(examples, key=lambda example: example.turn)


def _tag_annotated_tokens(
    words: Words, examples: list[Row], spans: DataFrame
) -> np.ndarray:
    """Tag the tokens that overlap an annotated span."""
    index_by_id = {example.doc_id: idx for idx, example in enumerate(examples)}
    tags = np.zeros(len(words), bool)
    example_spans = spans.select("doc_id", "start", "end").where(
        F.col("doc_id").isin(list(index_by_id))
    )
    for doc_id, start, end in example_spans.dropna().distinct().collect():
        offset = words.origins[index_by_id[doc_id]]
        doc_slice = slice(*words.bounds[index_by_id[doc_id] : index_by_id[doc_id] + 2])
        tags[doc_slice] |= (words.ends[doc_slice] > offset + start) & (
            words.starts[doc_slice] < offset + end
        )
    return tags


def _iter_token_forms(words: Words) -> Iterator[np.ndarray]:
    """Yield an array of per-token integer keys for the whole word, then one for each stem length."""
    yield words.hashes()
    prefixes = pack_leading_bytes(words.data, words.starts, words.ends - words.starts)
    for length in _STEM_LENGTHS:
        yield prefixes & LOW_BYTE_MASKS[length]


def _extract_features(words: Words) -> np.ndarray:
    features = np.empty((len(_TEMPLATE_MULTIPLIERS), len(words)), np.int32)

    def set_hashed_features(template: int, values: np.ndarray) -> None:
        features[template] = (values * _TEMPLATE_MULTIPLIERS[template]) >> np.uint64(
            64 - FEATURE_BITS
        )

    for template, values in enumerate(_iter_token_forms(words)):
        set_hashed_features(template, values)
        if template == 0:
            set_hashed_features(-2, words.neighbours(values, -1))
            set_hashed_features(-1, words.neighbours(values, 1))
    return features


def _has_previous_token(words: Words) -> np.ndarray:
    return words.neighbours(np.ones(len(words), bool), -1)


def _totals(
    marginals: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    above_floor = marginals >= _NOISE_FLOOR
    return np.bincount(
        doc_indices[above_floor], marginals[above_floor], num_docs
    ).astype(np.float64)


def _calibrate(
    raw_scores: np.ndarray, is_toxic: np.ndarray, label_counts: list[int]
) -> np.ndarray:
    """Fit Platt scaling with Newton's method, reweighting the sample to the original class distribution."""
    if not raw_scores.any() or is_toxic.all():
        return np.array([np.log((label_counts[1] + 0.1) / (label_counts[0] + 1)), 0.0])
    sample_counts = np.bincount(is_toxic, minlength=2)
    weights = (
        np.array(label_counts) / sum(label_counts) * len(is_toxic) / sample_counts
    )[is_toxic.astype(int)]
    targets = np.where(
        is_toxic,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )
    inputs = np.column_stack([np.ones_like(raw_scores), raw_scores])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs + 0.01 * np.eye(
            2
        )
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - probs))
        ).clip(-1, 1)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
