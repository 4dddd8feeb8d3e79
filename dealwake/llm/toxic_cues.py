"""Weak supervision: infer token labels from document-level labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Cap on the occurrences of a token form counted per document.
_MAX_REPEATS = 3

# A cue's minimum toxic document count, and minimum ratio of its frequency in toxic versus clean documents.
_MIN_DOCUMENTS = 3
_MIN_LIKELIHOOD_RATIO = 15

# A form is redundant if at least this fraction of its toxic documents contain the same stronger cue.
_EXPLAINED_SHARE = 0.9


def tag_cue_tokens(
    token_forms: Iterable[np.ndarray], doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag tokens in toxic documents that match a *cue*: a form significantly associated with the label.

    ``token_forms`` holds one or more representations of each token, and ``doc_indices`` its document index.
    Cues are selected greedily by descending score. Words that only co-occur with a stronger cue, such as those
    in a heavily duplicated toxic document, are skipped as redundant.
    """
    tags = np.zeros(len(doc_indices), bool)
    if len(np.unique(is_toxic[doc_indices])) < 2:
        return tags
    candidates = [
        candidate
        for forms in token_forms
        for candidate in _find_significant_forms(forms, doc_indices, is_toxic)
    ]
    cue_doc_masks = np.zeros((0, len(is_toxic)), bool)
    for _, token_indices in sorted(candidates, key=lambda candidate: -candidate[0]):
        doc_mask = (
            np.bincount(
                doc_indices[token_indices[~tags[token_indices]]],
                minlength=len(is_toxic),
            )
            > 0
        )
        max_overlap = cue_doc_masks[:, doc_mask].sum(axis=1).max(initial=0)
        adds_coverage = (
            doc_mask.sum() >= _MIN_DOCUMENTS and tags[token_indices].mean() < 0.5
        )
        if adds_coverage and max_overlap < _EXPLAINED_SHARE * doc_mask.sum():
            tags[token_indices] = True
            cue_doc_masks = np.vstack([cue_doc_masks, doc_mask])
    return tags


def _find_significant_forms(
    forms: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """For each form that passes a likelihood ratio test, yield its score and its token indices in toxic documents."""
    vocabulary, form_ids = np.unique(forms, return_inverse=True)
    pairs, counts = np.unique(
        form_ids * len(is_toxic) + doc_indices, return_counts=True
    )
    pair_form_ids = pairs // len(is_toxic)
    in_toxic_doc = is_toxic[pairs % len(is_toxic)]
    capped_counts = np.minimum(counts, _MAX_REPEATS)
    toxic_doc_freq = np.bincount(pair_form_ids, in_toxic_doc)
    toxic_counts = np.bincount(pair_form_ids, capped_counts * in_toxic_doc)
    clean_counts = np.bincount(pair_form_ids, capped_counts * ~in_toxic_doc)

    expected = toxic_counts.sum() / capped_counts.sum()
    observed = (toxic_counts / (toxic_counts + clean_counts)).clip(1e-9, 1 - 1e-9)
    scores = toxic_counts * np.log(observed / expected) + clean_counts * np.log(
        (1 - observed) / (1 - expected)
    )
    is_overrepresented = (
        toxic_counts * (1 - expected) >= _MIN_LIKELIHOOD_RATIO * clean_counts * expected
    )
    # Correct for multiple testing: among N forms, one is expected to score log(N) by chance.
    is_significant = (
        is_overrepresented
        & (toxic_doc_freq >= _MIN_DOCUMENTS)
        & (scores >= np.log(len(vocabulary)))
    )

    token_indices = np.flatnonzero(is_significant[form_ids] & is_toxic[doc_indices])
    token_indices = token_indices[np.argsort(form_ids[token_indices], kind="stable")]
    if len(token_indices):
        for group in np.split(
            token_indices, np.flatnonzero(np.diff(form_ids[token_indices])) + 1
        ):
            yield scores[form_ids[group[0]]], group
