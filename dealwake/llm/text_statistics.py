"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

from pyspark.sql import Column

from dealwake.llm.texts import map_texts

_SENTENCE_MARKS = ".,;:'\"()-"

# Each character set is measured as a fraction of the text's bytes.
_CHARACTER_SETS = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "sentence_mark_share": _SENTENCE_MARKS.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}

STATISTICS = (
    "words",
    "mean_word_bytes",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *_CHARACTER_SETS,
)


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the ``text`` column. All fields are zero for null or empty text."""
    return map_texts(
        _measure_texts, f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    )


def _measure_texts(texts: list[bytes]) -> list[dict[str, float]]:
    return [_compute_statistics(text) for text in texts]


def _compute_statistics(text: bytes) -> dict[str, float]:
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    num_trigrams = max(len(words) - 2, 0)
    return {
        "words": len(words),
        "mean_word_bytes": _safe_ratio(len(b"".join(words)), len(words)),
        "words_per_line": _safe_ratio(len(words), len(lines)),
        "repeated_word_share": _safe_ratio(len(words) - len(word_counts), len(words)),
        "top_word_share": _safe_ratio(
            max(word_counts.values(), default=1) - 1, len(words)
        ),
        "stutter_share": _safe_ratio(sum(map(eq, words, words[1:])), len(words)),
        "repeated_trigram_share": _safe_ratio(
            num_trigrams - len(set(map(hash, zip(words, words[1:], words[2:])))),
            num_trigrams,
        ),
        "repeated_line_share": _safe_ratio(len(lines) - len(set(lines)), len(lines)),
        **{
            name: _safe_ratio(len(text) - len(text.translate(None, charset)), len(text))
            for name, charset in _CHARACTER_SETS.items()
        },
    }


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
