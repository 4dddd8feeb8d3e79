"""Detect personal data (PII) using format rules and bootstrapped context patterns.

Entities matched by format rules are the *seeds*. The words around a mention form its *patterns*, such as
``reach me at _``. Confidence propagates from trusted instances to the patterns they match, and from those
patterns to other instances, which may in turn support further patterns. Mentions that match a high-confidence
pattern are reported even if they match no seed format. This follows Snowball (Agichtein and Gravano, 2000).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwake.llm.arrays import splitmix64
from dealwake.llm.frames import Lookup
from dealwake.llm.seed_entities import SEED_ENTITY_TYPES, find_seed_spans
from dealwake.llm.texts import (
    Words,
    blocks,
    decode_utf8,
    build_case_folding_table,
    map_texts,
    text_bytes,
)
from dealwake.workspace import materialize

BOOTSTRAPPED_ENTITY_TYPE = "identifier"
ENTITY_TYPES = (*SEED_ENTITY_TYPES, BOOTSTRAPPED_ENTITY_TYPE)

# Treated as word characters along with letters and digits, so an identifier is tokenized as one word.
_CONNECTOR_CHARS = "@._%+-/"

# A candidate identifier contains a digit or an at sign and has at least _MIN_LENGTH characters.
_IDENTIFIER_HINT_REGEX = re.compile(r"[0-9@]+")
_IDENTIFIER_HINT_BYTES = b"0123456789@"
_MIN_LENGTH = 5

# Each template is a pair of word offsets relative to the mention; zero marks an unused slot.
_CONTEXT_TEMPLATES = ((-1, 0), (-2, -1), (-1, 1), (1, 2))
_MULTIPLIERS = (
    splitmix64(np.arange(2 * len(_CONTEXT_TEMPLATES))) | np.uint64(1)
).reshape(-1, 2)

# Weight of an untrusted instance as negative evidence for its pattern.
_CONFIDENCE_DISCOUNT = 0.25

# The candidate pattern bitmap has 2 ** 26 bits regardless of corpus size. False positives only add work.
_FILTER_BITS = 26

# Each task pre-aggregates its counts and flushes early once it buffers more than this many patterns.
_MAX_BUFFERED_PATTERNS = 500_000

_MENTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, instance: bigint, patterns: array<bigint>>>"


@dataclass(frozen=True)
class PersonalDataResult:
    """``spans`` has one row per input row: ``doc_id`` and a ``spans`` array of ``kind``, ``start`` and ``end``.

    ``patterns`` has one row per learned ``pattern``, with its ``confidence`` and the location of an ``example``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents_df: DataFrame, *, min_confidence: float = 0.5, min_support: int = 3
) -> PersonalDataResult:
    """Find seed entities and bootstrapped identifiers in the full ``text`` of each document.

    Offsets are in code points, with exclusive ends. Spans are sorted by start, then in ``ENTITY_TYPES`` order.
    A pattern is accepted if it reaches ``min_confidence`` and matches at least ``min_support`` distinct trusted
    instances, so duplicate documents add no support. A null or empty text has no spans. Rows with null or
    duplicate ids each get their own result, and other columns are ignored. Texts are scanned twice and never
    shuffled.
    """
    folding_table = build_case_folding_table(_CONNECTOR_CHARS)

    def find_mentions(texts: list[bytes]) -> list[list[tuple]]:
        return [_mentions(text, folding_table) for text in texts]

    mentions_df = documents_df.select(
        "doc_id", map_texts(find_mentions, _MENTIONS_SCHEMA).alias("mentions")
    )
    mentions_df = materialize(
        mentions_df.withColumn("row", F.monotonically_increasing_id())
    )
    matches_df = mentions_df.select("row", "doc_id", F.inline("mentions")).withColumn(
        "pattern", F.explode("patterns")
    )
    graph_df = _build_pattern_graph(
        documents_df, matches_df, folding_table, min_confidence, min_support
    )
    accepted_patterns = _bootstrap_patterns(graph_df, min_confidence, min_support)

    identifiers_df = accepted_patterns.join_to(
        matches_df.where(F.col("kind") == BOOTSTRAPPED_ENTITY_TYPE),
        "left_semi",
        spread_by="row",
    )
    identifier_lookup = Lookup(
        identifiers_df.groupBy("row").agg(F.collect_set(_span()).alias("found")),
        "row",
        64 * F.size("found"),
    )
    seed_spans = F.expr(
        f"transform(filter(mentions, m -> m.kind != '{BOOTSTRAPPED_ENTITY_TYPE}'), m -> struct(m.kind, m.start, m.end))"
    )
    spans = _sort_spans(F.concat(seed_spans, F.coalesce("found", F.array())))
    return PersonalDataResult(
        identifier_lookup.join_to(mentions_df, "left").select(
            "doc_id", spans.alias("spans")
        ),
        accepted_patterns.rows,
    )


def _span() -> Column:
    return F.struct("kind", "start", "end")


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(ENTITY_TYPES)), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _build_pattern_graph(
    documents_df: DataFrame,
    matches_df: DataFrame,
    folding_table: np.ndarray,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Build the pattern-instance edges, pruning patterns that can never meet the thresholds.

    A pattern's ``selectivity`` is the fraction of its occurrences in the corpus that match a mention rather
    than an ordinary word. It distinguishes ``reach me at _`` from a generic context such as ``the _``.
    """
    edges_df = matches_df.groupBy("pattern", "instance").agg(
        F.count("*").alias("fills"),
        F.max(F.col("kind") != BOOTSTRAPPED_ENTITY_TYPE).alias("is_seed"),
        F.min(F.struct("doc_id", "start")).alias("example"),
    )
    edges_df = materialize(edges_df)
    support_df = edges_df.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("fills").alias("fills")
    )
    candidates_df = materialize(support_df.where(F.col("instances") >= min_support))
    counts_df = candidates_df.join(
        _count_pattern_occurrences(documents_df, candidates_df, folding_table),
        "pattern",
        "left",
    )
    selectivity = (F.col("fills") / F.greatest("fills", "occurrences")).alias(
        "selectivity"
    )
    selective_patterns = Lookup(
        counts_df.select("pattern", selectivity).where(
            F.col("selectivity") >= min_confidence
        ),
        "pattern",
    )
    return materialize(selective_patterns.join_to(edges_df, spread_by="instance"))


def _bootstrap_patterns(
    graph_df: DataFrame, min_confidence: float, min_support: int
) -> Lookup:
    """Propagate confidence between instances and patterns until no new pattern is accepted.

    Trust never decreases, so accepted patterns stay accepted and the loop terminates.
    """

    def select_patterns(edges_df: DataFrame) -> Lookup:
        trust = F.when(F.col("is_seed"), 1.0).otherwise(F.col("trust"))
        precision = F.sum(trust) / (
            F.sum(trust) + _CONFIDENCE_DISCOUNT * (F.count("*") - F.sum(trust)) + 1
        )
        scored_df = edges_df.groupBy("pattern").agg(
            (F.max("selectivity") * precision).alias("confidence"),
            F.count(trust).alias("support"),
            F.min("example").alias("example"),
        )
        return Lookup(
            scored_df.where(
                f"confidence >= {min_confidence} AND support >= {min_support}"
            ),
            "pattern",
            24,
        )

    accepted_patterns = select_patterns(
        graph_df.withColumn("trust", F.lit(None).cast("double"))
    )
    previous_count = 0
    while accepted_patterns.count > previous_count:
        by_instance = accepted_patterns.join_to(
            graph_df.select("pattern", "instance"), spread_by="instance"
        ).groupBy("instance")
        trust_lookup = Lookup(
            by_instance.agg((1 - F.product(1 - F.col("confidence"))).alias("trust")),
            "instance",
        )
        accepted_patterns, previous_count = (
            select_patterns(
                trust_lookup.join_to(graph_df, "left", spread_by="pattern")
            ),
            accepted_patterns.count,
        )
    return accepted_patterns


def _count_pattern_occurrences(
    documents_df: DataFrame, candidates_df: DataFrame, folding_table: np.ndarray
) -> DataFrame:
    """Count each candidate pattern's occurrences around any word. Bitmap false positives are also counted."""
    bit_index = F.shiftrightunsigned("pattern", 64 - _FILTER_BITS)
    bits_df = candidates_df.select(
        F.shiftright(bit_index, 3).alias("cell"),
        (bit_index % 8).cast("int").alias("bit"),
    )
    nonzero_bytes = (
        bits_df.groupBy("cell")
        .agg(F.expr("bit_or(shiftleft(1, bit)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    bitmap[nonzero_bytes["cell"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    broadcast_bitmap = documents_df.sparkSession.sparkContext.broadcast(bitmap)

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_counts: Counter = Counter()
        for texts in (block for batch in batches for block in blocks(batch[0])):
            words = Words.folded([decode_utf8(text) for text in texts], folding_table)
            patterns = _hash_contexts(words, slice(None), slice(None)).ravel()
            bit_indices = (patterns >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
            hits = (
                broadcast_bitmap.value.take(bit_indices >> 3)
                >> (bit_indices & 7).astype(np.uint8)
            ) & 1
            unique_patterns, counts = np.unique(
                patterns[hits.view(bool)].view(np.int64), return_counts=True
            )
            pattern_counts.update(
                dict(zip(unique_patterns.tolist(), counts.tolist(), strict=True))
            )
            if len(pattern_counts) > _MAX_BUFFERED_PATTERNS:
                yield _flush_counts(pattern_counts)
        if pattern_counts:
            yield _flush_counts(pattern_counts)

    texts_df = documents_df.select(text_bytes()).where(F.lit(len(nonzero_bytes) > 0))
    partial_counts_df = texts_df.mapInArrow(
        count_patterns, "pattern bigint, occurrences bigint"
    )
    return partial_counts_df.groupBy("pattern").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _flush_counts(pattern_counts: Counter) -> pa.RecordBatch:
    batch = pa.record_batch(
        {"pattern": list(pattern_counts), "occurrences": list(pattern_counts.values())}
    )
    pattern_counts.clear()
    return batch


def _hash_contexts(
    words: Words, first_indices: np.ndarray | slice, last_indices: np.ndarray | slice
) -> np.ndarray:
    """Hash the context of each word range from ``first_indices`` to ``last_indices``, one row per template."""
    hashes = words.hashes()
    context = {
        offset: words.neighbours(hashes, offset)[
            first_indices if offset < 0 else last_indices
        ]
        for offset in (-2, -1, 1, 2)
    }
    context[0] = np.ones(1, np.uint64)
    template_multipliers = zip(_CONTEXT_TEMPLATES, _MULTIPLIERS, strict=True)
    return np.array(
        [
            context[offset_a] * multipliers[0] + context[offset_b] * multipliers[1]
            for (offset_a, offset_b), multipliers in template_multipliers
        ]
    )


def _mentions(raw_text: bytes, folding_table: np.ndarray) -> list[tuple]:
    """Extract the seed entities and candidate identifiers in a text, each with its context patterns."""
    if len(raw_text.translate(None, _IDENTIFIER_HINT_BYTES)) == len(raw_text):
        return []
    text = decode_utf8(raw_text)
    words = Words.folded([text], folding_table)
    spans = find_seed_spans(text)
    seed_mask = np.zeros(len(text), bool)
    for _, start, end in spans:
        seed_mask[start:end] = True
    candidate_indices = np.unique(
        np.searchsorted(
            words.ends,
            [match.start() for match in _IDENTIFIER_HINT_REGEX.finditer(text)],
            "right",
        )
    )
    for start, end in zip(
        words.starts[candidate_indices].tolist(),
        words.ends[candidate_indices].tolist(),
        strict=True,
    ):
        end = start + len(text[start:end].rstrip(_CONNECTOR_CHARS))
        if end - start >= _MIN_LENGTH and not seed_mask[start:end].any():
            spans.append((BOOTSTRAPPED_ENTITY_TYPE, start, end))

    first_indices = np.searchsorted(
        words.ends, [start for _, start, _ in spans], "right"
    )
    last_indices = np.searchsorted(words.ends, [end for _, _, end in spans])
    patterns = (
        _hash_contexts(words, first_indices, last_indices).view(np.int64).T.tolist()
    )
    return [
        (
            entity_type,
            start,
            end,
            xxhash.xxh3_64_intdigest(text[start:end].lower().encode()) >> 1,
            span_patterns,
        )
        for (entity_type, start, end), span_patterns in zip(
            spans, patterns, strict=True
        )
    ]
