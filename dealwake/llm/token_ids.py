"""Tokenization of texts into ids, stored as little-endian unsigned 32-bit integers in a binary column."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dealwake.llm.arrays import (
    IntHashTable,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from dealwake.llm.frames import broadcast_object
from dealwake.llm.texts import blocks, decode_utf8, text_bytes
from dealwake.llm.transducer import byte_symbols

ID_BYTES = 4

# Per-worker cache limits for words and their token ids, about 60 MB in total.
_MAX_CACHED_WORDS = 950_000
_MAX_CACHED_IDS = 6_000_000

# UTF-8 encoded Latin-1 letters with an optional leading space. The pre-tokenizer never splits such a word.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")


def tokenize(documents: DataFrame, tokenizer_path: str, eos_token_id: int) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full ``text``, with ``eos_token_id`` appended.

    Null text is treated as empty.
    """
    encoder = broadcast_object(
        documents.sparkSession, CachedWordEncoder(tokenizer_path)
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block as soon as it is encoded, since token ids use more memory than the source text."""
        for batch in batches:
            offset = 0
            for texts in blocks(batch["ids"]):
                ids = pa.array(
                    [
                        encoded.tobytes() + eos_bytes
                        for encoded in encoder.value.encode(texts)
                    ],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][offset : offset + len(ids)], "ids": ids}
                )
                offset += len(ids)

    texts = documents.select("doc_id", text_bytes().alias("ids"))
    return texts.mapInArrow(encode_texts, texts.schema)


class CachedWordEncoder:
    """An encoder that matches the tokenizer library's output but caches token ids per word.

    A byte-level tokenizer never merges non-whitespace with following whitespace, or a letter with following
    punctuation, so text can be split safely at those boundaries. Other tokenizers receive whole texts. The
    cache key is a 64-bit hash of the word.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not any(
                token["rstrip"] or re.search(r"[\s.,]", token["content"])
                for token in added_tokens
            )
        )
        self._symbols = byte_symbols()
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if len(self._known) > _MAX_CACHED_WORDS or self._used > _MAX_CACHED_IDS:
            self._forget()
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        bounds = np.flatnonzero(is_boundary)

        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        entries = self._known.get(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            bounds[misses[first_indices]].tolist(),
            bounds[misses[first_indices] + 1].tolist(),
            strict=True,
        )
        entries[misses] = self._learn(
            new_hashes, [joined[start:end] for start, end in spans]
        )[inverse]

        starts = entries >> 32
        counts = entries & 0xFFFFFFFF
        ids = self._ids[concat_ranges(starts, counts)]
        return [
            ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(counts)[np.searchsorted(bounds, text_offsets)]
            )
        ]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Encode and cache new words. Return each word's id buffer offset and token count, packed as 32 bits each."""
        encoded = list(self._ask_library(words))
        offsets = self._used + lengths_to_offsets(list(map(len, encoded)))
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1] * 5 // 4)
        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = offsets[-1]
        entries = offsets[:-1] << 32 | np.diff(offsets)
        self._known.add(hashes, entries)
        return entries

    def _ask_library(self, words: list[bytes]) -> Iterator[list[int]]:
        tokenize_word = self._tokenizer.model.tokenize
        for word in words:
            if self._by_word and _PLAIN_WORD.fullmatch(word):
                yield [
                    token.id
                    for token in tokenize_word(
                        word.decode("latin-1").translate(self._symbols)
                    )
                ]
            else:
                yield self._tokenizer.encode(
                    decode_utf8(word), add_special_tokens=False
                ).ids

    def _forget(self) -> None:
        self._known, self._ids, self._used = IntHashTable(), np.zeros(1024, "<u4"), 0


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines known not to follow whitespace, and periods and commas that follow a letter.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    """
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    prev1 = data[spaces - 1]
    prev2 = data[spaces - 2]
    prev3 = data[spaces - 3]
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    return np.concatenate(
        [spaces[(prev1 > ord(" ")) & ~maybe_whitespace], punctuation[after_letter]]
    )
