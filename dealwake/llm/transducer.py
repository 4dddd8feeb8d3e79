"""Compile a word-level BPE tokenizer into a deterministic transducer that counts tokens.

The transducer consumes code points. Each transition yields the next state and the number of newly finalized
tokens. Lowercasing, word splitting and all merges are encoded in the states. The full state machine is too
large to enumerate, so transitions are compiled lazily.

A token sequence is a valid BPE tokenization if and only if every adjacent pair is (Berglund and van der Merwe,
2023). A state therefore only needs to track the candidate token start positions in the current word, and the
token preceding each one.
"""

from __future__ import annotations

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from dealwake.llm.arrays import IntHashTable

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = {
    word[:length] for word in _CONTRACTIONS for length in range(1, len(word))
}

# The normalization and pre-tokenization steps the compiler supports, in tokenizer file format.
_WORD_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Valid text never contains a lone surrogate, so it is a safe sentinel for special tokens.
_SPECIAL_TOKEN_SENTINEL = "\ud800"

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}

# A state is (buffered contraction prefix, character class of the current word, candidates, pending token count
# if the word ends here). A candidate is (token prefix, previous token, pending token count up to the start of
# the prefix).
_WORD_BOUNDARY_STATE = ("", _SPACE, (("", None, 0),), 0)
START_STATE = 0

_CODE_POINT_BITS = 21
_COUNT_BITS = 16


class CountingTransducer:
    """Token-counting transducer built from a tokenizer file. Raises ValueError for unsupported tokenizers."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "normalized")
            )
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        self._merges = _MergeRules(model["merges"], model["end_of_word_suffix"])
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile(
            "|".join(map(re.escape, [*special_tokens, _SPECIAL_TOKEN_SENTINEL]))
        )
        self._readings: dict[int, list[tuple[str, int]]] = {}
        self.forget()

    def __len__(self) -> int:
        """Return the number of states compiled so far."""
        return len(self._states)

    def forget(self, keeping: int = START_STATE) -> int:
        """Clear the transition cache to free memory, and return the new ID of the state ``keeping``."""
        retained_state = (
            self._states[keeping] if keeping != START_STATE else _WORD_BOUNDARY_STATE
        )
        self._transitions, self._states, self._numbers = (
            IntHashTable(),
            [_WORD_BOUNDARY_STATE],
            {_WORD_BOUNDARY_STATE: START_STATE},
        )
        self._guesses: dict[tuple, tuple] = {}
        return self._number(retained_state)

    def prepare(self, text: str) -> str:
        """Replace each special token with the sentinel and NFC-normalize the remaining text."""
        parts = self._specials.split(text)
        return _SPECIAL_TOKEN_SENTINEL.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in parts
        )

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state, and return the next states and emitted token counts."""
        keys = (states << _CODE_POINT_BITS | code_points).view(np.uint64)
        transitions = self._transitions.get(keys)
        if len(missing := np.flatnonzero(transitions < 0)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _CODE_POINT_BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def _compile(self, state_id: int, code_point: int) -> int:
        state, emitted = self._states[state_id], 0
        for char, char_class in self._readings.get(code_point) or self._learn(
            code_point
        ):
            state, count = self._read(state, char, char_class)
            emitted += count
        return self._number(state) << _COUNT_BITS | emitted + (
            code_point == ord(_SPECIAL_TOKEN_SENTINEL)
        )

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.get(state)
        if state_id is None:
            buffered, word_class, candidates, pending = state
            state = (
                buffered,
                word_class,
                tuple(self._guesses.setdefault(c, c) for c in candidates),
                pending,
            )
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
        return state_id

    def _learn(self, code_point: int) -> list[tuple[str, int]]:
        """Lowercase and classify a code point using the tokenizer library's Unicode tables, and cache the result."""
        lower = (
            " "
            if chr(code_point) == _SPECIAL_TOKEN_SENTINEL
            else normalizers.Lowercase().normalize_str(chr(code_point))
        )
        self._readings[code_point] = [(char, _classify_char(char)) for char in lower]
        return self._readings[code_point]

    def _read(self, state: tuple, char: str, char_class: int) -> tuple[tuple, int]:
        buffered, word_class, _, pending = state
        if not buffered:
            starts_contraction = (
                char in _CONTRACTION_PREFIXES and char_class != word_class
            )
            return (
                ((char, *_WORD_BOUNDARY_STATE[1:]), pending)
                if starts_contraction
                else self._extend(state, char, char_class)
            )
        if buffered + char in _CONTRACTION_PREFIXES:
            return (buffered + char, *_WORD_BOUNDARY_STATE[1:]), 0
        if buffered + char in _CONTRACTIONS:
            pieces = [(buffered + char, _OTHER), (" ", _SPACE)]
            char, char_class = pieces.pop()
        else:
            pieces = [
                (buffered[0], _OTHER),
                *((letter, _LETTER) for letter in buffered[1:]),
            ]
        state, emitted = _WORD_BOUNDARY_STATE, 0
        for piece in pieces:
            state, count = self._extend(state, *piece)
            emitted += count
        state, count = self._read(state, char, char_class)
        return state, emitted + count

    def _extend(self, state: tuple, text: str, char_class: int) -> tuple[tuple, int]:
        """Append text of one character class to the current word, or end that word and start a new one."""
        _, word_class, candidates, pending = state
        if char_class == _SPACE:
            return _WORD_BOUNDARY_STATE, pending
        emitted = 0
        if char_class != word_class or char_class == _NUMBER:
            candidates = _WORD_BOUNDARY_STATE[2]
            emitted = pending
        for byte in text.encode():
            candidates, pending, finalized = self._merges.advance(candidates, byte)
            emitted += finalized
        return ("", char_class, candidates, pending), emitted


def _classify_char(char: str) -> int:
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(char):
            return char_class
    return _OTHER


def byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: printable bytes map to themselves, the rest to U+0100 onward."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    placeholders = (symbol for symbol in alphabet if ord(symbol) > 0xFF)
    return [
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    ]


class _MergeRules:
    """BPE merge rules, indexed to check which tokens can be adjacent."""

    def __init__(self, merges: list, end_of_word_suffix: str) -> None:
        self._word_end = end_of_word_suffix
        self._symbols = byte_symbols()
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        # Maps every reachable token to the (rank, left, right) of the merge that produces it.
        self._tokens = {
            symbol + suffix: (-1, "", "")
            for symbol in self._symbols
            for suffix in ("", end_of_word_suffix)
        }
        for (left, right), rank in self._ranks.items():
            if (
                left in self._tokens
                and right in self._tokens
                and self._stay_apart(left, right, rank)
            ):
                self._tokens[left + right] = (rank, left, right)
        stems = [token.removesuffix(end_of_word_suffix) for token in self._tokens]
        self._beginnings = {
            stem[:length] for stem in stems for length in range(1, len(stem))
        }

    def advance(self, candidates: tuple, byte: int) -> tuple[tuple, int, int]:
        """Consume a byte and return (new candidates, pending token count if the word ends here, finalized count)."""
        symbol = self._symbols[byte]
        extended = [
            (prefix + symbol, prev_token, pending)
            for prefix, prev_token, pending in candidates
        ]
        last_token, count = self._last_token(extended, "")
        _, word_end_count = self._last_token(extended, self._word_end)
        viable = [
            candidate for candidate in extended if candidate[0] in self._beginnings
        ]
        viable.append(("", last_token, count))
        finalized = min(word_end_count, *[pending for _, _, pending in viable])
        remaining = tuple(
            [
                (prefix, prev_token, pending - finalized)
                for prefix, prev_token, pending in viable
            ]
        )
        return remaining, word_end_count - finalized, finalized

    def _last_token(self, candidates: list, suffix: str) -> tuple[str, int]:
        """Return the only complete candidate token that can follow its predecessor, and the count including it."""
        for prefix, prev_token, pending in candidates:
            token = prefix + suffix
            if token in self._tokens and (
                prev_token is None
                or self._stay_apart(prev_token, token, len(self._ranks))
            ):
                return token, pending + 1
        raise ValueError("The merges are not in the order in which BPE learns them")

    def _stay_apart(self, left: str, right: str, rank_limit: int) -> bool:
        """Check that no merge ranked before ``rank_limit`` crosses the boundary, by undoing merges in reverse order."""
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._tokens[left],
                self._tokens[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # When two matches of the same rule overlap, the leftmost takes precedence.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False
