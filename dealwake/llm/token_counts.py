"""Exact token counting without materializing tokens.

Texts are split into chunks at arbitrary positions, even mid-word, and all chunks run through the tokenizer's
transducer in parallel. A chunk's *state map* gives the exit state and the number of emitted tokens for each
possible entry state. A parallel prefix scan composes the maps (Mytkowicz, Musuvathi and Schulte, 2014),
yielding the cumulative count at the end of each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealwake.llm.arrays import lengths_to_offsets, concat_ranges
from dealwake.llm.frames import broadcast_object
from dealwake.llm.texts import decode_utf8, map_texts
from dealwake.llm.transducer import START_STATE, CountingTransducer

# Maximum number of characters scanned at once, regardless of text length.
_WINDOW_CHARS = 1 << 21

# A worker resets its cache of compiled states once it exceeds this size (about 150 MB).
_MAX_STATES = 300_000


def count_tokens(
    documents: DataFrame, tokenizer_path: str, chunk_chars: int = 128
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, without a shuffle.

    No special tokens are added, and any in the text count as one token each. Null or empty text has zero tokens.
    Duplicate rows are each counted, and an existing ``n_tokens`` column is replaced. ``chunk_chars`` does not
    affect the result.
    """
    transducer = broadcast_object(
        documents.sparkSession, CountingTransducer(tokenizer_path)
    )

    def scan_token_counts(texts: list[bytes]) -> np.ndarray:
        return count_block_tokens(
            transducer.value, [decode_utf8(text) for text in texts], chunk_chars
        )

    return documents.withColumn(
        "n_tokens", map_texts(scan_token_counts, "bigint", _WINDOW_CHARS * 7 // 8)
    )


def count_block_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    """Count the tokens in each text. Its last chunk is padded with spaces, which also terminates its last word."""
    prepared = [transducer.prepare(text) for text in texts]
    chunk_counts = [len(text) // chunk_chars + 1 for text in prepared]
    stream = "".join(
        text.ljust(count * chunk_chars)
        for text, count in zip(prepared, chunk_counts, strict=True)
    )
    cumulative_counts = [np.zeros(1, np.int64)]
    state = START_STATE
    window_chars = _WINDOW_CHARS // chunk_chars * chunk_chars
    for start in range(0, len(stream), window_chars):
        if len(transducer) > _MAX_STATES:
            state = transducer.forget(keeping=state)
        window = stream[start : start + window_chars].encode(
            "utf-32-le", "surrogatepass"
        )
        counts, state = _scan_chunks(
            transducer, np.frombuffer(window, "<i4").reshape(-1, chunk_chars), state
        )
        cumulative_counts.append(cumulative_counts[-1][-1] + counts)
    return np.diff(np.concatenate(cumulative_counts)[lengths_to_offsets(chunk_counts)])


def _scan_chunks(
    transducer: CountingTransducer, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, int]:
    """Scan from ``entry_state`` and return the cumulative token count after each chunk, and the final state."""
    unique_chunks, chunk_ids = _deduplicate_chunks(chunks)
    keys, exit_states, token_counts = _build_state_maps(
        transducer, unique_chunks, chunk_ids, entry_state
    )

    # Flatten the per-chunk state maps and link each entry to its successor in the next chunk's map.
    key_offsets = np.searchsorted(keys >> 32, np.arange(len(unique_chunks) + 1))
    map_sizes = np.diff(key_offsets)[chunk_ids]
    key_indices = concat_ranges(key_offsets[chunk_ids], map_sizes)
    offsets = lengths_to_offsets(map_sizes)

    def find_entry(idx: np.ndarray | int, state: np.ndarray | int) -> np.ndarray:
        return (
            offsets[idx]
            + np.searchsorted(keys, chunk_ids[idx] << 32 | state)
            - key_offsets[chunk_ids[idx]]
        )

    successors = np.arange(offsets[-1])
    successors[: offsets[-2]] = find_entry(
        np.repeat(np.arange(1, len(chunk_ids)), map_sizes[:-1]),
        exit_states[key_indices[: offsets[-2]]],
    )

    # Pointer jumping: each pass composes every map with its successor, doubling the stride and the resolved prefix.
    path = np.array([find_entry(0, entry_state)])
    while len(path) < len(chunk_ids):
        path = np.concatenate([path, successors[path]])
        successors = successors[successors]
    visited = key_indices[path[: len(chunk_ids)]]
    return np.cumsum(token_counts[visited]), int(exit_states[visited[-1]])


def _deduplicate_chunks(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique chunks and each input chunk's index into them.

    Duplicates share a state map, which avoids recomputing it chunk by chunk over a long run of one character.
    """
    rows = pa.Array.from_buffers(
        pa.binary(chunks[0].nbytes), len(chunks), [None, pa.py_buffer(chunks)]
    )
    chunk_ids = rows.dictionary_encode().indices.to_numpy().astype(np.int64)
    return chunks[np.unique(chunk_ids, return_index=True)[1]], chunk_ids


def _build_state_maps(
    transducer: CountingTransducer,
    chunks: np.ndarray,
    chunk_ids: np.ndarray,
    entry_state: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the state maps as sorted keys (chunk id and entry state, 32 bits each), exit states and token counts.

    Each map is seeded with the word-boundary state, then extended with the exit states of its predecessor
    chunks until a fixed point is reached.
    """
    columns = np.ascontiguousarray(chunks.T)
    state_trace = np.empty(columns.shape, np.int32)
    count_trace = np.empty(columns.shape, np.int32)
    exit_states = np.full(len(chunks), START_STATE)
    token_counts = np.zeros(len(chunks), np.int64)
    for position, code_points in enumerate(columns):
        exit_states, emitted = transducer.step(exit_states, code_points)
        token_counts += emitted
        state_trace[position], count_trace[position] = exit_states, token_counts

    def run_from_states(
        lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerun chunks from other entry states, stopping early once they converge with the initial run's trace."""
        counts = np.zeros(len(lanes), np.int64)
        active = np.arange(len(lanes))
        for position, code_points in enumerate(columns):
            states[active], emitted = transducer.step(
                states[active], code_points[lanes[active]]
            )
            counts[active] += emitted
            has_converged = states[active] == state_trace[position, lanes[active]]
            converged = active[has_converged]
            active = active[~has_converged]
            states[converged] = state_trace[-1, lanes[converged]]
            counts[converged] += (
                count_trace[-1, lanes[converged]]
                - count_trace[position, lanes[converged]]
            )
            if not len(active):
                break
        return states, counts

    keys = np.arange(len(chunks)) << 32 | START_STATE
    prev_ids, next_ids = divmod(
        np.unique(chunk_ids[:-1] << 32 | chunk_ids[1:]), 1 << 32
    )
    while True:
        key_offsets = np.searchsorted(keys >> 32, np.arange(len(chunks) + 1))
        map_sizes = np.diff(key_offsets)[prev_ids]
        required_keys = (
            np.repeat(next_ids, map_sizes) << 32
            | exit_states[concat_ranges(key_offsets[prev_ids], map_sizes)]
        )
        new_keys = np.setdiff1d(
            np.append(required_keys, chunk_ids[0] << 32 | entry_state), keys
        )
        if not len(new_keys):
            return keys, exit_states, token_counts
        merged = np.concatenate(
            [
                [keys, exit_states, token_counts],
                [new_keys, *run_from_states(*divmod(new_keys, 1 << 32))],
            ],
            axis=1,
        )
        keys, exit_states, token_counts = merged[:, np.argsort(merged[0])]
