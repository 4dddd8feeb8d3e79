"""Build a sequence packing plan from a histogram of chunk lengths.

Each combination of a few lengths that fills a window is a column of a matrix. Non-negative least squares (NNLS)
finds the repeat counts that best match the histogram (Krell, Kosec, Perez and Fitzgibbon, 2021). The counts are
rounded and the remaining chunks are packed greedily. Cost depends on the window size, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class WindowBatch(NamedTuple):
    """``repeats`` identical windows, each with ``room`` unused tokens and ``contents`` of (length, count) pairs."""

    room: int
    contents: tuple[tuple[int, int], ...]
    repeats: int


class PlacementRun(NamedTuple):
    """The placement of ``pieces`` chunks of the same ``length``, starting at rank ``first`` within that length.

    The run starts at ``position`` in the concatenation of all windows, with ``copies`` consecutive chunks per window.
    """

    length: int
    first: int
    pieces: int
    position: int
    copies: int

    def end(self, window: int) -> int:
        """Return the exclusive end position of the last chunk."""
        window_index, chunk_index = divmod(self.pieces - 1, self.copies)
        return self.position + window_index * window + (chunk_index + 1) * self.length


def plan_windows(
    histogram: Mapping[int, int], window: int, depth: int, bins: int
) -> list[WindowBatch]:
    """Plan windows that contain exactly the chunks in the histogram. Lengths must be between 1 and ``window``.

    Each combination has at most ``depth`` lengths, which are rounded up to one of at most ``bins`` sizes.
    """
    bin_width = -(-window // bins)
    capacity = window // bin_width
    remaining = Counter(histogram)
    lengths_by_bin: list[list[int]] = [[] for _ in range(capacity + 1)]
    for length in sorted(remaining):
        lengths_by_bin[min(-(-length // bin_width), capacity)].append(length)
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in lengths_by_bin],
        float,
    )

    candidates = list(
        _combinations(capacity, depth, capacity, set(np.flatnonzero(demand).tolist()))
    )
    combinations = np.array(
        [sizes + (0,) * (depth - len(sizes)) for sizes in candidates], np.int64
    ).reshape(-1, depth)
    repeats = solve_repeats_nnls(combinations, demand)

    # Allocate the integer parts first, then round up fractions of at least 0.5.
    # A combination stops repeating once any of its sizes is exhausted.
    batches: list[WindowBatch] = []
    for counts in (np.floor(repeats + 1e-6), (repeats + 1e-6) % 1 >= 0.5):
        for index in np.flatnonzero(counts):
            batches += _fill_windows(
                [lengths_by_bin[size] for size in candidates[index]],
                int(counts[index]),
                remaining,
                window,
            )
    return _pack_best_fit_decreasing(+remaining, batches, window)


def solve_repeats_nnls(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best match ``demand``, using the Lawson-Hanson algorithm.

    Each row of ``combinations`` is a zero-padded list of sizes. The solution uses at most as many combinations
    as there are sizes.
    """
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(demand)))
    gram = np.zeros((0, 0))
    tolerance = max(1e-3, 1e-9 * demand.max(initial=0))
    for _ in range(4 * len(demand) if len(combinations) else 0):
        gains = (demand - repeats @ columns)[combinations].sum(axis=1)
        gains[active] = 0
        if gains[best := gains.argmax()] <= tolerance:
            break
        column = np.bincount(combinations[best], combinations[best] > 0, len(demand))
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        gram[-1, -1] += 1e-12
        while ((solution := np.linalg.solve(gram, columns @ demand)) < 0).any():
            # Step toward the unconstrained solution until a count reaches zero, then drop it from the active set.
            blocking = np.flatnonzero(solution < 0)
            step_sizes = repeats[blocking] / (repeats[blocking] - solution[blocking])
            keep_mask = np.arange(len(active)) != blocking[step_sizes.argmin()]
            repeats = (repeats + step_sizes.min() * (solution - repeats)).clip(0)[
                keep_mask
            ]
            active = active[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        repeats = solution
    return np.bincount(active, repeats, len(combinations))


def assign_placements(
    batches: list[WindowBatch], window: int, max_padding_tokens: int
) -> list[PlacementRun]:
    """Order the windows and assign a position to every chunk.

    Windows with more than ``max_padding_tokens`` unused tokens are removed from the plan. Their chunks are
    concatenated at the end and split at window boundaries.
    """
    runs, next_rank, position = [], Counter(), 0
    for free_space, contents, repeats in sorted(batches):
        keep_window = free_space <= max_padding_tokens
        for length, copies in contents:
            num_chunks = copies * repeats
            runs.append(
                PlacementRun(
                    length,
                    next_rank[length],
                    num_chunks,
                    position,
                    copies if keep_window else num_chunks,
                )
            )
            next_rank[length] += num_chunks
            position += length * runs[-1].copies
        if keep_window:
            position += free_space + (repeats - 1) * window
    return runs


def _combinations(
    total: int, depth: int, max_size: int, sizes: set[int]
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` into at most ``depth`` parts drawn from ``sizes``.

    Parts are in descending order and no larger than ``max_size``.
    """
    if total <= max_size and total in sizes:
        yield (total,)
    if depth > 1:
        for size in range(min(max_size, total - 1), (total - 1) // depth, -1):
            if size in sizes:
                yield from (
                    (size, *rest)
                    for rest in _combinations(total - size, depth - 1, size, sizes)
                )


def _fill_windows(
    length_bins: list[list[int]], repeats: int, remaining: Counter, window: int
) -> Iterator[WindowBatch]:
    """Fill up to ``repeats`` windows with one combination, consuming the longest remaining length in each bin."""
    while repeats:
        selected: Counter = Counter()
        for lengths in length_bins:
            if not (
                available := [
                    length for length in lengths if remaining[length] > selected[length]
                ]
            ):
                return
            selected[available[-1]] += 1
        num_windows = min(
            repeats,
            *(remaining[length] // copies for length, copies in selected.items()),
        )
        remaining.subtract(
            {length: copies * num_windows for length, copies in selected.items()}
        )
        repeats -= num_windows
        yield WindowBatch(
            window - sum(selected.elements()), tuple(selected.items()), num_windows
        )


def _pack_best_fit_decreasing(
    remaining: Counter, batches: list[WindowBatch], window: int
) -> list[WindowBatch]:
    """Pack the remaining chunks, longest first, into the fullest windows they fit in, one batch at a time."""
    batches = sorted(batches)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(batches, (length,))
            free_space, contents, repeats = (
                batches.pop(index)
                if index < len(batches)
                else WindowBatch(window, (), count)
            )
            copies = min(free_space // length, count)
            num_windows = min(repeats, count // copies)
            insort(
                batches,
                WindowBatch(
                    free_space - copies * length,
                    (*contents, (length, copies)),
                    num_windows,
                ),
            )
            if contents and num_windows < repeats:
                insort(
                    batches, WindowBatch(free_space, contents, repeats - num_windows)
                )
            count -= copies * num_windows
    return batches
