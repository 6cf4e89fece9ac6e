"""Compute sequence packing patterns and their repeat counts from a length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021). The cost depends only
on the number of length classes, so planning takes about a second regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np

# A packing pattern (the length classes in one sequence) and the number of sequences that use it.
Strategy = tuple[tuple[int, ...], int]


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[Strategy]:
    """Return packing strategies that use every piece exactly once.

    ``histogram[n]`` counts the pieces of class n >= 1. Sequence capacity equals the last class.
    """
    capacity = len(histogram) - 1
    patterns = list(_enumerate_patterns(capacity, capacity, depth))
    pattern_matrix = np.array(
        [pattern + (0,) * (depth - len(pattern)) for pattern in patterns]
    )
    repeats = solve_repeat_counts(pattern_matrix, histogram)

    remaining = histogram.astype(np.int64)
    strategies = []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(np.rint(repeats))
    ]:
        if count := _consume_pieces(remaining, patterns[index], round(repeats[index])):
            strategies.append((patterns[index], count))
    while remaining.any():
        pattern = _build_greedy_pattern(remaining, capacity)
        strategies.append(
            (pattern, _consume_pieces(remaining, pattern, remaining.sum()))
        )
    return strategies


def solve_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram using Lawson-Hanson NNLS.

    Each row of ``patterns`` lists length classes, padded with 0. A class's squared error is
    weighted by its length, because short leftover pieces are easy to pack.
    """
    weight = np.sqrt(np.arange(len(histogram)))
    scale = max(histogram.sum(), 1)
    target = weight * histogram / scale
    selected, repeats = np.empty(0, int), np.empty(0)
    columns = np.empty((0, len(histogram)))
    inverse = np.empty((0, 0))
    for _ in range(10 * len(histogram)):
        gains = (weight * (target - repeats @ columns))[patterns.T].sum(axis=0)
        best_index = gains.argmax()
        new_column = weight * np.bincount(
            patterns[best_index], minlength=len(histogram)
        )
        projection_coeffs = inverse @ (columns @ new_column)
        squared_residual = np.square(new_column - projection_coeffs @ columns).sum()
        if gains[best_index] < 1e-9 or squared_residual < 1e-9:
            break
        # Maintain the inverse Gram matrix of the selected columns with rank-one updates.
        update = np.append(projection_coeffs, -1.0)
        inverse = np.pad(inverse, (0, 1)) + np.outer(update, update / squared_residual)
        selected = np.append(selected, best_index)
        repeats = np.append(repeats, 0.0)
        columns = np.vstack([columns, new_column])
        while ((unconstrained := inverse @ (columns @ target)) < 0).any():
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = (
                repeats[negative_indices] / (repeats - unconstrained)[negative_indices]
            )
            pivot = negative_indices[step_sizes.argmin()]
            mask = np.arange(len(selected)) != pivot
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[mask]
            inverse -= np.outer(inverse[pivot], inverse[pivot] / inverse[pivot, pivot])
            selected = selected[mask]
            columns = columns[mask]
            inverse = inverse[mask][:, mask]
        repeats = unconstrained
    return np.bincount(selected, repeats * scale, len(patterns))


def _enumerate_patterns(
    capacity: int, max_length: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield every pattern of at most ``depth`` lengths that sums to ``capacity``, longest first."""
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(min(capacity, max_length), (capacity - 1) // depth, -1):
            for rest in _enumerate_patterns(capacity - first, first, depth - 1):
                yield (first, *rest)


def _build_greedy_pattern(remaining: np.ndarray, capacity: int) -> tuple[int, ...]:
    """Build a pattern by repeatedly adding the longest remaining piece that fits."""
    pattern = []
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = min(int(remaining[length]), capacity // length)
        pattern += [length] * count
        capacity -= length * count
    return tuple(pattern)


def _consume_pieces(
    remaining: np.ndarray, pattern: tuple[int, ...], max_repeats: int
) -> int:
    """Subtract the pattern from ``remaining`` up to ``max_repeats`` times and return the count."""
    lengths, uses = np.unique(pattern, return_counts=True)
    count = int(min(max_repeats, (remaining[lengths] // uses).min()))
    remaining[lengths] -= count * uses
    return count
