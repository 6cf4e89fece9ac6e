"""Compute the longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger (2013), with a cap on the prefix length.
Runs within a single task on one corpus block, which is treated as a cyclic string.
"""

import numpy as np

MAX_SYMBOLS = 1 << 21


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    Ranks and position are packed into one 64-bit key, since sorting values is much faster than
    `argsort`. A rank is the first row of its group, so only tied suffixes need to be re-sorted.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    position_bits = (len(symbols) - 1).bit_length()
    suffix_array = np.empty(len(symbols), np.int64)
    rows = tied = np.arange(len(symbols))
    ranks, prefix_len = symbols.astype(np.uint32), 1
    leading_ranks, rank_bits = ranks, max(int(symbols.max()).bit_length(), 1)
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = leading_ranks.astype(np.uint64)
        for slot in range(1, ranks_per_key):
            shifted_ranks = np.roll(ranks, -slot * prefix_len)
            keys <<= rank_bits
            keys |= shifted_ranks if prefix_len == 1 else shifted_ranks.take(tied)
        keys <<= position_bits
        keys |= tied.view(np.uint64)
        # After the first round the keys are nearly sorted, which favors the stable merge sort.
        keys.sort(kind=None if prefix_len == 1 else "stable")
        suffix_array[rows] = tied = (keys & (2**position_bits - 1)).view(np.int64)
        prefix_len *= ranks_per_key
        keys >>= position_bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        if prefix_len >= depth or is_boundary.all():
            return suffix_array
        ranks[tied] = leading_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, tied, leading_ranks = (
            arr.take(unresolved) for arr in (rows, tied, leading_ranks)
        )
        rank_bits = position_bits


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``max_lcp``.

    The queue holds the intervals of substrings of one length; backward extension gives those of
    the next length. The first interval to end at a row sets that row's LCP and is extended further.
    Later ones are pruned, as they only lead to known values. Unvisited rows keep ``max_lcp``.

    Most intervals fall within one run of equal symbols. These have a single extension, which the
    last-to-first (LF) mapping gives without traversing the wavelet matrix.
    """
    levels = _build_wavelet_matrix(bwt)
    lf_offsets = _lf_mapping_offsets(bwt)
    boundaries = (
        np.flatnonzero(np.append(bwt[1:] != bwt[:-1], True)).astype(np.int32) + 1
    )
    run_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    intervals = np.array([[0], [len(bwt)]], np.int32)
    for length in range(max_lcp):
        in_one_run = run_ends.take(intervals[0]) >= intervals[1]
        multi_run = intervals.compress(~in_one_run, axis=1)
        intervals = intervals.compress(in_one_run, axis=1)
        intervals += lf_offsets.take(intervals[0])
        if multi_run.size:
            intervals = np.concatenate(
                [intervals, _extend_backward(levels, multi_run)], axis=1
            )
        intervals = intervals.compress(lcp.take(intervals[1]) == max_lcp, axis=1)
        if not intervals.size:
            break
        lcp[intervals[1]] = length
    return lcp[:-1]


def _lf_mapping_offsets(bwt: np.ndarray) -> np.ndarray:
    """Return ``LF(i) - i`` per row: the offset to the suffix that starts one symbol earlier."""
    order = np.argsort(bwt, kind="stable")
    offsets = np.empty(len(bwt), np.int32)
    offsets[order] = np.arange(len(bwt)) - order
    return offsets


def _build_wavelet_matrix(symbols: np.ndarray) -> list[np.ndarray]:
    """Return prefix counts of zeros per bit, lowest first, stably partitioning on each bit."""
    levels = []
    for bit in range(int(symbols.max()).bit_length()):
        is_zero = symbols & (1 << bit) == 0
        zeros_before = np.zeros(len(symbols) + 1, np.int32)
        np.cumsum(is_zero, dtype=np.int32, out=zeros_before[1:])
        levels.append(zeros_before)
        symbols = np.concatenate(
            [symbols.compress(is_zero), symbols.compress(~is_zero)]
        )
    return levels


def _extend_backward(levels: list[np.ndarray], intervals: np.ndarray) -> np.ndarray:
    """Map the intervals of substrings w to those of every left extension cw that occurs.

    Row 0 of ``intervals`` holds the starts and row 1 the ends. After the last level the BWT is
    stably sorted, which matches suffix array order.
    """
    for zeros_before in levels:
        zeros = zeros_before.take(intervals)
        children = np.concatenate([zeros, intervals - zeros + zeros_before[-1]], axis=1)
        intervals = children.compress(children[0] < children[1], axis=1)
    return intervals
