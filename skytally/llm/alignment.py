"""Compute the longest common subsequence (LCS) of two pages' line hashes in linear space."""

import numpy as np


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indexes in ``left`` of a longest common subsequence with ``right``."""
    common = set(left) & set(right)
    positions = [i for i, value in enumerate(left) if value in common]
    matched = _align(
        [left[i] for i in positions], [value for value in right if value in common]
    )
    return [positions[i] for i in matched]


def _align(a: list[int], b: list[int]) -> list[int]:
    """Match the common prefix and suffix, then align the rest with Hirschberg's algorithm."""
    prefix = _common_prefix_length(a, b)
    suffix = _common_prefix_length(a[prefix:][::-1], b[prefix:][::-1])
    a_mid = a[prefix : len(a) - suffix]
    b_mid = b[prefix : len(b) - suffix]
    if len(a_mid) < 2 or not b_mid:
        matched = [i for i, value in enumerate(a_mid) if value in b_mid]
    else:
        a_split = len(a_mid) // 2
        lengths = (
            _lcs_lengths(a_mid[:a_split], b_mid)
            + _lcs_lengths(a_mid[a_split:][::-1], b_mid[::-1])[::-1]
        )
        b_split = int(lengths.argmax())
        matched = _align(a_mid[:a_split], b_mid[:b_split])
        matched += [a_split + i for i in _align(a_mid[a_split:], b_mid[b_split:])]
    return [
        *range(prefix),
        *(prefix + i for i in matched),
        *range(len(a) - suffix, len(a)),
    ]


def _common_prefix_length(a: list[int], b: list[int]) -> int:
    return next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def _lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    values = np.array(b)
    row = np.zeros(len(b) + 1, np.int32)
    for value in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (values == value))
        )
    return row
