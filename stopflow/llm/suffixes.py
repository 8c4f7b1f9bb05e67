"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Marks a suffix with no preceding byte. Treated as unequal to every byte and to itself.
START_SENTINEL = 256


def find_maximal_intervals(
    suffixes: Sequence[bytes], preceding_bytes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and a (length, low, high) row for each maximal repeat of at least `min_length` bytes.

    A repeat's occurrences are `suffix_array[low:high]`. A single stack-based pass visits every node of the longest
    common prefix (LCP) interval tree. Every node is right-maximal; it is kept if it is also left-maximal, meaning
    that the `preceding_bytes` of its suffixes are not all equal.
    """
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_array = [
        _common_prefix_length(suffixes[i], suffixes[j])
        for i, j in pairwise(suffix_array)
    ]
    left_bytes = preceding_bytes[suffix_array]
    change_counts = [
        0,
        *np.cumsum(
            (left_bytes[1:] != left_bytes[:-1]) | (left_bytes[1:] == START_SENTINEL)
        ).tolist(),
    ]

    repeats, stack = [], [(0, 0)]
    for i, lcp in enumerate([*lcp_array, 0]):
        low = i
        while lcp < stack[-1][0]:
            length, low = stack.pop()
            if length >= min_length and change_counts[i] > change_counts[low]:
                repeats.append((length, low, i + 1))
        if lcp > stack[-1][0]:
            stack.append((lcp, low))
    return np.array(suffix_array, np.int64), np.array(repeats, np.int64).reshape(-1, 3)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
