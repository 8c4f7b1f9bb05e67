"""Find positions where a long pre-token can be split without changing its tokenization.

A pre-token needs one BPE merge round per applicable rank, and each round scans the whole pre-token. Text without
spaces, such as Chinese or a protein sequence, would therefore take thousands of passes. However, a merge can cross a
position only if its left and right tokens appear on either side. Where no merge rule matches, the two sides are
independent and can be merged as separate sequences.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd

from stopflow.llm.arrays import concat_ranges

# Number of bytes compared on each side of a merge. A smaller value is still correct but finds fewer split points.
CONTEXT_BYTES = 2
POSITION_BATCH_SIZE = 1 << 18


class MergeBoundaries:
    """Index of the bytes around each merge's boundary. Pre-tokens of up to `short_bytes` are not split."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]], short_bytes: int):
        keys_by_shape = defaultdict(set)
        for left, right in merges:
            left_ctx = left[-CONTEXT_BYTES:]
            right_ctx = right[:CONTEXT_BYTES]
            keys_by_shape[len(left_ctx), len(right_ctx)].add(
                int.from_bytes(left_ctx + right_ctx)
            )
        self._known = {
            shape: pd.Index(sorted(keys), dtype="uint32")
            for shape, keys in sorted(keys_by_shape.items())
        }
        self._short_bytes = short_bytes

    def refine(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Extend the sorted `boundaries` of `data` with every position in a long pre-token that no merge can cross."""
        lengths = np.diff(boundaries)
        long_idx = np.flatnonzero(lengths > self._short_bytes)
        if not len(long_idx):
            return boundaries
        positions = concat_ranges(boundaries[long_idx] + 1, lengths[long_idx] - 1)
        splits = [
            self._never_joined(data, batch)
            for batch in np.array_split(
                positions, len(positions) // POSITION_BATCH_SIZE + 1
            )
        ]
        return np.sort(np.concatenate([boundaries, *splits]), kind="stable")

    def _never_joined(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for (left_len, right_len), merge_index in self._known.items():
            keys = np.zeros(len(positions), np.uint32)
            for offset in range(-left_len, right_len):
                keys = keys << 8 | data.take(positions + offset, mode="clip")
            positions = positions[merge_index.get_indexer(keys) < 0]
        return positions
