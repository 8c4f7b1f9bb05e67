"""Exact set similarity join of two small collections, using relations between sets to skip work.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from stopflow.llm.arrays import Ragged, concat_ranges, run_starts


@dataclass(frozen=True)
class OrderedSets:
    """Sets sorted by a global token order. Leading tokens unique to a set are counted in `sizes` but not stored."""

    tokens: Ragged
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "OrderedSets":
        return OrderedSets(self.tokens.take(indices), self.sizes[indices])


class SkippingIndex:
    """Inverted index over zero-based token ids. Each posting list has one block per set size, sorted by position."""

    def __init__(self, sets: OrderedSets, token_count: int, threshold: Fraction):
        self._sizes = sets.sizes
        self._threshold = threshold
        set_ids = sets.tokens.owners()
        positions = concat_ranges(sets.sizes - sets.tokens.lengths, sets.tokens.lengths)
        order = np.lexsort((positions, sets.sizes[set_ids], sets.tokens.values))
        tokens = sets.tokens.values[order]
        set_ids = set_ids[order]
        self._lists = Ragged.of_lengths(
            set_ids, np.bincount(tokens, minlength=token_count)
        )

        is_block_start = run_starts(tokens, sets.sizes[set_ids])
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sets.sizes[set_ids[is_block_start]]
        self._blocks = Ragged.of_lengths(
            np.arange(is_block_start.sum()),
            np.bincount(tokens[is_block_start], minlength=token_count),
        )
        self._entries = (np.cumsum(is_block_start) - 1) << 32 | positions[order]

        self._answered = np.zeros(0, np.int64)
        self._overlaps = np.zeros(len(sets.sizes), np.int64)

    def first_meetings(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the position in `tokens` of the first token shared with each indexed set, or -1 for non-candidates.

        Applies the positional filter: both sets must have enough tokens left to reach the required overlap. If the
        probe set fails, the whole block is skipped; if an entry fails, the rest of its block is skipped.
        """
        prefix = tokens[
            : max(len(tokens) - _ceil_multiply(size, self._threshold) + 1, 0)
        ]
        blocks = self._blocks.take(prefix)
        positions = blocks.owners()
        min_overlaps = self._needed(size, self._block_sizes[blocks.values])
        is_feasible = len(tokens) - positions >= min_overlaps
        blocks = blocks.values[is_feasible]
        positions = positions[is_feasible]
        min_overlaps = min_overlaps[is_feasible]

        starts = self._block_starts[blocks]
        position_limits = np.maximum(self._block_sizes[blocks] - min_overlaps + 1, 0)
        counts = np.searchsorted(self._entries, blocks << 32 | position_limits) - starts
        first_match = np.full(len(self._sizes), len(tokens))
        np.minimum.at(
            first_match,
            self._lists.values[concat_ranges(starts, counts)],
            np.repeat(positions, counts),
        )
        return np.where(first_match < len(tokens), first_match, -1)

    def similar(
        self, tokens: np.ndarray, size: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that meet the similarity threshold.

        Overlap counts for the previous probe set are cached. If this set differs only slightly, they are updated
        incrementally from the added and removed tokens.
        """
        added = np.setdiff1d(tokens, self._answered, assume_unique=True)
        removed = np.setdiff1d(self._answered, tokens, assume_unique=True)
        if len(added) + len(removed) < len(tokens):
            self._overlaps += self._holders(added) - self._holders(removed)
        else:
            self._overlaps = self._holders(tokens)
        self._answered = tokens
        return candidates[
            self._overlaps[candidates] >= self._needed(size, self._sizes[candidates])
        ]

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self._lists.take(tokens).values, minlength=len(self._sizes))

    def _needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to meet the threshold."""
        return _ceil_multiply(
            size + other_sizes, self._threshold / (1 + self._threshold)
        )


def _ceil_multiply(counts, ratio: Fraction):
    return -(-counts * ratio.numerator // ratio.denominator)
