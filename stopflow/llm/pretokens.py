"""Vectorized pre-tokenization for byte-level BPE.

Text is split into runs of letters, digits, other symbols and whitespace. A run includes the single space that
precedes it, and English contractions are separate pre-tokens.
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from stopflow.llm.arrays import Ragged, concat_ranges

UNSEEN, LETTER, NUMBER, SIGN, BLANK = range(5)
NUM_CODE_POINTS = 0x110000
# Contraction suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits valid UTF-8 into pre-tokens. Each of the `special_tokens` is always a single pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._ascii_kinds = bytes(
            _classify_code_point(code_point) for code_point in range(128)
        ) + bytes(128)
        self._kinds: np.ndarray | None = None

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets of all pre-token boundaries, including the text boundaries."""
        data, raw = texts.values, texts.values.tobytes()
        char_classes = self._byte_kinds(raw)
        special_spans = self._reserved_spans(raw, texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_whitespace = char_classes == BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace[is_continuation] -= 1
        is_boundary[last_whitespace] = True

        _split_contractions(data, is_hard_boundary, is_boundary)
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary)

    def _reserved_spans(self, raw: bytes, texts: Ragged) -> np.ndarray:
        spans = []
        if self._reserved and self._reserved.search(raw):
            for start, end in zip(
                texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True
            ):
                spans += [
                    match.span() for match in self._reserved.finditer(raw, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, raw: bytes) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        if self._kinds is None:
            self._kinds = np.full(NUM_CODE_POINTS, UNSEEN, np.uint8)
        data = np.frombuffer(raw, np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == UNSEEN]):
            self._kinds[code_point] = _classify_code_point(code_point)
        classes = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing the tokenizers library, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for sample, char_class in (("a", LETTER), ("1", NUMBER), ("!", SIGN)):
        if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1:
            return char_class
    return BLANK


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    candidates = apostrophes[is_boundary[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = candidates
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
