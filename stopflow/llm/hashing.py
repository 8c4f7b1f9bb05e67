"""Vectorized 64-bit hashing of words, word n-grams and byte windows over batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import xxhash

from stopflow.llm.arrays import Ragged, concat_ranges

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 64
SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """Word hashes for each text, with each word's start and end byte offsets in the concatenated texts."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: Ragged, translation_table: bytes) -> Words:
    """Tokenize texts on the separators in `translation_table` and hash each word, ignoring ASCII case."""
    size = len(texts.values)
    normalized = texts.values.tobytes().translate(translation_table) + bytes(8)
    is_word_byte = np.frombuffer(normalized, np.uint8, size) != SPACE
    is_boundary = np.ones(size + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    hashes = _hash_slices(normalized, starts, ends - starts)
    return Words(Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, ends)


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of `width` words. A shorter, non-empty row produces a single hash of all its words."""
    lengths = words.lengths
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    size = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    hashes = np.zeros(size, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + size]
        hashes *= GOLDEN_RATIO_64
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged.of_lengths(hashes[concat_ranges(starts, counts)], counts)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` bytes in `data`."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    hashed_width, hashes = (
        (8, _sliding_uint64_view(data).copy())
        if width >= 8
        else (1, data.astype(np.uint64))
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = hashes[:-step] * MIX_MULTIPLIER_1
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashed_width = hashed_width + step
        hashes = combined
    hashes *= GOLDEN_RATIO_64
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def _sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hash_slices(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    chunks = _sliding_uint64_view(padded)
    hashes = mix64(
        (chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ chunks[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return hashes
