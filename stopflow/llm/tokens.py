"""Token counting with vectorized byte-pair encoding (BPE), using rank-synchronous merging across a batch.

A batch's distinct pre-tokens are stored in one ragged array of symbols. In each round, all pre-tokens merge their own
lowest-ranked pair simultaneously, and those with no merges left are removed from the active set. To limit the number
of rounds, long pre-tokens are first split at boundaries that no merge can cross.
"""

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import Ragged, lengths_to_offsets, run_offsets, run_starts
from stopflow.llm.documents import text_or_empty, use_small_batches
from stopflow.llm.pretokens import PreTokenizer
from stopflow.llm.seams import MergeBoundaries

BATCH_BYTES = 1 << 20
SHORT_BYTES = 24
NO_MERGE = np.iinfo(np.int32).max


def resolve_tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`: the token count of the full `text`, matching the tokenizers library with no special tokens added.

    Null and empty texts have 0 tokens, and a special token in the text counts as one. Rows are counted independently,
    so duplicate rows, null ids and all other columns are preserved, and an empty input gives an empty output.
    No shuffle is needed, and the tokenizer file is read only on the driver.
    """
    use_small_batches(docs.sparkSession)
    encoder = BytePairEncoder(tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens(column: pa.Array) -> pa.Array:
        counts = np.zeros(len(column), np.int64)
        for rows, texts in Ragged.from_bytes(column).slices(BATCH_BYTES):
            counts[rows] = encoder.count(texts)
        return pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens(F.make_valid_utf8(text_or_empty())))


class BytePairEncoder:
    """A byte-level BPE encoder loaded from a JSON file in the tokenizers library format."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_byte_level_bpe(spec, path)
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = np.array(
            [vocabulary[char] for char in _bytes_to_unicode()], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype="int64",
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._splitter = PreTokenizer(self._added)
        byte_decoder = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }
        byte_merges = (
            [part.translate(byte_decoder).encode("latin-1") for part in merge]
            for merge in merges
        )
        self._seams = MergeBoundaries(
            byte_merges, max([SHORT_BYTES, *map(len, self._added)])
        )

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        distinct, pretoken_indices = self._encode_distinct(texts)
        return np.diff(
            lengths_to_offsets(distinct.lengths[pretoken_indices.values])[
                pretoken_indices.offsets
            ]
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        distinct, pretoken_indices = self._encode_distinct(texts)
        token_ids = distinct.take(pretoken_indices.values)
        return Ragged(token_ids.values, token_ids.offsets[pretoken_indices.offsets])

    def _encode_distinct(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return the token ids of each distinct pre-token, and each text as indices into those pre-tokens."""
        boundaries = self._seams.refine(texts.values, self._splitter.cuts(texts))
        dict_encoded = Ragged(texts.values, boundaries).to_bytes().dictionary_encode()
        pretoken_indices = Ragged(
            dict_encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
        )
        pretokens = Ragged.from_bytes(dict_encoded.dictionary)
        symbols = self._byte_ids[pretokens.values]
        seq_ids = pretokens.owners().astype(np.int32)
        keep_mask = np.ones(len(symbols), bool)
        for content, token_id in self._added.items():
            if (
                pretoken_idx := pc.index(dict_encoded.dictionary, content).as_py()
            ) >= 0:
                start = pretokens.offsets[pretoken_idx]
                symbols[start], keep_mask[start + 1 : start + len(content)] = (
                    token_id,
                    False,
                )
        symbols, seq_ids = self._merge(symbols[keep_mask], seq_ids[keep_mask])
        return (
            Ragged.of_lengths(symbols, np.bincount(seq_ids, minlength=len(pretokens))),
            pretoken_indices,
        )

    def _merge(
        self, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges and return the resulting symbols with their sequence ids."""
        ranks = self._ranks(symbols, seq_ids, np.arange(len(symbols)))
        results = [(symbols[:0], seq_ids[:0])]
        while len(symbols):
            offsets = run_offsets(seq_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            results.append((symbols[finished_idx], seq_ids[finished_idx]))

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts], is_active[pair_starts + 1] = -1, False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            seq_ids = seq_ids[active_idx]
            ranks = ranks[active_idx]

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[changed_idx] = self._ranks(symbols, seq_ids, changed_idx)
        symbols, seq_ids = map(np.concatenate, zip(*results, strict=True))
        order = np.argsort(seq_ids, kind="stable")
        return symbols[order], seq_ids[order]

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position in `left`."""
        right = np.minimum(left + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[left].astype(np.int64) << 32 | symbols[right]
        )
        return np.where(
            (ranks >= 0) & (right > left) & (seq_ids[left] == seq_ids[right]),
            ranks,
            NO_MERGE,
        ).astype("i4")


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in `aaaa`), starting with the leftmost."""
    is_run_start = run_starts(positions - np.arange(len(positions)))
    return positions[
        (positions - positions[is_run_start][np.cumsum(is_run_start) - 1]) & 1 == 0
    ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: printable Latin-1 is unchanged, the rest are assigned from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _require_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
