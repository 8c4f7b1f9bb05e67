"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark passages by cosine similarity.
Verbatim copies and excerpts are also looked up by word n-gram hash, so finding them never depends on that similarity.
Candidates are verified by the IDF-weighted longest common subsequence of the words around the two passages.
A lower overlap is accepted if the item's answer or a long verbatim excerpt also appears nearby.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopflow.llm.arrays import Ragged, concat_ranges, run_offsets, run_starts
from stopflow.llm.documents import select_docs_with_id, text_or_empty, use_small_batches
from stopflow.llm.hashing import hash_ngrams
from stopflow.llm.latent import (
    SCAN_BYTES,
    STRIDE,
    CJK_RANGES,
    Passages,
    latent_term_vectors,
    compute_term_statistics,
    to_term_ids,
    hash_words,
)
from stopflow.workspace import create_empty_df, stage

MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
WORD_PATTERN = rf"[{CJK_RANGES}]|[\pL\pM\pN&&[^{CJK_RANGES}]]+"
# Number of trailing words used as the answer when an item has none.
CLOSING_WORDS = 4
# Words of context compared on each side of an item passage. Document passages get one extra stride.
MARGIN = 2 * STRIDE
COSINE_BATCH_SIZE = 1 << 20
CANDIDATE_BATCH_SIZE = 1 << 12
# Target minimum and maximum number of passages per task when fitting term vectors.
PASSAGES_PER_TASK = 12_000, 500_000
# Number of leading bits of an n-gram hash used to prefilter index lookups.
PREFILTER_BITS = 22


@dataclass(frozen=True)
class RetrievalConfig:
    """Configuration for the contamination search.

    Document frequencies cover all documents, and every passage is searched. The `rank` latent dimensions are fitted
    on all benchmark and document passages, with the two tables weighted equally. The benchmark is broadcast
    in blocks of about `block_words` words.
    `min_cosine` applies to items at least one passage long and is scaled down for shorter ones.
    """

    rank: int = 128
    block_words: int = 500_000
    min_item_words: int = 8
    min_cosine: float = 0.55
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    excerpt_words: int = 13


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return one row per matching `doc_id` and `item_id`, with the highest `overlap` (0 to 1) and `answer_found`.

    `benchmark` has `item_id`, `text` and optionally `answer`. Items shorter than `min_item_words`, null texts and rows
    with a null id never match. Duplicate rows count once, and items with identical text are all reported. Texts and
    items are never truncated, other columns are ignored, and the result is empty if either input is empty.

    Every verbatim copy of an item, or of `excerpt_words` consecutive words from it, is found regardless of benchmark
    size. Paraphrases are retrieved by cosine similarity, so some may be missed.

    Matching ignores case, punctuation and whitespace differences in any script. Each Chinese or Japanese character
    counts as a word, and invalid UTF-8 bytes act as word separators.
    """
    use_small_batches(docs.sparkSession)
    docs = select_docs_with_id(docs).withColumn("text", F.make_valid_utf8("text"))
    items = _prepare_benchmark_items(benchmark, config)
    num_item_words = items.agg(F.sum("words")).first()[0]
    if not num_item_words:
        return create_empty_df(docs.sparkSession, from_arrow_schema(MATCHES_SCHEMA))
    idf, num_corpus_words = compute_term_statistics(docs)
    term_vectors = _fit_term_vectors(
        docs, num_corpus_words, items, num_item_words, idf, config.rank
    )

    num_blocks = math.ceil(num_item_words / config.block_words)
    match_dfs = []
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        match_dfs.append(_search(docs, block, idf, term_vectors, config))
    aggregations = [
        F.max("overlap").alias("overlap"),
        F.max("answer_found").alias("answer_found"),
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(*aggregations)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop rows whose `doc_id` is null or flagged by `find_contamination`, preserving all columns."""
    matches = find_contamination(docs, benchmark, config)
    contaminated_ids = matches.select(F.col("doc_id").alias("leak"))
    return docs.where(docs.doc_id.isNotNull()).join(
        contaminated_ids, docs.doc_id == contaminated_ids.leak, "left_anti"
    )


def common_subsequence_weight(
    item_words: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of `item_words` and `text`."""
    scores = np.zeros(len(text) + 1)
    match_matrix = item_words[:, None] == text
    for i in np.flatnonzero(match_matrix.any(axis=1)):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weights[i] * match_matrix[i])
        )
    return float(scores[-1])


def _prepare_benchmark_items(
    benchmark: DataFrame, config: RetrievalConfig
) -> DataFrame:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.make_valid_utf8(answer.cast("string")).alias("answer"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).alias("words"),
    )
    return items.where(
        F.col("item_id").isNotNull() & (F.col("words") >= max(config.min_item_words, 1))
    ).distinct()


def _fit_term_vectors(
    docs: DataFrame,
    num_corpus_words: int,
    items: DataFrame,
    num_item_words: int,
    idf: np.ndarray,
    rank: int,
) -> np.ndarray:
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    corpus = docs.select("text", F.lit(1.0).alias("weight")).coalesce(
        _choose_num_fit_tasks(num_corpus_words, num_cores)
    )
    weighted_items = items.select(
        "text", F.lit(max(num_corpus_words, 1) / num_item_words).alias("weight")
    )
    benchmark = weighted_items.repartition(
        _choose_num_fit_tasks(num_item_words, num_cores)
    )
    return latent_term_vectors(corpus.union(benchmark), idf, rank, start_from=benchmark)


def _choose_num_fit_tasks(words: int, num_cores: int) -> int:
    """Choose a task count that keeps cores busy but favors large tasks, since each sends a basis-sized matrix."""
    min_words, max_words = (STRIDE * num_passages for num_passages in PASSAGES_PER_TASK)
    return max(
        min(
            math.ceil(words / min_words),
            num_cores * math.ceil(words / max_words / num_cores),
        ),
        1,
    )


def _search(
    docs: DataFrame,
    block: pa.Table,
    idf: np.ndarray,
    term_vectors: np.ndarray,
    config: RetrievalConfig,
) -> DataFrame:
    broadcast_data = docs.sparkSession.sparkContext.broadcast(
        (block, idf, term_vectors)
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(*broadcast_data.value, config)
        for batch in batches:
            matches = []
            for rows, texts in Ragged.from_bytes(batch["text"]).slices(SCAN_BYTES):
                doc_ids = batch["doc_id"][rows].to_pylist()
                matches += [
                    (doc_ids[row], *match)
                    for row, *match in index.matches(hash_words(texts))
                ]
            yield pa.record_batch(
                [[match[i] for match in matches] for i in range(len(MATCHES_SCHEMA))],
                schema=MATCHES_SCHEMA,
            )

    matches_df, _ = stage(
        docs.mapInArrow(search_partition, from_arrow_schema(MATCHES_SCHEMA))
    )
    broadcast_data.destroy()
    return matches_df


class _ItemIndex:
    """Search index over a block of benchmark items and the latent vectors of their passages."""

    def __init__(
        self,
        block: pa.Table,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        config: RetrievalConfig,
    ):
        self._settings = config
        self._idf = idf
        self._term_vectors = term_vectors
        self._least_share = 2 / 3 * config.min_overlap_with_answer
        self._ids = block["item_id"].to_pylist()
        self._words = hash_words(Ragged.from_bytes(block["text"]))
        self._weights = Ragged(
            idf[to_term_ids(self._words.values)].astype(float), self._words.offsets
        )
        self._answers = hash_words(Ragged.from_bytes(block["answer"]))
        self._passages = Passages.of(self._words)
        self._vectors = self._passages.unit_vectors(term_vectors)
        # An item covering only part of a document passage has a cosine similarity of about sqrt(coverage).
        coverage = np.minimum(
            self._words.lengths[self._passages.rows] / (2 * STRIDE), 1
        )
        self._least_cosines = (config.min_cosine * np.sqrt(coverage)).astype(np.float32)
        widths = np.minimum(self._words.lengths, config.excerpt_words)
        self._runs = [
            _NgramIndex(
                self._words, self._passages, np.flatnonzero(widths == width), width
            )
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def matches(self, words: Ragged) -> Iterator[tuple[int, int, float, bool]]:
        """Yield (row, item_id, overlap, answer_found) for every verified candidate."""
        passages = Passages.of(words)
        for doc_passage, item_passage, is_verbatim, is_low_cosine in self._candidates(
            words, passages
        ):
            row = passages.rows[doc_passage]
            start = passages.starts[doc_passage]
            item_index = self._passages.rows[item_passage]
            match = self._confirm(
                words[row],
                start,
                item_index,
                self._passages.starts[item_passage],
                is_verbatim,
            )
            if match and (
                not is_low_cosine
                or self._stands_together(_context_window(words[row], start), item_index)
            ):
                yield row, self._ids[item_index], *match

    def _candidates(
        self, words: Ragged, passages: Passages
    ) -> Iterator[tuple[int, int, bool, bool]]:
        """Yield passage pairs with flags for a known n-gram match and for cosine similarity below `min_cosine`."""
        yield from (
            (doc_passage, item_passage, False, is_low_cosine)
            for doc_passage, item_passage, is_low_cosine in self._close_pairs(passages)
        )
        for ngram_index in self._runs:
            yield from (
                (doc_passage, item_passage, True, False)
                for doc_passage, item_passage in ngram_index.pairs(words, passages)
            )

    def _close_pairs(self, passages: Passages) -> Iterator[tuple[int, int, bool]]:
        """Yield similar passage pairs, excluding those that share only one or two rare words.

        Passages can be misaligned by half a stride, so only a fraction of the minimum overlap is required.
        """
        vectors = passages.unit_vectors(self._term_vectors)
        batch_size = COSINE_BATCH_SIZE // (len(self._vectors) + 1) + 1
        for batch_start in range(0, len(vectors), batch_size):
            cosines = vectors[batch_start : batch_start + batch_size] @ self._vectors.T
            candidates = np.flatnonzero(cosines >= self._least_cosines)
            for chunk in np.array_split(
                candidates, len(candidates) // CANDIDATE_BATCH_SIZE + 1
            ):
                doc_passages, item_passages = np.divmod(
                    chunk + batch_start * len(self._vectors), len(self._vectors)
                )
                doc_terms = passages.terms(doc_passages).astype(np.uint16)
                item_terms = self._passages.terms(item_passages).astype(np.uint16)
                is_present = (doc_terms.T[:, :, None] == item_terms).any(axis=0)
                weights = self._idf[item_terms]
                has_min_overlap = (weights * is_present).sum(
                    axis=1
                ) >= self._least_share * weights.sum(axis=1)
                is_low_cosine = (
                    cosines.take(chunk[has_min_overlap]) < self._settings.min_cosine
                )
                yield from zip(
                    doc_passages[has_min_overlap],
                    item_passages[has_min_overlap],
                    is_low_cosine,
                    strict=True,
                )

    def _stands_together(self, text: np.ndarray, item_index: int) -> bool:
        """Check whether a window twice the item's length meets the minimum overlap by both weight and word count.

        This distinguishes a short item whose cosine similarity is diluted by its context from a chance rare-word match.
        """
        item_words = self._words[item_index]
        min_overlap = self._settings.min_overlap_with_answer
        weightings = self._weights[item_index], np.ones(len(item_words))
        windows = (
            text[start : start + 2 * len(item_words)]
            for start in np.flatnonzero(np.isin(text, item_words))
        )
        return any(
            all(
                common_subsequence_weight(item_words, weights, window)
                >= min_overlap * weights.sum()
                for weights in weightings
            )
            for window in windows
        )

    def _confirm(
        self,
        text: np.ndarray,
        start: int,
        item_index: int,
        item_start: int,
        is_verbatim: bool = False,
    ) -> tuple[float, bool] | None:
        item_slice = slice(
            max(item_start - MARGIN, 0), item_start + 2 * STRIDE + MARGIN
        )
        item_words = self._words[item_index][item_slice]
        weights = self._weights[item_index][item_slice]
        context = _context_window(text, start)
        match_matrix = item_words[:, None] == context
        min_weight = self._settings.min_overlap_with_answer * weights.sum()
        is_verbatim = is_verbatim or _has_consecutive_matches(
            match_matrix, self._settings.excerpt_words
        )
        if not is_verbatim and weights @ match_matrix.any(axis=1) < min_weight:
            return None
        overlap = round(
            common_subsequence_weight(item_words, weights, context) / weights.sum(), 6
        )

        answer = (
            self._answers[item_index]
            if len(self._answers[item_index])
            else self._words[item_index][-CLOSING_WORDS:]
        )
        remaining_length = len(self._words[item_index]) - item_start + len(answer)
        answer_found = _contains_phrase(
            text[max(start - STRIDE, 0) : start + remaining_length + 2 * MARGIN], answer
        )
        min_overlap = (
            self._settings.min_overlap_with_answer
            if answer_found
            else self._settings.min_overlap
        )
        return (
            (overlap, answer_found) if is_verbatim or overlap >= min_overlap else None
        )


class _NgramIndex:
    """Inverted index from the selected items' `width`-word n-gram hashes to the passages where they start."""

    def __init__(
        self, words: Ragged, passages: Passages, items: np.ndarray, width: int
    ):
        ngrams = hash_ngrams(words.take(items), width)
        hashes = ngrams.values
        passage_ids = passages.at(
            items[ngrams.owners()], concat_ranges(0, ngrams.lengths)
        )
        order = np.lexsort((passage_ids, hashes))
        order = order[run_starts(hashes[order], passage_ids[order])]
        self._width = width
        self._holders = Ragged(passage_ids[order], run_offsets(hashes[order]))
        self._hashes = hashes[order[self._holders.offsets[:-1]]]
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[_leading_bits(self._hashes)] = True

    def pairs(self, words: Ragged, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield each distinct (document passage, item passage) pair in which the same n-gram starts."""
        ngrams = hash_ngrams(words, self._width)
        positions = np.flatnonzero(self._sieve[_leading_bits(ngrams.values)])
        slots = np.searchsorted(self._hashes, ngrams.values[positions])
        is_indexed = self._hashes.take(slots, mode="clip") == ngrams.values[positions]
        positions = positions[is_indexed]
        slots = slots[is_indexed]
        rows = ngrams.rows_at(positions)
        doc_passages = passages.at(rows, positions - ngrams.offsets[rows])
        for start, stop in pairwise(run_offsets(doc_passages)):
            for item_passage in np.unique(
                self._holders.take(np.unique(slots[start:stop])).values
            ):
                yield doc_passages[start], item_passage


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PREFILTER_BITS)).view(np.int64)


def _context_window(text: np.ndarray, start: int) -> np.ndarray:
    return text[max(start - MARGIN - STRIDE, 0) : start + 3 * STRIDE + MARGIN]


def _has_consecutive_matches(match_matrix: np.ndarray, length: int) -> bool:
    """Check whether a pairwise word equality matrix has `length` consecutive matches along a diagonal."""
    run_length = 1
    while run_length < length and match_matrix.any():
        step = min(run_length, length - run_length)
        run_length = run_length + step
        match_matrix = match_matrix[:-step, :-step] & match_matrix[step:, step:]
    return bool(match_matrix.any())


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    return len(text) >= len(phrase) and bool(
        (sliding_window_view(text, len(phrase)) == phrase).all(axis=1).any()
    )
