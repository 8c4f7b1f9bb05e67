"""Latent semantic analysis of passages using a distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The matrix has one row of hashed TF-IDF weights per passage and is never materialised. Each task multiplies a thin
basis by the Gram matrix of its own passages, so only fixed-size partial sums, shaped like the basis, are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
)
from stopflow.llm.hashing import PUNCTUATION_TABLE, split_words

NUM_TERMS = 1 << 15
# Term id for padding positions after a text's last word. It has zero weight.
PADDING_TERM = NUM_TERMS
# Passages are sliding windows of 2 * STRIDE words that overlap by STRIDE words.
STRIDE = 16
SCAN_BYTES = 256 << 10
OVERSAMPLING, POWER_ITERATIONS = 16, 2
NUM_CHUNKS = 32
ENTRY_BATCH_SIZE = 512
# Kana and CJK ideograph blocks, which are written without spaces. The syntax works in both Java regex and RE2.
CJK_RANGES = r"\x{3041}-\x{3096}\x{30A1}-\x{30FA}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{323AF}"


def hash_words(texts: Ragged) -> Ragged:
    """Hash the words of valid UTF-8 texts, ignoring case, punctuation and whitespace differences.

    Each character in `CJK_RANGES` counts as one word.
    """
    lowered = pc.utf8_lower(texts.to_bytes().view(pa.string()))
    spaced = pc.replace_substring_regex(
        lowered, rf"([{CJK_RANGES}])|[^\x00-\x7F\pL\pM\pN]", r" \1 "
    )
    return split_words(Ragged.from_bytes(spaced), PUNCTUATION_TABLE).hashes


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & NUM_TERMS - 1


@dataclass(frozen=True)
class Passages:
    """Overlapping word windows over a batch of texts.

    Passage i starts at word `starts[i]` of text `rows[i]`. Its terms are `strides[firsts[i]]` and the next stride.
    Terms are deduplicated within each stride so that a heavily repeated word cannot dominate the passage.
    """

    strides: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "Passages":
        counts = np.maximum(-(-words.lengths // STRIDE) - 1, words.lengths > 0)
        offsets = lengths_to_offsets(counts + (counts > 0))
        terms = np.full(offsets[-1] * STRIDE, PADDING_TERM)
        terms[concat_ranges(offsets[:-1] * STRIDE, words.lengths)] = to_term_ids(
            words.values
        )
        strides = np.sort(terms.reshape(-1, STRIDE))
        strides[:, 1:][strides[:, 1:] == strides[:, :-1]] = PADDING_TERM
        rows = np.repeat(np.arange(len(words)), counts)
        return cls(
            strides,
            concat_ranges(offsets[:-1], counts),
            rows,
            concat_ranges(0, counts) * STRIDE,
        )

    def at(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage in each row that contains the given word position."""
        start, stop = np.searchsorted(self.rows, [rows, rows + 1])
        return np.minimum(start + positions // STRIDE, stop - 1)

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        first_strides = self.firsts[indices]
        return np.hstack([self.strides[first_strides], self.strides[first_strides + 1]])

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage."""
        stride_sums = _row_sums(term_vectors, self.strides)
        return stride_sums[self.firsts] + stride_sums[self.firsts + 1]

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF row. A term in both strides has double weight."""
        terms = np.sort(self.terms().astype(np.int32))
        squares = np.square(idf).take(terms)
        return squares.sum(axis=1) + 2 * (
            squares[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        ).sum(axis=1)

    def unit_vectors(self, term_vectors: np.ndarray) -> np.ndarray:
        vectors = self.sums(term_vectors)
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
            :, None
        ]
        return vectors


def compute_term_statistics(texts_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's inverse document frequency over the `text` column, and the total word count."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two slots hold the document count and the word count.
        counts = np.zeros(NUM_TERMS + 2, np.int64)
        for batch in batches:
            for _, texts in Ragged.from_bytes(batch["text"]).slices(SCAN_BYTES):
                words = hash_words(texts)
                keys = np.sort(words.owners() * NUM_TERMS + to_term_ids(words.values))
                counts[:NUM_TERMS] += np.bincount(
                    keys[run_starts(keys)] & NUM_TERMS - 1, minlength=NUM_TERMS
                )
                counts[NUM_TERMS:] += len(texts), len(words.values)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_terms, "place long, count long"
    )
    totals = (
        partial_counts_df.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(NUM_TERMS + 2, np.int64)
    counts[totals["place"].to_numpy()] = totals["count"].to_numpy()
    idf = np.log((counts[NUM_TERMS] + 2) / (counts[:NUM_TERMS] + 1))
    return np.append(idf, 0).astype(np.float32), int(counts[-1])


def latent_term_vectors(
    texts_df: DataFrame,
    idf: np.ndarray,
    rank: int,
    seed: int = 0,
    start_from: DataFrame | None = None,
) -> np.ndarray:
    """Compute term vectors whose sum over a passage projects its TF-IDF row onto the top `rank` singular vectors.

    The matrix contains every passage of each `text`, scaled to a squared norm of `weight`. Power iterations find the
    basis it is multiplied by. If `start_from` is given, they run on it instead and `texts_df` is scanned only once.
    """
    rng = np.random.default_rng(seed)
    # This buffer is reused in place, alternating between the basis and its Gram product.
    basis = rng.standard_normal((NUM_TERMS + 1, rank + OVERSAMPLING), np.float32)
    for df in [
        *[texts_df if start_from is None else start_from] * POWER_ITERATIONS,
        texts_df,
    ]:
        _orthonormalise(basis, rng)
        core = _multiply_by_gram(df, idf, basis)
    vectors = _rotate(basis, _leading_rotation(basis, core, rank))
    return idf[:, None] * vectors


def _inner_products(matrix: np.ndarray) -> np.ndarray:
    return sum(
        chunk.T.astype(np.float64) @ chunk
        for chunk in np.array_split(matrix, NUM_CHUNKS)
    )


def _rotate(matrix: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Overwrite the leading columns with `matrix @ rotation`, holding only one chunk at a time in float64."""
    for chunk in np.array_split(matrix, NUM_CHUNKS):
        chunk[:, : rotation.shape[1]] = chunk @ rotation
    return matrix[:, : rotation.shape[1]]


def _whitening_matrix(symmetric: np.ndarray, rtol: float) -> np.ndarray:
    """Return the eigenvectors divided by the square roots of their eigenvalues, in ascending eigenvalue order.

    Only eigenvalues greater than `rtol` times the largest are kept.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric)
    is_significant = eigenvalues > rtol * eigenvalues[-1]
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _orthonormalise(matrix: np.ndarray, rng: np.random.Generator) -> None:
    """Orthonormalise the columns in place, padding with random directions if the matrix is rank-deficient."""
    rank = _rotate(matrix, _whitening_matrix(_inner_products(matrix), 1e-12)).shape[1]
    for chunk in np.array_split(matrix[:, rank:], NUM_CHUNKS):
        chunk[:] = rng.standard_normal(chunk.shape, np.float32) / np.sqrt(NUM_TERMS)


def _leading_rotation(product: np.ndarray, core: np.ndarray, rank: int) -> np.ndarray:
    """Return the matrix that maps `product` to the top eigenvectors of the Nystrom approximation.

    The approximation is `product @ pinv(core) @ product.T`.
    """
    whitening = _whitening_matrix((core + core.T) / 2, 1e-7)
    return (
        whitening
        @ _whitening_matrix(whitening.T @ _inner_products(product) @ whitening, 1e-6)[
            :, -rank:
        ]
    )


def _multiply_by_gram(
    texts_df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Overwrite `basis` with `A.T @ A @ basis` for the passage matrix A, and return `old_basis.T @ new_basis`.

    The tasks' partial products are summed incrementally, chunk by chunk.
    """
    broadcast_basis = texts_df.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_vectors = idf[:, None] * broadcast_basis.value
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            for rows, texts in Ragged.from_bytes(batch["text"]).slices(SCAN_BYTES):
                _accumulate_partial_product(
                    product,
                    Passages.of(hash_words(texts)),
                    batch["weight"].to_numpy()[rows],
                    idf,
                    term_vectors,
                )
        product *= idf[:, None]
        for chunk_id, values in enumerate(np.array_split(product, NUM_CHUNKS)):
            yield pa.record_batch({"slab": [chunk_id], "values": [values.tobytes()]})

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = Ragged.from_bytes(batch["values"], np.float32).values.reshape(
                len(batch), -1
            )
            total += values.sum(axis=0, dtype=np.float64)
        yield pa.record_batch(
            {"slab": batch["slab"][:1], "values": [total.astype(np.float32).tobytes()]}
        )

    schema = "slab long, values binary"
    totals = (
        texts_df.mapInArrow(multiply_partition, schema)
        .groupBy("slab")
        .applyInArrow(sum_partials, schema)
        .collect()
    )
    broadcast_basis.destroy()
    core = 0
    for chunk, (_, values) in zip(
        np.array_split(basis, NUM_CHUNKS), sorted(totals), strict=True
    ):
        product = np.frombuffer(values, np.float32).reshape(chunk.shape)
        core += chunk.T.astype(np.float64) @ product
        chunk[:] = product
    return core


def _accumulate_partial_product(
    product: np.ndarray,
    passages: Passages,
    weights: np.ndarray,
    idf: np.ndarray,
    term_vectors: np.ndarray,
) -> None:
    """Add each passage's scaled projection to its terms' rows in `product`, pre-aggregating by stride."""
    projections = passages.sums(term_vectors)
    projections *= (weights[passages.rows] / passages.squared_lengths(idf)).astype(
        np.float32
    )[:, None]
    # The last row stays zero and is used for padding.
    stride_sums = np.zeros((len(passages.strides) + 1, product.shape[1]), np.float32)
    stride_sums[passages.firsts] = projections
    stride_sums[passages.firsts + 1] += projections

    entries = np.sort(
        (passages.strides << 32 | np.arange(len(passages.strides))[:, None]).ravel()
    )
    entries = entries[: np.searchsorted(entries, PADDING_TERM << 32)]
    stride_ids = np.append(entries & 0xFFFFFFFF, len(passages.strides))
    term_offsets = run_offsets(entries >> 32)
    starts = term_offsets[:-1]
    counts = np.diff(term_offsets)
    # Bucket terms by occurrence count, rounded up to a power of two, to vectorise the sums.
    widths = 1 << np.ceil(np.log2(counts)).astype(np.int64)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        positions = np.arange(width)
        term_strides = stride_ids[
            np.where(
                positions < counts[bucket, None], starts[bucket, None] + positions, -1
            )
        ]
        product[entries[starts[bucket]] >> 32] += _row_sums(stride_sums, term_strides)


def _row_sums(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `vectors[indices].sum(axis=1)` in chunks that fit in the CPU cache."""
    sums = np.empty((len(indices), vectors.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    chunk_size = max(ENTRY_BATCH_SIZE // len(ones), 1)
    for start in range(0, len(indices), chunk_size):
        chunk = vectors.take(indices[start : start + chunk_size].T, axis=0)
        np.dot(
            ones,
            chunk.reshape(len(ones), -1),
            out=sums[start : start + chunk_size].reshape(-1),
        )
    return sums
