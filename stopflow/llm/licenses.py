"""Detect each file's licence from its own text, falling back to the nearest ancestor folder with a licence file.

Licence text is located by finding spans, anywhere in a file, with a high density of template bigrams. Each span is
scored against every template by the cosine similarity of their sparse unigram and bigram TF-IDF vectors.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import Ragged, concat_ranges, run_offsets, run_starts
from stopflow.llm.documents import text_or_empty, use_small_batches
from stopflow.llm.hashing import PUNCTUATION_TABLE, GOLDEN_RATIO_64, Words, split_words
from stopflow.llm.license_texts import TEMPLATES
from stopflow.operators.skew import best_per_key, join_skewed
from stopflow.workspace import stage

SCAN_BYTES = 512 << 10
LICENSE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser))?$"
)
# Minimum number of template bigrams in a span, and maximum distance in words between their consecutive starts.
LEAST_PAIRS, LONGEST_STEP = 2, 8


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the `license` and its cosine `similarity` for each (`doc_id`, `path`, `text`) row.

    `origin` is `license_file` or `header` if the file declares the licence itself, and `inherited` if it comes from
    `license_path`, the recognised licence file in the nearest ancestor folder. Otherwise all four columns are null.

    If a text has several notices, the longest is used. If a folder has several licence files, the most similar is
    used, with ties broken by ascending path. A null or empty text declares no licence but can inherit one. Rows with
    a null path neither inherit nor propagate a licence. Every row gets a result, including duplicates and null ids.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    use_small_batches(files_df.sparkSession)
    matcher = TemplateMatcher(templates)

    @F.arrow_udf("struct<license: string, similarity: double>")
    def best_match(column: pa.Array) -> pa.Array:
        names = np.full(len(column), None, object)
        similarities = np.full(len(column), np.nan)
        for rows, texts in Ragged.from_bytes(column).slices(SCAN_BYTES):
            matched, name, similarity = matcher.match(texts, min_similarity)
            names[rows.start + matched], similarities[rows.start + matched] = (
                name,
                similarity.round(6),
            )
        fields = [
            pa.array(names, pa.string()),
            pa.array(similarities, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(fields, ["license", "similarity"])

    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    scanned_df = files_df.select(
        "doc_id",
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folder"
        ),
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
        best_match(text_or_empty()).alias("own"),
    )
    scanned_df, _ = stage(scanned_df)
    joined_df = join_skewed(
        scanned_df, _resolve_folder_licenses(scanned_df), ["folder"], "left"
    )

    def own_or_inherited(own: Column, inherited: Column) -> Column:
        return F.when(F.col("own.license").isNotNull(), own).when(
            F.col("above").isNotNull(), inherited
        )

    own_origin = F.when(F.col("is_license_file"), "license_file").otherwise("header")
    return joined_df.select(
        "doc_id",
        "path",
        own_or_inherited(F.col("own.license"), F.col("above.license")).alias("license"),
        own_or_inherited(F.col("own.similarity"), F.col("above.similarity")).alias(
            "similarity"
        ),
        own_or_inherited(own_origin, F.lit("inherited")).alias("origin"),
        own_or_inherited(F.col("path"), F.col("above.path")).alias("license_path"),
    )


def _resolve_folder_licenses(scanned_df: DataFrame) -> DataFrame:
    """Return the nearest licence file, as `above`, for each `folder` that contains files.

    Both the folder and its ancestors are searched. Folders are deduplicated so that each is joined only once.
    """
    licenses_df = scanned_df.where(
        "is_license_file AND own.license IS NOT NULL"
    ).select("folder", "own.*", "path")
    best_df = best_per_key(
        licenses_df, ["folder"], [-F.col("similarity"), "path", "license"]
    )
    lookup_df = best_df.select(
        F.col("folder").alias("ancestor"),
        F.struct("license", "similarity", "path").alias("above"),
    )

    folders_df = (
        scanned_df.select("folder").where(F.col("folder").isNotNull()).distinct()
    )
    depths_df = folders_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("folder")))
    )
    matched_df = join_skewed(
        depths_df.withColumn("ancestor", F.slice("folder", 1, F.col("depth"))),
        lookup_df,
        ["ancestor"],
    )
    return matched_df.groupBy("folder").agg(F.max_by("above", "depth").alias("above"))


class TemplateMatcher:
    """Matches texts against L2-normalised TF-IDF template vectors. Terms used by fewer licences weigh more."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self._names = np.array(
            [name for name, variants in templates.items() for _ in variants], object
        )
        template_texts = pa.array(
            [text for variants in templates.values() for text in variants], pa.string()
        )
        rows, terms = _extract_terms(
            split_words(Ragged.from_bytes(template_texts), PUNCTUATION_TABLE).hashes
        )
        term_ids, vocabulary = pd.factorize(terms)
        self._vocabulary = pd.Index(vocabulary)
        counts = np.zeros((len(vocabulary), len(template_texts)))
        np.add.at(counts, (term_ids, rows), 1)
        doc_freq = sum(counts[:, self._names == name].any(axis=1) for name in templates)
        self._idf = 1 + np.log(len(templates) / doc_freq)
        vectors = np.sqrt(counts) * self._idf[:, None]
        self._vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1)

    def match(
        self, texts: Ragged, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, licence name and cosine similarity of each text that matches a template."""
        words = split_words(texts, PUNCTUATION_TABLE)
        starts, lengths = self._stretches(texts, words)
        similarities = self._cosines(
            Ragged.of_lengths(
                words.hashes.values[concat_ranges(starts, lengths)], lengths
            )
        )
        rows = words.hashes.rows_at(starts)
        max_similarities = similarities.max(axis=1)
        order = np.lexsort((starts, -max_similarities, -lengths, rows))
        order = order[max_similarities[order] >= min_similarity]
        best = order[run_starts(rows[order])]
        return (
            rows[best],
            self._names[similarities[best].argmax(axis=1)],
            max_similarities[best],
        )

    def _stretches(self, texts: Ragged, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and length of each candidate span.

        Spans are returned both whole and split by line, because separate notices may be adjacent.
        """
        positions, bigrams = _pairs(words.hashes)
        matches = positions[self._vocabulary.get_indexer(bigrams) >= 0]
        line_ends = np.flatnonzero(texts.values == ord("\n"))
        lines, next_lines = (
            np.searchsorted(line_ends, words.starts[matches + shift])
            for shift in (0, 1)
        )
        span_ids = np.cumsum(
            run_starts(words.hashes.rows_at(matches))
            | (np.diff(matches, prepend=0) > LONGEST_STEP)
        )

        spans, same_line = [], lines == next_lines
        for hits, keys in (
            (matches, [span_ids]),
            (matches[same_line], [span_ids[same_line], lines[same_line]]),
        ):
            offsets = run_offsets(*keys)
            is_dense = np.diff(offsets) >= LEAST_PAIRS
            starts = hits[offsets[:-1][is_dense]]
            spans.append((starts, hits[offsets[1:][is_dense] - 1] + 2 - starts))
        return tuple(map(np.concatenate, zip(*spans, strict=True)))

    def _cosines(self, passages: Ragged) -> np.ndarray:
        """Return the passage-by-template cosine similarity matrix.

        Out-of-vocabulary terms, such as names, get the minimum weight.
        """
        rows, terms = _extract_terms(passages)
        order = np.lexsort((terms, rows))
        offsets = run_offsets(rows[order], terms[order])
        rows = rows[order][offsets[:-1]]
        term_ids = self._vocabulary.get_indexer(terms[order][offsets[:-1]])
        in_vocab = term_ids >= 0
        weights = np.sqrt(np.diff(offsets)) * np.where(in_vocab, self._idf[term_ids], 1)
        products = np.add.reduceat(
            self._vectors[term_ids] * (weights * in_vocab)[:, None],
            run_offsets(rows)[:-1],
        )
        return products / np.sqrt(np.bincount(rows, weights**2))[:, None]


def _pairs(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every bigram within a row."""
    has_previous = np.ones(len(words.values) + 1, bool)
    has_previous[words.offsets] = False
    starts = np.flatnonzero(has_previous[1:])
    return starts, words.values[starts] * GOLDEN_RATIO_64 + words.values[starts + 1]


def _extract_terms(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every unigram and bigram."""
    rows, (starts, bigrams) = words.owners(), _pairs(words)
    return np.append(rows, rows[starts]), np.append(words.values, bigrams)
