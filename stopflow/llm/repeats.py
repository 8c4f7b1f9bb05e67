"""Exact substring deduplication across a corpus, using a distributed suffix array.

Suffixes are partitioned by content. Every window of `min_bytes` has an anchor (a minimizer: its short substring with
the smallest hash), so identical windows have identical anchors. Adjacent windows that share an anchor form a segment.
Segments whose anchor occurs more than once in the corpus are shuffled to that anchor's partition, called a cell,
where their suffixes are sorted and scanned for maximal repeats. Hashes are used only for partitioning and pruning;
repeats are always verified by comparing bytes.

To avoid skew, duplicate texts and segments reach a cell as one row, and hot anchors are salted across cells with the
hash of the full window, so no task has to process every occurrence of a string. Periodic text, such as a run of
spaces, repeats the same segment; it is run-length encoded as one location with a `times` count.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
    build_struct_lists,
)
from stopflow.llm.blocks import HALF_BITS, LOW_HALF_MASK, CountLookup, TextBlocks
from stopflow.llm.documents import digest, select_docs_with_id
from stopflow.llm.hashing import mix64, window_hashes
from stopflow.llm.suffixes import START_SENTINEL, find_maximal_intervals
from stopflow.operators.skew import join_skewed
from stopflow.workspace import stage

CELL_BYTES = 2 << 20
SCAN_BYTES = 64 << 10

SEGMENTS_SCHEMA = """block int, segment binary, anchor long, shards long, cells array<int>,
    places array<struct<doc_id: long, start: long, position: long, times: long>>"""
REPEATS_SCHEMA = """segment binary,
    repeats array<struct<offset: long, length: long, first_doc_id: long, first_start: long, occurrences: long>>"""
CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
GROUP_KEYS = ["first_doc_id", "first_start", "length"]


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 100, segments_per_shard: int = 10_000
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `doc_id`, plus `start` and `length` in UTF-8 bytes.

    A group is keyed by `length` and its earliest occurrence (`first_doc_id`, `first_start`), and has `occurrences`
    rows. A passage spanning multiple segments is merged as long as its set of occurrences stays the same. It is split
    wherever a segment occurs more often, and that segment forms its own group; this keeps the output size linear even
    for periodic text. Duplicate texts count once, under their smallest id. Rows with a null `doc_id` are ignored.
    """
    runs = _locate_repeats(TextBlocks.of(docs), min_bytes, segments_per_shard)
    exploded = runs.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    )
    start = F.col("start") + F.col("turn") * F.col("period") + F.col("offset")
    occurrences = exploded.select("*", F.inline("repeats"))
    occurrences, _ = stage(
        occurrences.select("doc_id", start.alias("start"), *GROUP_KEYS, "occurrences")
    )
    merged = join_skewed(
        occurrences, _merge_overlapping_groups(occurrences), GROUP_KEYS
    )
    return merged.select(
        "doc_id",
        "start",
        F.col("whole").alias("length"),
        "first_doc_id",
        "first_start",
        "occurrences",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, segments_per_shard: int = 10_000
) -> DataFrame:
    """Remove duplicate substrings and return each document's `n_bytes`, maximal `removed` spans and `kept` bytes.

    A byte is removed if it is in a substring of `min_bytes` that also starts earlier, ordered by `doc_id` and then
    position. These substrings never cross documents, may overlap, and are matched against the original input. A span
    boundary may fall inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Duplicate rows produce one result, and rows with a null
    `doc_id` are dropped. Different texts with the same id each produce a result, and neither counts as earlier at the
    same position. Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    blocks = TextBlocks.of(docs)

    def is_duplicate(repeat):
        return (repeat.first_doc_id != F.col("doc_id")) | (
            repeat.first_start != F.col("start") + repeat.offset
        )

    runs = _locate_repeats(blocks, min_bytes, segments_per_shard).withColumn(
        "repeats", F.filter("repeats", is_duplicate)
    )
    # The period never exceeds the repeat length, so a repeat's occurrences within a run form one contiguous span.
    extra_bytes = ((F.col("times") - 1) * F.col("period")).alias("onward")
    spans = runs.where(F.size("repeats") > 0).select(
        "block", "position", "repeats.offset", "repeats.length", extra_bytes
    )
    return blocks.beside(spans, _remove_spans, CLEANED_SCHEMA).unionByName(
        _clean_exact_duplicates(docs, min_bytes)
    )


def _merge_overlapping_groups(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping groups with the same occurrence layout into the first one; `whole` is the merged length."""
    start = F.col("first_start")
    end = F.col("first_start") + F.col("length")
    layout_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "doc_id", F.col("start") - start))
        for seed in range(2)
    ]
    groups = occurrences.groupBy(GROUP_KEYS).agg(
        F.array(*layout_hashes).alias("layout")
    )
    window = Window.partitionBy("first_doc_id", "layout").orderBy(start, "length")
    overlaps = start <= F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = groups.withColumn("opens", F.when(overlaps, 0).otherwise(1)).withColumn(
        "run", F.sum("opens").over(window)
    )
    runs = marked.groupBy("first_doc_id", "layout", "run")
    merged = runs.agg(
        F.min(F.struct(*GROUP_KEYS)).alias("first"),
        (F.max(end) - F.min(start)).alias("whole"),
    )
    return merged.select("first.*", "whole")


def _clean_exact_duplicates(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return results for exact duplicates of earlier texts, each removed in full unless shorter than `min_bytes`."""
    size = F.octet_length("text").cast("long")
    kept = F.when(size < min_bytes, F.col("text")).otherwise("").cast("binary")
    hashed, _ = stage(
        select_docs_with_id(docs).select(
            "doc_id",
            digest("text").alias("digest"),
            size.alias("n_bytes"),
            kept.alias("kept"),
        )
    )
    first_ids = hashed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = (
        join_skewed(hashed, first_ids, ["digest"])
        .where(F.col("doc_id") != F.col("first_id"))
        .distinct()
    )
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    )
    removed = F.filter(full_span, lambda span: span.end >= min_bytes)
    return duplicates.select("doc_id", "n_bytes", removed.alias("removed"), "kept")


def _locate_repeats(
    blocks: TextBlocks, min_bytes: int, segments_per_shard: int
) -> DataFrame:
    """Return one row per segment run, with its start, run length (`times`), `period` and `repeats`."""
    if min(min_bytes, segments_per_shard) < 1:
        raise ValueError("min_bytes and segments_per_shard must be at least 1")
    partitioner = _SuffixPartitioner(
        min_bytes, blocks.parts(CELL_BYTES), segments_per_shard
    )
    segments = blocks.with_counts(
        partitioner.anchors,
        partitioner.anchor_bytes,
        partial(_find_shared_segments, partitioner),
        SEGMENTS_SCHEMA,
    )

    cell_segments = segments.select(
        F.explode("cells").alias("cell"),
        "segment",
        "anchor",
        "shards",
        F.array_min("places").dropFields("position", "times").alias("first"),
        F.aggregate(
            "places.times", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("count"),
    )
    grouped = cell_segments.repartition("cell").groupBy(
        "cell", "anchor", "shards", "segment"
    )
    deduped = grouped.agg(F.min("first").alias("first"), F.sum("count").alias("count"))

    def scan(cell: pa.Table) -> pa.Table:
        return _scan_cell(partitioner, cell.flatten())

    repeats = (
        deduped.groupBy("cell")
        .applyInArrow(scan, REPEATS_SCHEMA)
        .withColumn("segment", digest("segment"))
    )
    period = F.length("segment") - min_bytes + 1
    locations = segments.select(
        "block", digest("segment").alias("segment"), period.alias("period"), "places"
    )
    return join_skewed(locations, repeats, ["segment"]).select(
        "block", "period", "repeats", F.inline("places")
    )


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns each suffix to a cell based on its first window."""

    window: int
    cells: int
    segments_per_shard: int

    @property
    def anchor_bytes(self) -> int:
        return min(32, (self.window + 1) // 2)

    def cell(
        self, anchors: np.ndarray, shard_counts: np.ndarray, window_hash: np.ndarray
    ) -> np.ndarray:
        salt = (window_hash >> HALF_BITS) % shard_counts.astype(np.uint64)
        return ((anchors + salt) % np.uint64(self.cells)).astype(np.int32)

    def anchors(self, texts: Ragged) -> np.ndarray:
        return self.segments(texts)[2]

    def segments(self, texts: Ragged) -> tuple[np.ndarray, ...]:
        """Return each segment's start and end offsets in the text buffer, and its anchor hash."""
        changes, anchors = self._anchor_changes(texts.values)
        text_starts = texts.offsets[:-1][texts.lengths >= self.window]
        starts = np.sort(np.append(changes, text_starts))
        starts = starts[run_starts(starts)]
        ends = np.append(starts[1:] + self.window - 1, len(texts.values))[: len(starts)]
        ends = np.minimum(ends, texts.offsets[texts.rows_at(starts) + 1])
        in_bounds = starts + self.window <= ends
        return (
            starts[in_bounds],
            ends[in_bounds],
            anchors[np.searchsorted(changes, starts[in_bounds], "right") - 1],
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of the windows where the anchor position changes, and the new anchors' hashes."""
        chunks = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for base in range(0, len(data) - self.window + 1, SCAN_BYTES):
            hashes = window_hashes(
                data[base : base + SCAN_BYTES + self.window - 1], self.anchor_bytes
            )
            indexed_hashes = hashes & ~LOW_HALF_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_minimum(
                indexed_hashes, self.window - self.anchor_bytes + 1
            )
            windows = np.flatnonzero(run_starts(minimizers))
            positions = (minimizers[windows] & LOW_HALF_MASK).astype(np.int64)
            chunks.append((base + windows, base + positions, mix64(hashes[positions])))
        windows, positions, anchors = map(np.concatenate, zip(*chunks, strict=True))
        return windows[run_starts(positions)], anchors[run_starts(positions)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered = covered + step
        values = np.minimum(values[:-step], values[step:])
    return values


def _windows(segments: Ragged, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, byte position and hash of every sliding window in `segments`."""
    counts = segments.lengths - width + 1
    positions = concat_ranges(segments.offsets[:-1], counts)
    return (
        np.repeat(np.arange(len(segments)), counts),
        positions,
        window_hashes(segments.values, width)[positions],
    )


def _find_shared_segments(
    split: _SuffixPartitioner, block: pa.Table, counts_of: CountLookup
) -> pa.Table:
    """Return a block's distinct segments whose anchor is not unique, with their cells and locations in the block."""
    texts = Ragged.from_bytes(block["text"])
    starts, ends, anchors = split.segments(texts)
    counts = counts_of(anchors)
    starts, ends, anchors, counts = (
        column[counts > 1] for column in (starts, ends, anchors, counts)
    )

    raw, id_map = texts.values.tobytes(), {}
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    segment_ids = np.fromiter(
        (id_map.setdefault(raw[start:end], len(id_map)) for start, end in spans),
        np.int64,
    )
    run_heads, run_lengths = _runs(
        segment_ids, starts, ends - split.window + 1, texts.rows_at(starts)
    )
    order = np.argsort(segment_ids[run_heads], kind="stable")
    run_counts = np.bincount(segment_ids[run_heads])
    run_heads = run_heads[order]
    run_lengths = run_lengths[order]
    first_idx = run_heads[lengths_to_offsets(run_counts)[:-1]]
    segments = pa.array(list(id_map), pa.binary())
    anchors, shard_counts = anchors[first_idx], -(
        -counts[first_idx] // split.segments_per_shard
    )

    positions = starts[run_heads]
    rows = texts.rows_at(positions)
    doc_ids = block["doc_id"].to_numpy()[rows]
    local_starts = positions - texts.offsets[rows]
    return pa.table(
        {
            "block": block["block"].take(np.zeros(len(first_idx), np.int64)),
            "segment": segments,
            "anchor": anchors.view(np.int64),
            "shards": shard_counts,
            "cells": _assign_cells(
                split, Ragged.from_bytes(segments), anchors, shard_counts
            ).to_lists(),
            "places": build_struct_lists(
                run_counts,
                doc_id=doc_ids,
                start=local_starts,
                position=positions,
                times=run_lengths,
            ),
        }
    )


def _runs(
    segment_ids: np.ndarray,
    starts: np.ndarray,
    next_starts: np.ndarray,
    rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Run-length encode identical adjacent segments within a text, returning each run's start index and length.

    The first segment is split into its own run, since only it can contain the earliest occurrence of a repeat.
    """
    is_run_start = run_starts(segment_ids, rows)
    is_run_start[1:] |= starts[1:] != next_starts[:-1]
    run_heads = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    return run_heads, np.diff(run_heads, append=len(segment_ids))


def _assign_cells(
    split: _SuffixPartitioner,
    segments: Ragged,
    anchors: np.ndarray,
    shard_counts: np.ndarray,
) -> Ragged:
    """Return the distinct cells of each segment's windows. Only segments with a hot anchor can have more than one."""
    cold_ids = np.flatnonzero(shard_counts == 1)
    hot_ids = np.flatnonzero(shard_counts > 1)
    segment_ids, _, hashes = _windows(segments.take(hot_ids), split.window)
    segment_ids = np.append(cold_ids, hot_ids[segment_ids])
    hashes = np.append(np.zeros(len(cold_ids), np.uint64), hashes)
    pairs = np.sort(
        segment_ids << 32
        | split.cell(anchors[segment_ids], shard_counts[segment_ids], hashes)
    )
    pairs = pairs[run_starts(pairs)]
    return Ragged(pairs.astype(np.int32), run_offsets(pairs >> 32))


def _find_repeat_starts(
    split: _SuffixPartitioner, cell: pa.Table, segments: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, position and preceding byte of the cell's suffixes that can start a maximal repeat.

    A suffix is pruned if its first window occurs only once or is always preceded by the same byte.
    """
    segment_ids, positions, hashes = _windows(segments, split.window)
    prev_bytes = segments.values[positions - 1].astype(np.int16)
    prev_bytes[run_starts(segment_ids)] = START_SENTINEL
    hash_ids, unique_hashes = pd.factorize(hashes)
    sample_prev_bytes = np.empty(len(unique_hashes), np.int16)
    sample_prev_bytes[hash_ids] = prev_bytes
    is_left_maximal = np.zeros(len(unique_hashes), bool)
    is_left_maximal[
        hash_ids[
            (prev_bytes != sample_prev_bytes[hash_ids]) | (prev_bytes == START_SENTINEL)
        ]
    ] = True
    is_repeated = np.bincount(hash_ids, cell["count"].to_numpy()[segment_ids]) > 1
    candidates = np.flatnonzero((is_left_maximal & is_repeated)[hash_ids])

    anchors = cell["anchor"].to_numpy().view(np.uint64)
    shard_counts = cell["shards"].to_numpy()
    candidates = candidates[
        split.cell(
            anchors[segment_ids[candidates]],
            shard_counts[segment_ids[candidates]],
            hashes[candidates],
        )
        == cell["cell"][0].as_py()
    ]
    return segment_ids[candidates], positions[candidates], prev_bytes[candidates]


def _scan_cell(split: _SuffixPartitioner, cell: pa.Table) -> pa.Table:
    """Find the maximal repeats in each of a cell's distinct segments."""
    segments = Ragged.from_bytes(cell["segment"])
    segment_ids, positions, prev_bytes = _find_repeat_starts(split, cell, segments)
    offsets = positions - segments.offsets[segment_ids]
    counts = cell["count"].to_numpy()[segment_ids]
    doc_ids = cell["first.doc_id"].to_numpy()[segment_ids]
    starts = cell["first.start"].to_numpy()[segment_ids] + offsets

    # One duplicate entry represents all additional occurrences of a segment, so that they also form an LCP interval.
    entries = np.append(np.arange(len(segment_ids)), np.flatnonzero(counts > 1))
    raw = segments.values.tobytes()
    ends = segments.offsets[segment_ids + 1]
    spans = zip(positions[entries].tolist(), ends[entries].tolist(), strict=True)
    suffix_array, repeats = find_maximal_intervals(
        [raw[start:end] for start, end in spans], prev_bytes[entries], split.window
    )

    lengths, lows, highs = repeats.T
    members = suffix_array[concat_ranges(lows, highs - lows)]
    groups = np.repeat(np.arange(len(repeats)), highs - lows)
    members, groups = (
        members[members < len(segment_ids)],
        groups[members < len(segment_ids)],
    )
    group_starts = np.flatnonzero(run_starts(groups))
    earliest = members[np.lexsort((starts[members], doc_ids[members], groups))][
        group_starts
    ]
    occurrences = np.add.reduceat(counts[members], group_starts)

    order = np.argsort(members, kind="stable")
    members, groups = members[order], groups[order]
    runs = run_offsets(segment_ids[members])
    repeat_lists = build_struct_lists(
        np.diff(runs),
        offset=offsets[members],
        length=lengths[groups],
        first_doc_id=doc_ids[earliest][groups],
        first_start=starts[earliest][groups],
        occurrences=occurrences[groups],
    )
    return pa.table(
        {
            "segment": cell["segment"].take(segment_ids[members[runs[:-1]]]),
            "repeats": repeat_lists,
        }
    )


def _remove_spans(block: pa.Table, cuts: pa.Table) -> pa.Table:
    texts = Ragged.from_bytes(block["text"])
    offsets = Ragged.from_lists(cuts["offset"])
    starts = cuts["position"].to_numpy()[offsets.owners()] + offsets.values
    ends = (
        starts
        + Ragged.from_lists(cuts["length"]).values
        + cuts["onward"].to_numpy()[offsets.owners()]
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_span_start = run_starts(texts.rows_at(starts))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    rows = texts.rows_at(starts)
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    removed_bytes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    spans = {"start": starts - texts.offsets[rows], "end": ends - texts.offsets[rows]}
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": texts.lengths,
            "removed": build_struct_lists(
                np.bincount(rows, minlength=len(texts)), **spans
            ),
            "kept": Ragged.of_lengths(
                texts.values[keep_mask], texts.lengths - removed_bytes
            ).to_bytes(),
        }
    )
