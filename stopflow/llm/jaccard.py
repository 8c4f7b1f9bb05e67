"""Exact Jaccard self-join on word shingles, with near-duplicates grouped into connected components.

The join uses prefix filtering, with shingles ordered by ascending corpus frequency. Similar sets must share a prefix
shingle, so a text whose prefix shingles are all unique is pruned immediately. Every other prefix shingle is assigned
to a cell, keyed by the smallest id among the texts that have it in their prefix. Near-duplicates are therefore
co-located in a few cells rather than once per shingle. A pair is verified only in the cell of its first common
shingle. Large cells are split into tiles, and each tile emits one row per text rather than one per pair.

Texts with equal set sizes that differ only in unique shingles, such as instances of a template, have the same `shape`.
They overlap equally with every other text, so only one representative is joined and its results apply to the rest.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.llm.arrays import Ragged, lengths_to_offsets, run_starts
from stopflow.llm.blocks import CountLookup, TextBlocks
from stopflow.llm.documents import digest, select_docs_with_id
from stopflow.llm.hashing import WHITESPACE_TABLE, hash_ngrams, split_words
from stopflow.llm.set_index import OrderedSets, SkippingIndex
from stopflow.operators.graph import label_components
from stopflow.operators.skew import join_skewed
from stopflow.workspace import stage

BYTES_PER_WORD = 6
SCAN_BYTES = 256 << 10
# Fixed per-set overhead added to the shingle count, which also bounds the number of tiny sets in a tile.
SET_WEIGHT = 64

SETS_SCHEMA = "digest binary, node long, copies long, size long, shape binary, n_shared long, shared array<long>"
LINKS_SCHEMA = "digest binary, node long, other long, links long"


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    shingles_per_tile: int = 200_000,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the smallest id in its connected component) and `n_links`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct n-grams of
    `words` words, or its whole word sequence if it is shorter. Two documents are linked if their Jaccard similarity
    is at least `threshold`. Shingles are compared by 64-bit hash.

    A text that is null or has no words has an empty set and no links. Duplicate rows count as ordinary copies and
    each gets an output row; rows with a null `doc_id` are dropped. Texts with the same minimum id share a component.
    Texts are never truncated, other columns are ignored, and an empty input produces an empty result.
    """
    self_join = _SelfJoin(docs, threshold, words, shingles_per_tile)
    return self_join.groups(self_join.all_links())


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    shingles_per_tile: int = 200_000,
) -> DataFrame:
    """Return the `jaccard_groups` result without `n_links`, skipping comparisons of texts known to be connected."""
    self_join = _SelfJoin(docs, threshold, words, shingles_per_tile)
    return self_join.groups(self_join.connecting_links()).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_groups` component, preserving all columns.

    Texts with no words are all kept. Rows with a null `doc_id` are dropped, and among rows with the same `doc_id`,
    the one whose text sorts first is kept.
    """
    components = jaccard_components(docs, threshold, words)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return _deduplicate_by_id(docs.join(canonical_ids, "doc_id", "left_semi")).select(
        *[f"`{name}`" for name in docs.columns]
    )


class _SelfJoin:
    """Staged tables shared across the passes of a join: shingle sets, shape representatives and cell assignments."""

    def __init__(
        self, docs: DataFrame, threshold: float, words: int, shingles_per_tile: int
    ):
        if not 0 < threshold <= 1 or min(words, shingles_per_tile) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and words and shingles_per_tile must be at least 1"
            )
        self._docs = docs
        self._shingles_per_tile = shingles_per_tile
        self._share = Fraction(threshold).limit_denominator(10**6)

        def extract_shingles(texts: Ragged) -> np.ndarray:
            return _shingle_sets(texts, words).values

        order_shingles = partial(_order_shingles_by_frequency, words, self._share)
        self._sets, _ = stage(
            TextBlocks.of(docs).with_counts(
                extract_shingles, BYTES_PER_WORD, order_shingles, SETS_SCHEMA
            )
        )
        representative_aggs = [
            F.min("digest").alias("digest"),
            F.min("node").alias("node"),
            F.sum("copies").alias("copies"),
        ]
        self._linkable = self._sets.filter(F.col("n_shared") > 0)
        self._shapes, _ = stage(
            self._linkable.groupBy("shape").agg(*representative_aggs)
        )
        self._visits, _ = stage(_visits(self._linkable, self._shapes, self._share))

    def all_links(self) -> DataFrame:
        """Find all links by verifying every pair of shapes that share a cell."""
        return self._links(
            self._dealt(self._visits, settled=F.lit(False)), _partner_partitions()
        )

    def connecting_links(self) -> DataFrame:
        """Find enough links to produce the same connected components as `all_links`.

        The first pass joins each partition of a cell with only its two neighbors, which connects a cluster of
        near-duplicates in linear time. Each cell's largest component is then marked as settled, and the second pass
        only verifies pairs with at least one text outside it.
        """
        partitioned = self._dealt(self._visits, settled=F.lit(False))
        neighbors = F.array_distinct(
            F.array(*[F.pmod(F.col("part") + offset, "parts") for offset in (-1, 1)])
        )
        links = self._links(partitioned, neighbors)
        split_cells, row_count = stage(
            partitioned.filter(F.col("parts") > 1).select(self._visits.columns)
        )
        if not row_count:
            return links

        components = (
            links.select("digest", "node")
            .distinct()
            .join(label_components(links.select("node", "other")), "node")
        )
        labeled, _ = stage(split_cells.join(components.drop("node"), "digest", "left"))
        component_weights = (
            labeled.filter(F.col("first").isNotNull())
            .groupBy("cell", "first")
            .agg(F.sum("weight").alias("weight"))
        )
        largest_components = component_weights.groupBy("cell").agg(
            F.max(F.struct("weight", "first"))["first"].alias("largest")
        )
        in_largest_component = F.coalesce(
            F.col("first") == F.col("largest"), F.lit(False)
        )
        repartitioned = self._dealt(
            join_skewed(labeled, largest_components, ["cell"], "left"),
            in_largest_component,
        )
        return links.union(self._links(repartitioned, _partner_partitions()))

    def groups(self, links: DataFrame) -> DataFrame:
        """Propagate component ids and link counts from shapes to texts, and from texts to documents."""
        link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
        shape_results = self._shapes.join(link_counts, "digest", "left").select(
            "shape",
            F.col("node").alias("other"),
            F.col("copies").alias("of_shape"),
            "links",
        )
        texts = join_skewed(
            self._sets.drop("shared"), shape_results, ["shape"], "left"
        ).fillna({"links": 0})
        # The intersection of two texts with the same shape is exactly their shared shingles.
        overlap, size = F.col("n_shared"), F.col("size")
        is_similar_within_shape = (overlap > 0) & (
            overlap * self._share.denominator
            >= (2 * size - overlap) * self._share.numerator
        )
        shape_links = texts.filter(
            is_similar_within_shape | (F.col("links") > 0)
        ).select("node", "other")
        components = label_components(links.select("node", "other").union(shape_links))

        doc_digests = select_docs_with_id(self._docs).select(
            "doc_id", digest("text").alias("digest")
        )
        n_links = (
            F.col("links")
            + F.when(is_similar_within_shape, F.col("of_shape")).otherwise(
                F.col("copies")
            )
            - 1
        )
        return join_skewed(
            doc_digests, texts.join(components, "node", "left"), ["digest"]
        ).select(
            "doc_id",
            size.alias("n_shingles"),
            F.when(size > 0, F.coalesce("first", "node"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(size > 0, n_links).otherwise(0).alias("n_links"),
        )

    def _dealt(self, cell_assignments: DataFrame, settled: Column) -> DataFrame:
        """Hash each row into one of its cell's `parts` partitions. The first `open_parts` hold the non-`settled` rows."""

        def count_partitions(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, F.col("weight")).otherwise(0))
                / self._shingles_per_tile
            )

        partition_counts = [
            count_partitions(~settled).alias("open_parts"),
            (count_partitions(~settled) + count_partitions(settled)).alias("parts"),
        ]
        digest_hash = F.xxhash64("digest")
        open_parts = F.col("open_parts")
        cells = (
            cell_assignments.groupBy("cell")
            .agg(*partition_counts)
            .filter(open_parts > 0)
        )
        settled_partition_id = open_parts + F.pmod(
            digest_hash, F.col("parts") - open_parts
        )
        partition_id = F.when(settled, settled_partition_id).otherwise(
            F.pmod(digest_hash, open_parts)
        )
        return join_skewed(cell_assignments, cells, ["cell"]).withColumn(
            "part", partition_id
        )

    def _links(self, partitioned: DataFrame, partners: Column) -> DataFrame:
        """Join each partition with its `partners` in the same cell. A tile is the partition pair (`low`, `high`)."""
        threshold = self._share

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold)

        with_shingles = partitioned.join(self._shapes, "digest").join(
            self._linkable.select("digest", "size", "shared"), "digest"
        )
        tile_keys = [
            F.least("part", "partner").alias("low"),
            F.greatest("part", "partner").alias("high"),
        ]
        tiles = with_shingles.withColumn("partner", F.explode(partners)).select(
            "cell",
            *tile_keys,
            "part",
            "owned",
            "digest",
            "node",
            "copies",
            "size",
            "shared",
        )
        return stage(
            tiles.groupBy("cell", "low", "high").applyInArrow(join_tile, LINKS_SCHEMA)
        )[0]


def _partner_partitions() -> Column:
    """Return the partitions to join with: all of them for an open partition, only the open ones for a settled one."""
    num_partners = F.when(
        F.col("part") < F.col("open_parts"), F.col("parts")
    ).otherwise(F.col("open_parts"))
    return F.sequence(F.lit(0), num_partners - 1)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        docs.select(F.struct("*").alias("row"), row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def _shingle_sets(texts: Ragged, words: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order."""
    values = [np.zeros(0, np.uint64)]
    sizes = np.zeros(len(texts), np.int64)
    for rows, chunk in texts.slices(SCAN_BYTES):
        shingles = hash_ngrams(split_words(chunk, WHITESPACE_TABLE).hashes, words)
        for row in range(len(shingles)):
            shingles[row].sort()
        distinct_mask = run_starts(shingles.values, shingles.owners())
        values.append(shingles.values[distinct_mask])
        sizes[rows] = np.diff(lengths_to_offsets(distinct_mask)[shingles.offsets])
    return Ragged.of_lengths(np.concatenate(values), sizes)


def _order_shingles_by_frequency(
    words: int, share: Fraction, block: pa.Table, counts_of: CountLookup
) -> pa.Table:
    """Return each text's set size, shape and `shared` shingles, ordered by ascending frequency.

    `shared` is empty if the text has too few shared shingles to reach the similarity threshold `share`.
    """
    sets = _shingle_sets(Ragged.from_bytes(block["text"]), words)
    counts = counts_of(sets.values)
    row_indices = sets.owners()
    shared_indices = np.flatnonzero(counts > 1)
    num_shared = np.bincount(row_indices[shared_indices], minlength=len(sets))
    is_candidate = num_shared * share.denominator >= sets.lengths * share.numerator
    shared_indices = shared_indices[is_candidate[row_indices[shared_indices]]]
    shared_indices = shared_indices[
        np.lexsort((counts[shared_indices], row_indices[shared_indices]))
    ]
    ordered_shingles = Ragged.of_lengths(
        sets.values[shared_indices].view(np.int64), num_shared * is_candidate
    )
    shapes = block["digest"].to_pylist()
    for row, size in zip(
        np.flatnonzero(ordered_shingles.lengths),
        sets.lengths[ordered_shingles.lengths > 0].tolist(),
        strict=True,
    ):
        shapes[row] = xxhash.xxh3_128_digest(
            size.to_bytes(8) + ordered_shingles[row].tobytes()
        )
    set_columns = [
        sets.lengths,
        pa.array(shapes, pa.binary()),
        ordered_shingles.lengths,
        ordered_shingles.to_lists(),
    ]
    column_names = ["digest", "node", "copies", "size", "shape", "n_shared", "shared"]
    return pa.table(
        [block["digest"], block["doc_id"], block["copies"], *set_columns], column_names
    )


def _visits(sets: DataFrame, shapes: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per shape representative and cell, with the positions of that cell's shingles in `owned`."""
    min_overlap = F.expr(
        f"(size * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )
    prefix = F.slice("shared", 1, (F.col("n_shared") - min_overlap + 1).cast("int"))
    weighted_prefixes = sets.select(
        "digest",
        (F.col("n_shared") + SET_WEIGHT).alias("weight"),
        prefix.alias("prefix"),
    )
    representatives = weighted_prefixes.join(shapes, "digest")
    postings = representatives.select(
        "digest", "node", "weight", F.posexplode("prefix").alias("place", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.count("*").alias("holders")
    )
    cells = shingle_stats.filter(F.col("holders") > 1).drop("holders")
    grouped_postings = join_skewed(postings.drop("node"), cells, ["shingle"]).groupBy(
        "cell", "digest", "weight"
    )
    return grouped_postings.agg(F.collect_list("place").alias("owned"))


def _join_tile(tile: pa.Table, share: Fraction) -> pa.Table:
    """Return one row per linked set in the tile, with its linked document count and local component label `other`."""
    shingles = Ragged.from_lists(tile["shared"])
    owned_positions = Ragged.from_lists(tile["owned"])
    vocabulary, tokens = np.unique(shingles.values, return_inverse=True)
    sets = OrderedSets(Ragged(tokens, shingles.offsets), tile["size"].to_numpy())
    partition_ids = tile["part"].to_numpy()
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    indexed_rows = np.flatnonzero(partition_ids == low)
    index = SkippingIndex(sets.take(indexed_rows), len(vocabulary), share)

    link_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for probe in np.flatnonzero(partition_ids == high)[low == high :]:
        tokens = sets.tokens[probe]
        size = int(sets.sizes[probe])
        is_owned = np.zeros(len(tokens) + 1, bool)
        is_owned[owned_positions[probe]] = True
        candidates = np.flatnonzero(
            is_owned[
                index.first_meetings(tokens, size)[: probe if low == high else None]
            ]
        )
        if len(candidates):
            matches = indexed_rows[index.similar(tokens, size, candidates)]
            link_counts[matches] += copies[probe]
            link_counts[probe] += copies[matches].sum()
            should_merge = np.zeros(len(tile), bool)
            should_merge[components[matches]] = True
            components[should_merge[components]] = components[probe]
    columns = [tile["digest"], tile["node"], tile["node"].take(components), link_counts]
    return pa.table(columns, ["digest", "node", "other", "links"]).filter(
        link_counts > 0
    )
