"""Partition a corpus's distinct texts into small blocks and give each block access to corpus-wide key counts.

Most shingles and byte strings in a corpus occur once, so they cannot be part of a duplicate. To find the rest, each
block shuffles its distinct keys and their counts to buckets; each bucket sums the counts and returns totals for the
repeated keys. A key takes four bytes, and even the hottest key is sent only once per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopflow.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from stopflow.llm.documents import digest, select_docs_with_id, use_small_batches

BLOCK_BYTES = 4 << 20
KEYS_PER_BUCKET = 1_000_000
MAX_CACHED_TEXTS = 500_000
COPIES_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "doc_id": pa.int64(),
        "copies": pa.int64(),
        "text": pa.string(),
    }
)
KEY_COUNTS_SCHEMA = "block int, bucket int, marks binary, counts binary"
HALF_BITS = np.uint64(32)
LOW_HALF_MASK = np.uint64(0xFFFFFFFF)

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextBlocks:
    """Deduplicated texts, hash-partitioned into blocks.

    `texts` has one row per distinct `text`, with its `block`, `digest`, minimum `doc_id` and number of `copies`.
    Operations in the same query plan that group by `block` reuse a single shuffle of the texts.
    """

    texts: DataFrame
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "TextBlocks":
        use_small_batches(docs.sparkSession)
        valid_docs = select_docs_with_id(docs)
        total_bytes = valid_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        hashed_docs = valid_docs.select(
            digest("text").alias("digest"),
            "doc_id",
            F.lit(1).cast("long").alias("copies"),
            "text",
        )
        combined = hashed_docs.mapInArrow(
            _combine_duplicates, from_arrow_schema(COPIES_SCHEMA)
        )
        block_id = F.pmod(
            F.xxhash64("digest"),
            F.lit(_choose_num_partitions(docs, total_bytes, BLOCK_BYTES)),
        ).cast("int")
        grouped = (
            combined.withColumn("block", block_id)
            .repartition("block")
            .groupBy("block", "digest")
        )
        text = F.first("text", ignorenulls=True).alias("text")
        return cls(
            grouped.agg(
                F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), text
            ),
            total_bytes,
        )

    def parts(self, bytes_per_partition: int) -> int:
        """Return a partition count that meets the target size and gives every core several partitions."""
        return _choose_num_partitions(self.texts, self.total_bytes, bytes_per_partition)

    def beside(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the texts with `other_df` by `block` and apply `func`, passing the texts in a deterministic order."""

        def apply_sorted(texts: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(texts.sort_by("digest"), other_rows)

        return (
            self.texts.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(apply_sorted, schema)
        )

    def with_counts(
        self,
        extract_keys: Callable[[Ragged], np.ndarray],
        bytes_per_key: int,
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from `extract_keys` across all texts, then call `func` with each block and the counts.

        A key has the same count in every block. Counts are never underestimated; about one key in 4,000 has a
        fingerprint collision with another key and gets the sum of their counts.
        """
        num_buckets = self.parts(bytes_per_key * KEYS_PER_BUCKET)

        def count_block_keys(block: pa.Table) -> pa.Table:
            return _count_keys(
                block["block"][0].as_py(),
                _to_bucketed_fingerprints(
                    extract_keys(Ragged.from_bytes(block["text"])), num_buckets
                ),
            )

        def apply_with_counts(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            return func(block, _build_count_lookup(global_counts, num_buckets))

        partial_counts = self.texts.groupBy("block").applyInArrow(
            count_block_keys, KEY_COUNTS_SCHEMA
        )
        return self.beside(
            partial_counts.groupBy("bucket").applyInArrow(
                _find_repeated_fingerprints, KEY_COUNTS_SCHEMA
            ),
            apply_with_counts,
            schema,
        )


def _choose_num_partitions(
    df: DataFrame, total_bytes: int, bytes_per_partition: int
) -> int:
    return max(
        math.ceil(total_bytes / bytes_per_partition),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )


def _combine_duplicates(
    batches: Iterable[pa.RecordBatch], remembered: int = MAX_CACHED_TEXTS
) -> Iterator[pa.RecordBatch]:
    """Combine duplicate texts map-side to shrink large duplicate groups before the shuffle.

    State resets after about `remembered` distinct texts, so task memory does not grow with the row count.
    """
    batches = iter(batches)
    for first_batch in batches:
        yield from _combine_duplicates_chunk(chain([first_batch], batches), remembered)


def _combine_duplicates_chunk(
    batches: Iterable[pa.RecordBatch], remembered: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each text, then one null-text row per repeated text summarizing its duplicates."""
    seen, duplicates = set(), {}
    for batch in batches:
        is_new = np.zeros(len(batch), bool)
        for row, (key, doc_id) in enumerate(
            zip(batch["digest"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)
        ):
            if key in seen:
                min_doc_id, copies = duplicates.get(key, (doc_id, 0))
                duplicates[key] = min(min_doc_id, doc_id), copies + 1
            else:
                seen.add(key)
                is_new[row] = True
        yield batch.filter(is_new).cast(COPIES_SCHEMA)
        if len(seen) >= remembered:
            break
    if duplicates:
        columns = [
            list(duplicates),
            *map(list, zip(*duplicates.values(), strict=True)),
            [None] * len(duplicates),
        ]
        yield pa.record_batch(columns, schema=COPIES_SCHEMA)


def _to_bucketed_fingerprints(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each key's bucket id into the high 32 bits and its fingerprint into the low 32 bits."""
    return (keys >> HALF_BITS) * np.uint64(
        num_buckets
    ) & ~LOW_HALF_MASK | keys & LOW_HALF_MASK


def _count_keys(block_id: int, keys: np.ndarray) -> pa.Table:
    keys = np.sort(keys)
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    bucket_offsets = run_offsets(keys >> HALF_BITS)
    bucket_ids = (keys[bucket_offsets[:-1]] >> HALF_BITS).astype(np.int32)
    return _build_counts_table(
        np.full(len(bucket_ids), block_id, np.int32),
        bucket_ids,
        keys,
        np.diff(key_offsets),
        bucket_offsets,
    )


def _find_repeated_fingerprints(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each block's repeated fingerprints with their global totals."""
    fingerprints = Ragged.from_bytes(tallies["marks"], np.uint32)
    counts = Ragged.from_bytes(tallies["counts"], np.uint32).values
    sort_keys = np.sort(
        fingerprints.values.astype(np.uint64) << HALF_BITS
        | np.arange(len(counts), dtype=np.uint64)
    )
    order = (sort_keys & LOW_HALF_MASK).astype(np.int64)
    key_offsets = run_offsets(sort_keys >> HALF_BITS)
    sums = np.add.reduceat(counts[order], key_offsets[:-1], dtype=np.uint64)
    totals = np.empty(len(counts), np.uint32)
    totals[order] = np.repeat(np.minimum(sums, LOW_HALF_MASK), np.diff(key_offsets))
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[fingerprints.offsets]
    return _build_counts_table(
        tallies["block"],
        tallies["bucket"],
        fingerprints.values[is_repeated],
        totals[is_repeated],
        offsets,
    )


def _build_counts_table(
    block_ids,
    bucket_ids,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    packed = [
        Ragged(values.astype(np.uint32), offsets).to_bytes()
        for values in (fingerprints, counts)
    ]
    return pa.table(
        [block_ids, bucket_ids, *packed], ["block", "bucket", "marks", "counts"]
    )


def _build_count_lookup(global_counts: pa.Table, num_buckets: int) -> CountLookup:
    fingerprints = Ragged.from_bytes(global_counts["marks"], np.uint32)
    index = pd.Index(
        global_counts["bucket"].to_numpy().astype(np.uint64)[fingerprints.owners()]
        << HALF_BITS
        | fingerprints.values
    )
    totals = np.append(Ragged.from_bytes(global_counts["counts"], np.uint32).values, 1)
    return lambda keys: totals[
        index.get_indexer(_to_bucketed_fingerprints(keys, num_buckets))
    ]
