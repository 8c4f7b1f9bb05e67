"""Exact top-k inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are partitioned into shards and queries into blocks. Each task handles one (shard, block) pair: it sorts the
shard by every dimension, scans the sorted lists, and stops a query once no unseen vector can beat its kth result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopflow.llm.arrays import Ragged, concat_ranges

INT64_INFO = np.iinfo(np.int64)
SCORE_BATCH_SIZE = 2 << 20
RESULTS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, where each component x of `embedding` is quantized to floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, task_numbers: int = 2_000_000
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer `vector`. `task_numbers` is the approximate number of values per shard
    or block; larger shards and blocks mean fewer copies of the other input are shuffled.

    A query never matches its own id, and gets fewer than `k` results if there are too few vectors. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate vectors are returned separately; queries are deduplicated by id, keeping the smallest vector. Scores
    are clamped to the int64 range. Other columns are ignored, and an empty input gives no results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )

    def count_partitions(df: DataFrame, row_overhead: int) -> int:
        return math.ceil(
            (df.agg(F.sum(F.size("vector") + row_overhead)).first()[0] or 1)
            / task_numbers
        )

    num_blocks = count_partitions(queries, row_overhead=3 * k)
    num_shards = max(
        count_partitions(vectors, row_overhead=1),
        vectors.sparkSession.sparkContext.defaultParallelism // num_blocks,
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("vec_id"), block, k)

    keyed_vectors = vectors.select(
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
        "vec_id",
        "vector",
    )
    keyed_queries = queries.select(
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
        "vec_id",
        "vector",
    )
    cogrouped = keyed_vectors.groupBy("shard", "block").cogroup(
        keyed_queries.groupBy("shard", "block")
    )
    shard_results = cogrouped.applyInArrow(search, from_arrow_schema(RESULTS_SCHEMA))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


class SortedLists:
    """Vectors sorted by each dimension, for queries whose components are at most `max_weight` in magnitude."""

    def __init__(self, vectors: np.ndarray, max_weight: int):
        self._reach = (
            vectors.shape[1] * _max_magnitude(vectors) * max_weight + 1
        ) * len(vectors)
        # float64 is fastest and represents integers exactly up to 2^53; fall back to Python ints beyond that.
        self._vectors = vectors.astype(np.float64 if self._reach < 2**53 else object)
        self._lists = np.argsort(vectors, axis=0)

    def search(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return each result's query index, vector index and score, plus the number of vectors scored.

        `excluded[query, vector]` masks out a pair. Ties go to the lower vector index. Queries scan the lists in
        lockstep, so a vector reached by any of them is scored for all active queries in one matrix product.
        """
        size = len(self._vectors)
        queries = queries.astype(self._vectors.dtype)
        # Pack the score and tie-breaker into a single sort key: score * size + (size - 1 - vector index).
        top_keys = np.full((len(queries), k), -self._reach, queries.dtype)
        seen = np.zeros(size, bool)
        active_queries = np.arange(len(queries))
        depth = 0
        while len(active_queries) and not seen.all():
            weights = queries[active_queries]
            scan_range = slice(depth, depth := min(size, depth + 1 + depth // 2))
            from_top = (weights >= 0).any(axis=0)
            from_bottom = (weights < 0).any(axis=0)
            candidates = np.union1d(
                self._lists[::-1][scan_range, from_top],
                self._lists[scan_range, from_bottom],
            )
            candidates = candidates[~seen[candidates]]
            seen[candidates] = True

            sort_keys = weights @ self._vectors[candidates].T * size + (
                size - 1 - candidates
            )
            sort_keys[excluded[np.ix_(active_queries, candidates)]] = -self._reach
            top_keys[active_queries] = np.partition(
                np.hstack([top_keys[active_queries], sort_keys]), -k, axis=1
            )[:, -k:]
            upper_bound = (
                weights
                * np.where(
                    weights >= 0, self._level(size - depth), self._level(depth - 1)
                )
            ).sum(axis=1)
            active_queries = active_queries[
                top_keys[active_queries].min(axis=1) < (upper_bound + 1) * size
            ]

        query_idx, result_idx = np.nonzero(top_keys > -self._reach)
        sort_keys = top_keys[query_idx, result_idx]
        return (
            query_idx,
            (size - 1 - sort_keys % size).astype(np.int64),
            sort_keys // size,
            int(seen.sum()),
        )

    def _level(self, position: int) -> np.ndarray:
        """Return the value at `position` in each dimension's sorted list."""
        return self._vectors[self._lists[position], np.arange(self._vectors.shape[1])]


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vectors = Ragged.from_lists(shard["vector"])
    queries = Ragged.from_lists(block["vector"])
    width = max(vectors.lengths.max(initial=1), queries.lengths.max(initial=1))
    queries = _to_matrix(queries, width)
    sorted_lists = SortedLists(_to_matrix(vectors, width), _max_magnitude(queries))
    results = []
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) * len(vectors) // SCORE_BATCH_SIZE + 1
    ):
        query_idx, vector_idx, scores, _ = sorted_lists.search(
            queries[batch], query_ids[batch, None] == vec_ids, k
        )
        scores = np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        results.append(
            pa.table(
                [query_ids[batch][query_idx], vec_ids[vector_idx], scores],
                schema=RESULTS_SCHEMA,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _to_matrix(rows: Ragged, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[rows.owners(), concat_ranges(0, rows.lengths)] = rows.values
    return matrix


def _max_magnitude(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
