"""Test the top-k threshold algorithm against brute-force pairwise scoring."""

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stopflow.llm.queries import nearest_vectors
from stopflow.llm.search import SortedLists, quantize_embeddings, top_k
from stopflow.llm.statements import NEAREST_VECTORS_SQL
from tests.support.compare import assert_same_rows


def brute_force(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def table(spark, rows):
    extra_columns = {
        name: F.lit("extra") for name in ("shard", "block", "score", "rank", "query_id")
    }
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns(
        extra_columns
    )


@pytest.mark.parametrize(
    ("width", "spread"), [(2, 2), (3, 1000), (40, 100), (4, 10**9)]
)
def test_sharded_top_k_is_exact_and_breaks_ties_by_lowest_id(spark, width, spread):
    rng = random.Random(width)
    vectors = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(width)])
        for vec_id in range(-50, 550)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(1000, 1300)] + [
        (2000, [0] * width)
    ]
    queries = vectors[::20]
    top_k_df = top_k(table(spark, vectors), table(spark, queries), 7, task_numbers=500)
    assert_same_rows(top_k_df, brute_force(vectors, queries, 7))


def test_search_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    queries = vectors[:5]
    query_indices, _, scores, num_scored = SortedLists(vectors, 10_000).search(
        queries, np.zeros((5, len(vectors)), bool), 10
    )
    assert num_scored < len(vectors) / 4
    for i, all_scores in enumerate(queries @ vectors.T):
        assert sorted(scores[query_indices == i]) == sorted(all_scores)[-10:]


def test_handles_nulls_duplicates_ragged_vectors_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 9]), (4, [1, 1, 9])]
    vectors_df = table(spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])])
    assert_same_rows(
        top_k(vectors_df, vectors_df, 10), brute_force(valid_rows, valid_rows[:4], 10)
    )
    assert (
        top_k(vectors_df, table(spark, []), 3).collect()
        == top_k(table(spark, []), vectors_df, 3).collect()
        == []
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = table(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**63)])])
    assert_same_rows(
        top_k(vectors_df, vectors_df.filter("vec_id = 1"), 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )


def test_only_finite_embeddings_are_quantized(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [1.0, -math.inf]),
        (6, []),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert_same_rows(
        quantize_embeddings(embeddings_df, 1024), [(1, [512, -1]), (6, [])]
    )


def test_query_matches_reference_sql(spark, corpus_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_folder}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_same_rows(
        nearest_vectors(spark, corpus_folder),
        connection.sql(NEAREST_VECTORS_SQL).fetchall(),
    )
