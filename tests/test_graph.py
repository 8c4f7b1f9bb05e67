"""Tests for graph operators on worst-case inputs: long chains and links with many nodes."""

import random

import pytest
from pyspark.sql import functions as F

from stopflow.operators.graph import (
    find_connected_components,
    count_neighbours,
    find_shortest_paths,
)
from stopflow.schemas import LONG, schema
from tests.support.compare import assert_same_rows
from tests.support.made_up import create_df
from tests.support.plain import connected_components


def create_memberships_df(spark, links: list[set]):
    return create_df(
        spark,
        [(node, link_id) for link_id, link in enumerate(links) for node in link],
        schema(node=LONG, link=LONG),
    )


@pytest.mark.parametrize("edges_per_task", [0, 500, 10_000])
def test_connected_components_on_long_chain_hub_and_random_links(spark, edges_per_task):
    rng = random.Random(3)
    chain = [{node, node + 1} for node in range(2000)]
    random_links = [
        set(rng.sample(range(3000, 3600), rng.randrange(1, 4))) for _ in range(300)
    ]
    links = [*chain, set(range(5000, 8000)), *random_links]
    memberships_df = create_memberships_df(spark, links)
    expected = [
        (node, min(component), len(component))
        for node, component in connected_components(links).items()
    ]
    assert_same_rows(
        find_connected_components(
            memberships_df.select("node").distinct(), memberships_df, edges_per_task
        ),
        expected,
    )


def test_counts_neighbours_on_large_link_without_enumerating_pairs(spark):
    large_link_df = spark.range(40_000).select(
        (F.col("id") * 10**12).alias("node"), F.lit(-1).cast("bigint").alias("link")
    )
    counts_df = count_neighbours(
        large_link_df.union(create_memberships_df(spark, [{0, 10**12}, {0, -5}, {-7}]))
    )
    assert_same_rows(
        counts_df.groupBy("neighbours").count(),
        [(40_000, 1), (39_999, 39_999), (1, 1), (0, 1)],
    )


def test_shortest_paths_break_ties_by_smallest_node_id(spark):
    memberships_df = create_memberships_df(
        spark, [{1, 3, 2}, {3, 4}, {2, 4}, {4, 5}, {5, 6, 3}, {6, 7}, {8, 9}, {1}]
    )
    paths_df = find_shortest_paths(memberships_df, spark.range(1, 2).toDF("node"))
    assert_same_rows(
        paths_df,
        [
            (1, None, 0),
            (2, 1, 1),
            (3, 1, 1),
            (4, 2, 2),
            (5, 3, 2),
            (6, 3, 2),
            (7, 6, 3),
        ],
    )


def test_duplicate_links_are_counted_once(spark):
    memberships_df = create_memberships_df(spark, [{1, 2}, {2, 3, 4}] * 500 + [{4, 5}])
    assert_same_rows(
        count_neighbours(memberships_df), [(1, 1), (2, 3), (3, 2), (4, 3), (5, 1)]
    )
    paths_df = find_shortest_paths(memberships_df, spark.range(1, 2).toDF("node"))
    assert_same_rows(
        paths_df, [(1, None, 0), (2, 1, 1), (3, 2, 2), (4, 2, 2), (5, 4, 3)]
    )
