"""Graph algorithms over memberships: distinct rows of (`node`, `link`), where nodes that share a link are adjacent.

Links are never expanded into all their node pairs, so a link with a million nodes needs only a million rows.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators.skew import join_skewed, with_running_sums
from stopflow.workspace import observe_row_count, new_scratch_folder, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000
# Number of 64-bit words per bitmap.
WORDS_PER_BITMAP = 8


def label_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node connected by a (`node`, `other`) pair with its component's minimum node, as `first`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). In each pass every node merges into the neighbour with the lowest seeded hash. This shrinks the
    graph by a constant fraction, so even a long chain needs only a logarithmic number of ever smaller passes.
    The last `edges_per_task` edges are contracted in one pass.
    """
    edges, num_edges = stage(_normalize_edges(pairs))
    merge_history = []
    while num_edges > edges_per_task:
        merges, _ = stage(_choose_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        edges, num_edges = stage(
            _normalize_edges(
                _apply_merges(_apply_merges(edges, "node", merges), "other", merges)
            )
        )

    # Compose the merges in reverse so that each join is no larger than the graph was at that pass.
    node_roots, _ = stage(
        reduce(
            lambda acc, merges: _apply_merges(merges, "into", acc),
            merge_history[::-1],
            _compute_final_merges(edges),
        )
    )
    labels = node_roots.groupBy("into").agg(F.min("merged").alias("first"))
    return join_skewed(node_roots, labels, ["into"]).select(
        F.col("merged").alias("node"), "first"
    )


def find_connected_components(
    nodes: DataFrame, memberships: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its connected component's minimum node (`first`) and `size`."""
    representatives = memberships.groupBy("link").agg(F.min("node").alias("other"))
    labels = label_components(
        join_skewed(memberships, representatives, ["link"]), edges_per_task
    )
    components = join_skewed(
        labels, labels.groupBy("first").agg(F.count("*").alias("size")), ["first"]
    )
    singleton_defaults = {
        "first": F.coalesce("first", "node"),
        "size": F.coalesce("size", F.lit(1)),
    }
    return (
        nodes.select("node")
        .join(components, "node", "left")
        .withColumns(singleton_defaults)
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return each `node` with the exact number of other nodes that share a link with it, as `neighbours`.

    Nodes get dense indices, and each link's nodes are encoded as 64-byte bitmaps, one per block of indices. A
    node's neighbours are then the union of its links' bitmaps.
    """
    node_indices = with_running_sums(
        memberships.select("node").distinct(), [], ["node"], {"number": F.lit(1)}
    )
    shared_memberships, _ = stage(_deduplicate_links(memberships))
    node_index = F.col("number")
    word_columns = [f"word_{word}" for word in range(WORDS_PER_BITMAP)]
    bit_mask = F.expr("shiftleft(1L, cast(number % 64 AS int))")
    bitmaps = (
        join_skewed(shared_memberships, node_indices, ["node"])
        .groupBy("link", F.floor(node_index / (64 * WORDS_PER_BITMAP)).alias("block"))
        .agg(
            *[
                F.bit_or(
                    F.when(
                        F.shiftright(node_index, 6) % WORDS_PER_BITMAP == i, bit_mask
                    )
                ).alias(name)
                for i, name in enumerate(word_columns)
            ]
        )
    )
    blocks = join_skewed(
        shared_memberships, bitmaps.fillna(0, word_columns), ["link"]
    ).groupBy("node", "block")
    block_counts = blocks.agg(
        sum(F.bit_count(F.bit_or(word)) for word in word_columns).alias("nodes")
    )
    counts = block_counts.groupBy("node").agg((F.sum("nodes") - 1).alias("neighbours"))
    return (
        node_indices.select("node")
        .join(counts, "node", "left")
        .fillna({"neighbours": 0})
    )


def find_shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node`, its `hops` from `sources`, and its minimum predecessor as `via`.

    Uses breadth-first search. Each iteration writes the memberships of the frontier and of the unvisited nodes.
    The next iteration reads only that output, so fully traversed links add no further cost.
    """
    spark = memberships.sparkSession
    levels_dir = new_scratch_folder(memberships.sparkSession, "levels")
    sources, _ = stage(
        sources.select(
            "node", F.lit(None).cast(sources.schema["node"].dataType).alias("via")
        )
    )
    unvisited = _deduplicate_links(memberships)
    frontier = sources
    hops = 0
    while True:
        flagged = join_skewed(
            unvisited, frontier.withColumn("reached", F.lit(True)), ["node"], "left"
        )
        level, get_reached_count = observe_row_count(
            flagged.fillna({"reached": False}), F.col("reached")
        )
        level.write.partitionBy("reached").parquet(f"{levels_dir}/hops={hops}")
        if not get_reached_count():
            break
        level = spark.read.schema(flagged.schema).parquet(f"{levels_dir}/hops={hops}")
        frontier_links = (
            level.filter("reached").groupBy("link").agg(F.min("node").alias("via"))
        )
        unvisited = level.filter("NOT reached").select("node", "link")
        hops = hops + 1
        frontier = (
            join_skewed(unvisited, frontier_links, ["link"])
            .groupBy("node")
            .agg(F.min("via").alias("via"))
        )

    levels = spark.read.schema(flagged.withColumn("hops", F.lit(0)).schema).parquet(
        levels_dir
    )
    reached_nodes = (
        levels.filter("reached AND hops > 0").select("node", "via", "hops").distinct()
    )
    return sources.withColumn("hops", F.lit(0)).union(reached_nodes)


def _deduplicate_links(memberships: DataFrame) -> DataFrame:
    """Drop single-node links and merge links with identical node sets, keying each by its size and hashes."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"hash_{seed}")
        for seed in range(2)
    ]
    links = memberships.groupBy("link").agg(
        F.struct(F.count("*").alias("nodes"), *hashes).alias("content")
    )
    shared_memberships = join_skewed(
        memberships, links.filter("content.nodes > 1"), ["link"]
    )
    return shared_memberships.select("node", F.col("content").alias("link")).distinct()


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return pairs.filter(F.col("node") != F.col("other")).select(endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint to its merge target (`into`): itself or a neighbour, whichever has the lowest hash."""
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("by")
        )
        for column in edges.columns
    ]
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("merged"),
        F.least(*priorities).alias("lowest"),
    )
    return endpoints.groupBy("merged").agg(F.min("lowest")["by"].alias("into"))


def _compute_final_merges(edges: DataFrame) -> DataFrame:
    """Return merges that fully contract a graph known to fit in one task. JSON keys support any node type."""
    json_keys = [
        F.to_json(F.array(column)).alias(f"{column}_name")
        for column in ("node", "other")
    ]
    return (
        edges.select("*", *json_keys)
        .coalesce(1)
        .mapInArrow(_contract_partition, edges.toDF("merged", "into").schema)
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    nodes = pa.concat_arrays(
        [batch[column] for column in ("node", "other") for batch in batches]
    )
    json_keys = pa.concat_arrays(
        [batch[column] for column in ("node_name", "other_name") for batch in batches]
    )
    _, first_positions, node_indices = np.unique(
        json_keys.dictionary_encode().indices, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_positions))
    endpoints = node_indices.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        {
            "merged": nodes.take(first_positions),
            "into": nodes.take(first_positions[roots]),
        }
    )


def _apply_merges(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if any."""
    targets = merges.select(F.col("merged").alias(column), F.col("into").alias("_into"))
    joined = join_skewed(rows, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")
