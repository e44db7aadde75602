"""Graph algorithms over an edge table with the columns `source` and `target`.

Every loop materializes intermediate results to truncate lineage, so losing an executor only
recomputes the current step. Skew from high-degree nodes is handled by pre-aggregating and salting
the joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    least,
    lit,
    pmod,
    posexplode,
    when,
)

from balancete.functions.numbers import ratio
from balancete.operators.skew import Salting, skew_join
from balancete.session import Scratch, materialize, materialize_observed

CHECKPOINT_INTERVAL = 10
EDGES_PER_BUCKET = 1_000_000
_MAX_BUCKETS = 10_000

# Virtual teleport node through which `page_rank` redistributes score to all nodes.
# Real nodes have a non-empty name.
_POOL = ""


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array to edges from each node to the smallest node in its component."""
    nodes, indexes = np.unique(edges, return_inverse=True)
    indexes = indexes.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while ((roots := parent[indexes])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        star_edges = to_star_edges(
            np.stack([column.to_numpy() for column in batch.columns])
        )
        yield pa.record_batch(list(star_edges), names=batch.schema.names)


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        least(F.min("target"), "source").alias("smallest")
    )
    return skew_join(edges, min_neighbours, ["source"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("target", "source"))
    return (
        _with_smallest_neighbour(symmetric_edges)
        .filter(col("target") > col("source"))
        .select(col("target").alias("source"), col("smallest").alias("target"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_source = when(col("target") == col("smallest"), col("source")).otherwise(
        col("target")
    )
    return _with_smallest_neighbour(edges).select(
        new_source.alias("source"), col("smallest").alias("target")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("target", "source")).alias("is_source", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_source").alias("points"), count("*").alias("ends")
    )
    return degrees.filter((col("points") == 1) & (col("ends") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph of bigint ids with its connected `component`.

    A component is identified by its smallest node, which has no row of its own. This is the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which needs about log(n) iterations even for a path graph. Before each iteration, a local
    union-find compresses the paths within each Arrow batch.
    """
    edges = edges.select("source", "target")
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_merge_within_batches, edges.schema)
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges).distinct()))


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Compute the share of each source's score that passes to each target in one iteration.

    Uniformly redistributed score (the teleport mass and the entire score of dangling nodes) is
    held by the virtual `_POOL` node. An iteration is then a plain join and sum, with no global
    total to collect in between.
    """
    out_weights = nodes.select(col("node").alias("source"), "out_weight")
    edge_transitions = skew_join(edges, out_weights, ["source"]).select(
        "source", "target", (ratio("weight", "out_weight") * damping).alias("share")
    )
    from_pool = nodes.select(lit(_POOL), "node", lit(1 / num_nodes))
    to_nodes = materialize(edge_transitions.union(from_pool))
    to_pool = (
        skew_join(
            to_nodes, nodes.select(col("node").alias("target"), "leak"), ["target"]
        )
        .groupBy("source", lit(_POOL))
        .agg(F.sum(col("share") * col("leak")))
    )
    return materialize(to_nodes.union(to_pool))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` and its `score` after exactly `iterations` steps of weighted PageRank.

    `edges` must have one row per pair of non-empty node names, with a positive `weight`. Scores
    are initialized uniformly and always sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(None))
    )
    teleport_prob = when(count("weight") == 0, 1.0).otherwise(1 - damping)
    nodes, metrics = materialize_observed(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"), teleport_prob.alias("leak")
        ),
        size=count("*"),
        mean_leak=avg("leak"),
    )
    num_nodes = max(metrics["size"], 1)
    transitions = _build_transition_matrix(edges, nodes, num_nodes, damping)
    salting = Salting.of(transitions, ["source"])

    pool_score = edges.sparkSession.range(1).select(
        lit(_POOL), lit(metrics["mean_leak"] or 0.0)
    )
    scores = (
        nodes.select("node", lit(1 / num_nodes))
        .union(pool_score)
        .toDF("source", "score")
    )
    incoming_score = F.sum(col("score") * col("share"))
    for iteration in range(1, iterations + 1):
        # A shuffle join lets all iterations between checkpoints reuse one shuffle of `transitions`.
        contributions = salting.join(transitions, scores.hint("shuffle_hash"))
        scores = (
            contributions.groupBy("target").agg(incoming_score).toDF("source", "score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.filter(col("source") != _POOL).withColumnRenamed("source", "node")


def breadth_first_search(
    edges: DataFrame, start_nodes: DataFrame, edges_per_bucket: int = EDGES_PER_BUCKET
) -> DataFrame:
    """Return `node`, `hops` and `via` for every node reachable from a `node` in `start_nodes`.

    `via` is the smallest predecessor on a shortest path. The search runs until the frontier is
    empty. Edges are hash-partitioned into buckets by source, and each step prunes to the
    frontier's buckets, so the small first and last frontiers are cheap regardless of graph size.
    """
    salting = Salting.of(edges, ["source"])
    node_type = edges.schema["source"].dataType
    num_buckets = lit(min(edges.count() // edges_per_bucket + 1, _MAX_BUCKETS))

    def hash_to_bucket(col_name: str) -> Column:
        return pmod(F.hash(col(col_name).cast(node_type)), num_buckets).alias("bucket")

    def materialize_frontier(new_nodes: DataFrame) -> tuple[DataFrame, list[int]]:
        nodes, metrics = materialize_observed(
            new_nodes, buckets=collect_set(hash_to_bucket("node"))
        )
        return nodes, metrics["buckets"]

    null_node = lit(None).cast(node_type)
    frontier, frontier_buckets = materialize_frontier(
        start_nodes.select("node", lit(0).alias("hops"), null_node.alias("via"))
    )
    visited, hops = frontier, 0
    with Scratch(edges.sparkSession) as scratch:
        rebalanced = edges.select("source", "target", hash_to_bucket("source")).hint(
            "rebalance", "bucket"
        )
        bucketed = scratch.store(rebalanced, partition_by="bucket")
        while frontier_buckets:
            hops += 1
            candidate_edges = bucketed.filter(
                f"bucket IN ({', '.join(map(str, frontier_buckets))})"
            )
            frontier, frontier_buckets = materialize_frontier(
                salting.join(
                    candidate_edges,
                    frontier.select(col("node").alias("source")),
                    "left_semi",
                )
                .groupBy(col("target").alias("node"))
                .agg(lit(hops).alias("hops"), F.min("source").alias("via"))
                .join(visited, "node", "left_anti")
            )
            visited = visited.union(frontier)
            if hops % CHECKPOINT_INTERVAL == 0:
                visited = materialize(visited)
    return visited
