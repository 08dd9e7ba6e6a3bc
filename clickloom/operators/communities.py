"""Parallel community detection using the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64, zeroifnull

from clickloom.operators.graph import Graph, symmetrize_edges, coarsen
from clickloom.operators.lookup import Lookup
from clickloom.operators.skew import replicate_for_salts
from clickloom.runtime import materialize_and_measure

# Percentage of nodes allowed to move in each pass. If all moved at once, neighbours would keep swapping communities.
MOVABLE_NODE_PERCENT = 70


def louvain(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign a `community` to each `node`, given undirected edges (`source`, `target`, integer `weight`).

    Nodes move to the neighbouring community with the highest modularity gain, until a pass gains less than
    `tolerance`. Each community is then collapsed into one node and the process repeats on the coarsened graph, until
    an entire level gains less than `tolerance`. The result is deterministic.
    """
    return _detect_communities(Graph(symmetrize_edges(edges)), tolerance, count())


def _detect_communities(
    graph: Graph, tolerance: float, seeds: Iterator[int]
) -> DataFrame:
    degrees = graph.edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes, metrics = materialize_and_measure(
        degrees.withColumn("community", col("node")), total=F.sum("degree")
    )
    history = []
    with graph.in_place():
        while len(history) < 2 or history[-1][0] - history[-2][0] >= tolerance:
            updated_nodes, modularity = _run_local_moving_pass(
                graph, nodes, metrics["total"] or 1, next(seeds)
            )
            history.append((modularity, nodes))
            nodes = updated_nodes
    modularity, nodes = max(history, key=lambda entry: entry[0])
    if modularity - history[0][0] < tolerance:
        return nodes.select("node", "community")
    assignment = Lookup(nodes.select("node", col("community").alias("group")))
    coarsened = Graph(
        coarsen(graph.edges, assignment)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    coarse_communities = Lookup(_detect_communities(coarsened, tolerance, seeds))
    return coarse_communities.join(
        assignment.table, ["group"], rename={"node": "group"}
    ).drop("group")


def _run_local_moving_pass(
    graph: Graph, nodes: DataFrame, total_weight: int, seed: int
) -> tuple[DataFrame, float]:
    """Return the nodes after one pass and the modularity before it, excluding the constant self-loop term."""
    volume = col("volume")
    volumes = Lookup(
        nodes.groupBy("community").agg(F.sum("degree").alias("volume")),
        expected=F.sum((volume / total_weight) ** 2),
    )
    nodes_with_volume = volumes.join(nodes, ["community"])
    # Sort messages by community so that they compress better.
    messages = (
        graph.follow(nodes_with_volume)
        .filter(col("source") != col("target"))
        .select(col("target").alias("node"), "community", "volume", "weight")
        .sortWithinPartitions("community", "node")
    )
    # Shuffle messages once, by receiving node. Hubs are salted by community so that each sum stays in one partition.
    current_state = nodes.select(
        col("node").alias("source"), "degree", col("community").alias("current")
    )
    candidates = (
        messages.unionByName(
            nodes_with_volume.select(
                "node", "community", "volume", lit(0).alias("weight")
            )
        )
        .withColumnRenamed("node", "source")
        .withColumn("_salt", pmod(F.hash("community"), graph.shards))
        .repartition("source", "_salt")
        .groupBy("source", "_salt", "community", "volume")
        .agg(F.sum("weight").alias("pull"))
        .join(
            replicate_for_salts(current_state, graph.shards).hint("shuffle_hash"),
            ["source", "_salt"],
        )
    )
    degree = col("degree")
    is_current = col("community") == col("current")
    gain = col("pull") - degree / total_weight * (
        volume - when(is_current, degree).otherwise(0)
    )
    can_move = pmod(xxhash64("source", lit(seed)), lit(100)) < MOVABLE_NODE_PERCENT
    best_per_shard = (
        candidates.filter(can_move | is_current)
        .groupBy("source", "_salt", "degree")
        .agg(
            F.max(struct(gain, is_current, "community")).alias("best"),
            F.max(when(is_current, col("pull"))).alias("former_pull"),
        )
    )
    best_per_hub = (
        best_per_shard.filter(graph.shards > 1)
        .groupBy("source", "degree")
        .agg(F.max("best").alias("best"), F.max("former_pull").alias("former_pull"))
    )
    assignment = best_per_hub.unionByName(
        best_per_shard.filter(graph.shards == 1).drop("_salt")
    ).select(col("source").alias("node"), "degree", "best.community", "former_pull")
    updated_nodes, metrics = materialize_and_measure(
        assignment, inside=zeroifnull(F.sum("former_pull"))
    )
    return updated_nodes, round(
        metrics["inside"] / total_weight - (volumes.measured["expected"] or 0), 9
    )
