"""Iterative graph algorithms implemented with joins and aggregations.

Several iterations are chained into one query plan, and the result is materialized before the next batch. This bounds
both the plan size and the recomputation needed after an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from clickloom.operators.lookup import Lookup
from clickloom.operators.skew import SkewProfile, replicate_for_salts, add_salt
from clickloom.operators.union import union_all
from clickloom.runtime import materialize, materialize_and_measure

STEPS_PER_PLAN = 6
# Edges are collected and broadcast again for every plan, so this is far below the limit for a one-off lookup broadcast.
MAX_BROADCAST_EDGES = 200_000
EDGES_PER_TASK = 500_000
_ENDPOINT_COLUMNS = ("source", "target")


class Graph:
    """Directed edges (`source`, `target` and any attributes), prepared once for repeated traversal."""

    def __init__(self, edges: DataFrame):
        edge_lookup = Lookup(edges)
        self.edges = edge_lookup.table
        self.edge_count = edge_lookup.row_count
        self._is_small = edge_lookup.is_small and self.edge_count <= MAX_BROADCAST_EDGES
        self.shards = (
            lit(1) if self._is_small else SkewProfile(self.edges, ["source"]).shards()
        )
        self._dealt = add_salt(self.edges, self.shards)

    @contextmanager
    def in_place(self) -> Iterator[None]:
        """Keep a large graph's edges partitioned and cached within a `with` block, so that only nodes are shuffled."""
        if self._is_small:
            yield
            return
        uncached_edges = self._dealt
        parallelism = self.edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(math.ceil(self.edge_count / EDGES_PER_TASK), parallelism)
        # Materialize first so that a salt that is always 0 isn't constant-folded and joins recognise the partitioning.
        self._dealt = (
            materialize(uncached_edges)
            .repartition(num_partitions, "source", "_salt")
            .persist()
        )
        try:
            self._dealt.count()
            yield
        finally:
            self._dealt.unpersist()
            self._dealt = uncached_edges

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each `node` and its other columns to its outgoing edges. A hub's edges are split across tasks."""
        sources = nodes.withColumnRenamed("node", "source")
        if self._is_small:
            return sources.join(broadcast(self.edges), "source")
        # Without the hint, the planner would collect and broadcast all nodes at every iteration.
        replicated_sources = replicate_for_salts(sources, self.shards).hint(
            "shuffle_hash"
        )
        return replicated_sources.join(self._dealt, ["source", "_salt"]).drop("_salt")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct(*_ENDPOINT_COLUMNS), reversed_edge)),
        *edges.drop(*_ENDPOINT_COLUMNS).columns,
    )


def coarsen(edges: DataFrame, groups: Lookup) -> DataFrame:
    """Replace both endpoints of each edge using the `node` to `group` mapping in `groups`."""
    for endpoint in _ENDPOINT_COLUMNS:
        edges = (
            groups.join(edges, [endpoint], rename={"node": endpoint})
            .withColumn(endpoint, col("group"))
            .drop("group")
        )
    return edges


def propagate_values(graph: Graph, values: DataFrame, plus: float = 0.0) -> DataFrame:
    """Compute each `node`'s new `value`: the sum of `weight` * `value` over its incoming edges, offset by `plus`."""
    weighted_sum = F.sum(col("weight") * col("value"))
    return (
        graph.follow(values)
        .groupBy(col("target").alias("node"))
        .agg((weighted_sum + plus).alias("value"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, within a relative error of `tolerance`.

    With probability `damping` the random walk follows an edge chosen by `weight`, which must sum to 1 per source.
    Otherwise, and at dangling nodes, it teleports to a random node.
    """
    # Iterate on numeric ids instead of names. Zero-weight self-loops retain nodes with no incoming edges at every step.
    node_ids = Lookup(nodes.withColumn("group", monotonically_increasing_id()))
    if not node_ids.row_count:
        return nodes.withColumn("score", lit(0.0))
    self_loops = node_ids.table.select("group", "group", lit(0.0)).toDF(
        *_ENDPOINT_COLUMNS, "weight"
    )
    graph = Graph(
        coarsen(edges, node_ids)
        .withColumn("weight", damping * col("weight"))
        .unionByName(self_loops)
    )
    scores = prev_scores = node_ids.table.select("group", lit(1.0)).toDF(
        "node", "value"
    )
    for batch_no in count(1):
        scores, mass, teleport, error = _run_page_rank_step(graph, scores, damping)
        if error <= tolerance:
            named_scores = node_ids.table.join(scores.toDF("group", "value"), "group")
            return named_scores.select("node", (col("value") / mass).alias("score"))
        if batch_no % 3 == 0:
            # Power extrapolation: the slowest-converging error, from closed cycles of pages, decays at a known rate
            # and can be subtracted directly (Haveliwala, Kamvar, Klein, Manning and Golub, 2003).
            decay = damping**STEPS_PER_PLAN
            extrapolated = greatest(
                (col("value") - decay * col("earlier")) / (1 - decay), lit(teleport)
            )
            scores = scores.join(prev_scores.toDF("node", "earlier"), "node").select(
                "node", extrapolated.alias("value")
            )
        prev_scores = scores
        for _ in range(STEPS_PER_PLAN - 1):
            scores = propagate_values(graph, scores, plus=teleport)


def breadth_first_search(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `roots` with its `depth` and `parent`, its smallest predecessor one level up."""
    visited = Lookup(
        roots.withColumns(
            {"depth": lit(0), "parent": lit(None).cast(roots.schema["node"].dataType)}
        )
    )
    batches = [visited.table]
    for start_depth in count(0, STEPS_PER_PLAN):
        frontier = visited.table.filter(col("depth") == start_depth)
        if frontier.isEmpty():
            return union_all(batches)
        # Edges into visited nodes are no longer needed, so the graph shrinks as the search proceeds.
        graph = Graph(
            visited.join(edges, ["target"], "left_anti", rename={"node": "target"})
        )
        levels = []
        for step in range(1, STEPS_PER_PLAN + 1):
            edges_by_target = graph.follow(frontier.select("node")).groupBy(
                col("target").alias("node")
            )
            frontier = edges_by_target.agg(F.min("source").alias("parent"))
            levels.append(frontier.withColumn("depth", lit(start_depth + step)))
        shortest_paths = (
            union_all(levels)
            .groupBy("node")
            .agg(F.min(struct("depth", "parent")).alias("nearest"))
        )
        visited = Lookup(shortest_paths.select("node", "nearest.*"))
        edges = graph.edges
        batches.append(visited.table)


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with a `component`, identified by a member node.

    Each node is merged into the node with the smallest hash within a few hops, and the contracted graph is solved
    recursively. It shrinks by a constant factor each time, so even a path graph needs only O(log n) passes.
    """
    graph = Graph(
        symmetrize_edges(edges.filter(col("source") != col("target"))).distinct()
    )
    if not graph.edge_count:
        return graph.edges.toDF("node", "component")

    endpoint_labels = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in _ENDPOINT_COLUMNS
    )
    labels = graph.edges.groupBy(col("target").alias("node")).agg(
        F.min(least(*endpoint_labels)).alias("leader")
    )
    for _ in range(STEPS_PER_PLAN - 1):
        labels = (
            graph.follow(labels)
            .groupBy(col("target").alias("node"))
            .agg(F.min("leader").alias("leader"))
        )
    groups = Lookup(labels.select("node", col("leader.node").alias("group")))
    coarse_components = Lookup(
        connected_components(coarsen(graph.edges, groups), seed + 1)
    )
    return coarse_components.join(
        groups.table, ["group"], "left", rename={"node": "group"}
    ).select("node", coalesce("component", "group").alias("component"))


def _run_page_rank_step(
    graph: Graph, scores: DataFrame, damping: float
) -> tuple[DataFrame, float, float, float]:
    """Materialize one iteration and return the new scores, their sum, the teleport mass per node and an error bound.

    If no node changes by more than a * teleport + b * value, then every node is within a relative error of
    a + b * walk_length of its converged value. Normalizing the scores to sum to 1 can at most double that.
    """
    value, inflow = col("value"), col("inflow")
    current_value = F.max(when(col("source") == col("target"), value))
    edges_by_target = graph.follow(scores).groupBy(col("target").alias("node"))
    state, metrics = materialize_and_measure(
        edges_by_target.agg(
            current_value.alias("value"), F.sum(col("weight") * value).alias("inflow")
        ),
        nodes=F.count("*"),
        mass=F.sum(value),
        followed=F.sum(inflow),
    )
    teleport = (metrics["mass"] - metrics["followed"]) / metrics["nodes"]
    walk_length = (math.log(metrics["mass"] / teleport) + 1) / (1 - damping)
    max_change = state.agg(
        F.max(F.abs(inflow + teleport - value) / (teleport + value / walk_length))
    ).first()[0]
    return (
        state.select("node", (inflow + teleport).alias("value")),
        metrics["mass"],
        teleport,
        4 * max_change,
    )
