"""Tests for broadcasts and shuffles in graph algorithm iterations."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.operators import communities
from clickloom.operators.graph import Graph, symmetrize_edges, propagate_values
from clickloom.runtime import materialize
from tests.support import make_df, collect_sorted_rows


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_propagation_on_large_graph_does_not_broadcast_edges_or_nodes(spark):
    graph = Graph(
        spark.range(250_000).selectExpr(
            "id % 500 AS source", "id DIV 500 AS target", "1.0D AS weight"
        )
    )
    values = propagate_values(
        graph, spark.range(500).selectExpr("id AS node", "1.0D AS value")
    )
    assert "Broadcast" not in get_executed_plan(values)
    assert collect_sorted_rows(values) == [(node, 500.0) for node in range(500)]


def make_wheel_graph(spark, spokes):
    edges = [(node, (node + 1) % 500, node % 3 + 1) for node in range(500)] + [
        (-1, node, 1) for node in range(spokes)
    ]
    return symmetrize_edges(
        make_df(spark, edges, "source bigint, target bigint, weight bigint")
    )


def assign_test_communities(graph):
    degrees = graph.edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return materialize(degrees.withColumn("community", col("node") % 20))


@pytest.mark.parametrize("spokes", [0, 300])
def test_local_moving_pass_avoids_edge_shuffle_shuffles_candidates_once_and_matches_broadcast_result(
    spark, spark_without_broadcast, monkeypatch, spokes
):
    broadcast_graph, partitioned_graph = (
        Graph(make_wheel_graph(session, spokes))
        for session in (spark, spark_without_broadcast)
    )
    (total_weight,) = broadcast_graph.edges.agg(F.sum("weight")).first()
    expected, expected_modularity = communities._run_local_moving_pass(
        broadcast_graph, assign_test_communities(broadcast_graph), total_weight, 0
    )
    plans = []
    original_materialize = communities.materialize_and_measure

    def materialize_spy(df, **measures):
        plans.append(get_executed_plan(df))
        return original_materialize(df, **measures)

    monkeypatch.setattr(communities, "materialize_and_measure", materialize_spy)
    with partitioned_graph.in_place():
        actual, modularity = communities._run_local_moving_pass(
            partitioned_graph,
            assign_test_communities(partitioned_graph),
            total_weight,
            0,
        )
        cached_edges = partitioned_graph._dealt
    assert (collect_sorted_rows(actual), modularity) == (
        collect_sorted_rows(expected),
        expected_modularity,
    )
    assert not cached_edges.storageLevel.useMemory
    shuffle_inputs = re.findall(
        r"- Exchange .*\n(?:\W*(?:\d+\) )?(?:Project|Filter) .*\n)*(.*)", plans[0]
    )
    assert "InMemoryTableScan" in plans[0]
    assert not [
        line
        for line in shuffle_inputs
        if re.search(r"TableCache|InMemoryTableScan|sum\(weight", line)
    ]
