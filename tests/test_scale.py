"""Tests for physical plan properties that let jobs scale to large and skewed input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickloom.catalog import named_queries
from clickloom.days import day_range, filter_by_days
from clickloom.operators.graph import Graph
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_neighbours, with_running_aggregate
from clickloom.sources.tables import read_events


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain_query(query):
        (
            named_queries()[query](spark, small_data)
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def static_plans(spark_without_broadcast):
    """Disable adaptive query execution, which would coalesce the partitions of these small datasets."""
    spark_without_broadcast.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark_without_broadcast
    spark_without_broadcast.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize(
    "query", ["cart_attribution", "page_stats", "approx_day_overlap"]
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, query):
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian",
        " ".join(extract_plan_operators(plan_of(query))),
    )


def test_scan_prunes_columns_and_pushes_down_date_filter(spark, small_data, plan_of):
    assert (
        "struct<access_time:bigint,sid:string,event_name:string,platform:string>"
        in plan_of("session_metrics")
    )
    assert "GreaterThanOrEqual(access_time" in plan_of(
        filter_by_days(read_events(spark, small_data), day_range("2025-01-01"))
    )


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert (
        extract_plan_operators(plan_of("area_top_products")).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "query", ["location_flow", "browser_os_stats", "period_user_stats"]
)
def test_rollup_levels_share_one_scan_and_three_shuffles(plan_of, query):
    operators = extract_plan_operators(plan_of(query))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 3)


def test_large_lookup_avoids_broadcast_and_hot_key_skew(static_plans, plan_of):
    skewed_df = static_plans.range(20_000).withColumn(
        "key", when(col("id") > 100, 0).otherwise(col("id"))
    )
    joined_df = Lookup(static_plans.range(101).toDF("key")).join(skewed_df, ["key"])
    assert "BroadcastExchange" not in extract_plan_operators(plan_of(joined_df))
    assert joined_df.count() == 20_000 and largest_partition_fraction(joined_df) < 0.4


def test_large_graph_distributes_hub_edges_across_partitions(static_plans):
    star_graph = Graph(
        static_plans.range(20_000).select(
            lit(0).alias("source"), col("id").alias("target")
        )
    )
    traversed_df = star_graph.follow(static_plans.range(1).toDF("node"))
    assert (
        traversed_df.count() == 20_000
        and largest_partition_fraction(traversed_df) < 0.4
    )


def test_windows_avoid_skew_for_hot_key_with_identical_timestamps(static_plans):
    skewed_df = (
        static_plans.range(20_000)
        .toDF("row_key")
        .withColumns({"uid": lit("hot"), "access_time": lit(1)})
    )
    running_df = with_running_aggregate(
        skewed_df, "events_so_far", F.sum, "access_time", keys=["uid"]
    )
    neighbours_df = with_neighbours(skewed_df, ["uid"], ["row_key"])
    checks = [
        (running_df, "events_so_far = row_key + 1"),
        (neighbours_df, "nvl(previous.row_key, -1) = row_key - 1"),
    ]
    for df, predicate in checks:
        valid_df = df.where(predicate)
        assert valid_df.count() == 20_000 and largest_partition_fraction(valid_df) < 0.3
