"""Page metrics and navigation graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from clickloom.functions.calendar import MINUTE_MS, SECOND_MS
from clickloom.functions.events import is_event
from clickloom.functions.text import extract_page
from clickloom.journeys.visits import HOME_PAGE, page_views, viewed_page, visit_events
from clickloom.operators import graph
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_neighbours
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD, VISIT_KEY

MAX_DWELL_MS = 30 * MINUTE_MS
# Sentinel node for the cart in the page graph. It cannot collide with a page because URL fragments are stripped.
_CART = "#cart"


def page_stats(events: DataFrame, max_dwell_ms: int = MAX_DWELL_MS) -> DataFrame:
    """Compute views, visitors, entries, exits and mean dwell time (until the visit's next page view) per page."""
    gap_ms = col("next.access_time") - col("access_time")
    dwell_ms = when(gap_ms <= max_dwell_ms, gap_ms)
    return (
        with_neighbours(page_views(visit_events(events)), VISIT_KEY, ["access_time"])
        .groupBy("page")
        .agg(
            count("*").alias("view_count"),
            count_distinct("uid").alias("visitors"),
            count_if(col("previous").isNull()).alias("entries"),
            count_if(col("next").isNull()).alias("exits"),
            count(dwell_ms).alias("timed_views"),
            (avg(dwell_ms) / SECOND_MS).alias("mean_dwell_seconds"),
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions between distinct pages, with each pair's share of the source's outgoing transitions."""
    return _transition_probabilities(_successor_counts(events))


def page_rank(events: DataFrame) -> DataFrame:
    """Compute the PageRank of each page, weighted by the observed transitions. Scores sum to 1."""
    successors = _successor_counts(events)
    pages = successors.select(col("from_page").alias("node")).distinct()
    edges = (
        _transition_probabilities(successors)
        .drop("moves")
        .toDF("source", "target", "weight")
    )
    return graph.page_rank(pages, edges).withColumnRenamed("node", "page")


def click_depth(events: DataFrame, home_page: str = HOME_PAGE) -> DataFrame:
    """Compute each page's shortest distance from the home page over observed links, or null if it is unreachable."""
    links = materialize(
        page_views(events)
        .select(
            extract_page(col("referrer")).alias("source"), col("page").alias("target")
        )
        .distinct()
    )
    pages = links.select(col("target").alias("node")).distinct()
    reachable_pages = graph.breadth_first_search(
        pages.filter(col("node") == home_page), links.dropna()
    )
    return pages.join(reachable_pages, "node", "left").toDF(
        "page", "depth", "parent_page"
    )


def cart_reach_probability(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Estimate each page's probability of leading to a cart add within `max_steps`, using observed transitions."""
    navigation_events = (
        visit_events(events)
        .withColumn("page", viewed_page())
        .filter(col("page").isNotNull() | is_event(CART_ADD))
    )
    successor = when(col("next").isNotNull(), coalesce("next.page", lit(_CART)))
    successors = materialize(
        with_neighbours(navigation_events, VISIT_KEY, ["page"])
        .filter(col("page").isNotNull())
        .groupBy("page", successor.alias("successor"))
        .count()
    )
    view_totals = Lookup(
        successors.groupBy("page").agg(F.sum("count").alias("view_count"))
    )
    # Propagate probabilities backwards, from each successor to its predecessor. The cart is an absorbing state,
    # so its probability stays at 1.
    reverse_edges = view_totals.join(successors.dropna(), ["page"]).select(
        "successor", "page", col("count") / col("view_count")
    )
    probabilities = events.sparkSession.range(1, numPartitions=1).select(
        lit(_CART).alias("node"), lit(1.0).alias("value")
    )
    reverse_graph = graph.Graph(
        reverse_edges.union(probabilities.select("node", "node", "value")).toDF(
            "source", "target", "weight"
        )
    )
    for step in range(1, max_steps + 1):
        probabilities = graph.propagate_values(
            reverse_graph,
            (
                probabilities
                if step % graph.STEPS_PER_PLAN
                else materialize(probabilities)
            ),
        )
    return view_totals.table.join(
        probabilities.toDF("page", "cart_probability"), "page", "left"
    ).fillna(0.0)


def _successor_counts(events: DataFrame) -> DataFrame:
    """Count page views by page and next page in the visit. `to_page` is null for a visit's last page view."""
    return materialize(
        with_neighbours(page_views(visit_events(events)), VISIT_KEY, ["page"])
        .groupBy(col("page").alias("from_page"), col("next.page").alias("to_page"))
        .agg(count("*").alias("moves"))
    )


def _transition_probabilities(successors: DataFrame) -> DataFrame:
    transitions = successors.filter(col("from_page") != col("to_page"))
    outgoing_totals = Lookup(
        transitions.groupBy("from_page").agg(F.sum("moves").alias("leaving"))
    )
    probability = col("moves") / col("leaving")
    return outgoing_totals.join(transitions, ["from_page"]).select(
        *transitions.columns, probability.alias("move_share")
    )
