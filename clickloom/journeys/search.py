"""Site search analytics: top terms and follow-up actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from clickloom.functions.events import is_event
from clickloom.functions.text import normalize_search_term
from clickloom.journeys.visits import visit_events
from clickloom.operators.ordered import with_neighbours
from clickloom.operators.ranking import top_per_group
from clickloom.schema import PRODUCT_VIEW, SEARCH, VISIT_KEY


def top_search_keywords(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` search terms per day, with counts of searches and distinct searchers."""
    term_counts = (
        _search_events(events)
        .groupBy("event_date", "term")
        .agg(count("*").alias("searches"), count_distinct("uid").alias("searchers"))
    )
    top_terms = top_per_group(
        term_counts, ["event_date"], [desc("searches"), "term"], k
    )
    return top_terms.select("event_date", "term", "rank_no", "searches", "searchers")


def search_follow_up(events: DataFrame) -> DataFrame:
    """Count searches per term by the next action in the visit: product click, refinement, exit or other event."""
    next_event = col("next.event_name")
    return (
        _search_events(with_neighbours(visit_events(events), VISIT_KEY, ["event_name"]))
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_if(next_event == PRODUCT_VIEW).alias("product_clicks"),
            count_if(next_event == SEARCH).alias("refinements"),
            count_if(next_event.isNull()).alias("exits"),
            count_if(~next_event.isin(PRODUCT_VIEW, SEARCH)).alias("other_moves"),
        )
    )


def _search_events(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_event(SEARCH))
        .withColumn("term", normalize_search_term(col("keyword")))
        .filter(col("term") != "")
    )
