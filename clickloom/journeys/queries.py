"""User journey queries over the visits in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.ingest.parse import parse_events
from clickloom.journeys import (
    experiments,
    funnel,
    pages,
    routes,
    search,
    sequences,
    sources,
)
from clickloom.sources.tables import read_events, read_lines


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from page view to product view to cart add, per platform."""
    return funnel.conversion_funnel(read_events(spark, data_dir))


def product_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's view-to-cart conversion rate within a visit."""
    return funnel.product_cart_conversion(read_events(spark, data_dir))


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 search terms per day."""
    return search.top_search_keywords(read_events(spark, data_dir))


def search_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions visitors take immediately after searching for each term."""
    return search.search_follow_up(read_events(spark, data_dir))


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits, bounces and cart visits by referring site."""
    return sources.traffic_sources(read_events(spark, data_dir))


def cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each cart add to the visitor's last external referrer within a seven-day lookback window."""
    return sources.cart_attribution(read_events(spark, data_dir)).drop("access_time")


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, visitors, entries, exits and dwell time per page."""
    return pages.page_stats(read_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the navigation graph as transition counts between distinct pages."""
    return pages.page_transitions(read_events(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the navigation graph."""
    return pages.page_rank(read_events(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum click depth from the home page over observed links, to identify deep and orphaned pages."""
    return pages.click_depth(read_events(spark, data_dir))


def cart_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching the cart from each page within 10 steps."""
    return pages.cart_reach_probability(read_events(spark, data_dir))


def top_visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common complete routes through the site."""
    return routes.top_visit_paths(read_events(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two or three pages that occur frequently across visits."""
    return sequences.frequent_page_sequences(read_events(spark, data_dir))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart conversion rate of each A/B test arm and its z-score against the control."""
    return experiments.experiment_readout(parse_events(read_lines(spark, data_dir)))
