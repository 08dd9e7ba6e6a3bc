"""Model queries over a data directory. Predictive models score the last seven days and train on earlier data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.models import (
    attribution,
    communities,
    forecast,
    outliers,
    propensity,
    recommendations,
    segments,
)
from clickloom.models.training import get_test_start_date
from clickloom.sources.tables import read_events


def cart_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cart add probability at the start of each visit in the test week."""
    events = read_events(spark, data_dir)
    return propensity.cart_propensity(events, get_test_start_date(events))


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously seen visitor returns during the test week."""
    events = read_events(spark, data_dir)
    return propensity.return_prediction(events, get_test_start_date(events))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per visitor, based on all views before the test week."""
    events = read_events(spark, data_dir)
    return recommendations.recommend_products(
        events.filter(col("event_date") < get_test_start_date(events))
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-ahead forecasts and actual hourly page views per province for the test week."""
    events = read_events(spark, data_dir)
    return forecast.traffic_forecast(events, get_test_start_date(events))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by active days, views, searches and cart adds."""
    return segments.segment_visitors(read_events(spark, data_dir))


def unusual_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score per visitor to surface disguised crawlers and shared ids."""
    return outliers.unusual_visitor_scores(read_events(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are often viewed together."""
    return communities.product_communities(read_events(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cart adds to external referrers by their modelled contribution to visitor journeys."""
    return attribution.multi_touch_attribution(read_events(spark, data_dir))
