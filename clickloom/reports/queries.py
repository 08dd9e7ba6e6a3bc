"""Report queries over the events in a data directory. See `clickloom.plans.queries` for warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.console import print_rows
from clickloom.ingest.merge import merge_duplicates
from clickloom.ingest.parse import parse_events
from clickloom.reports import products, sessions, traffic
from clickloom.runtime import materialize
from clickloom.sources.tables import read_events, read_lines, read_table


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed products per day and province, with the cities they were viewed from."""
    return products.area_top_products(read_events(spark, data_dir))


def regional_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views of each product per city and per province."""
    return products.regional_product_views(read_events(spark, data_dir))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and page view count of each session."""
    return sessions.session_metrics(read_events(spark, data_dir))


def session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in each duration and depth bucket, per day and platform."""
    return sessions.compute_session_histograms(read_events(spark, data_dir))


def location_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily launches, visitors, page views, sessions and bounces per city, province and country."""
    return traffic.location_flow(read_events(spark, data_dir))


def hourly_location_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic metrics per city, province and country."""
    return traffic.compute_hourly_location_flow(read_events(spark, data_dir))


def period_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user statistics per week, month, quarter and year."""
    return traffic.period_user_stats(read_events(spark, data_dir))


def browser_os_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users, sessions and page views by browser and operating system."""
    return traffic.browser_os_stats(read_events(spark, data_dir))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return event counts per day, platform and event name."""
    report = materialize(traffic.event_counts(read_events(spark, data_dir)))
    print_rows(report.orderBy(report.columns))
    return report
