"""Monitoring queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.ingest.parse import parse_events
from clickloom.monitoring import load, quality
from clickloom.plans.migration import read_star_tables
from clickloom.reports.traffic import location_flow
from clickloom.sources.tables import read_events, read_lines, read_table
from clickloom.storage.star import LOCATION_FLOW
from clickloom.storage.warehouse import resolve_dimension_ids


def tracker_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed and implausible event fields per day and tracker version."""
    return quality.tracker_data_quality(read_events(spark, data_dir))


def topic_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and out-of-order delivery of live events, for tuning the allowed lateness."""
    return quality.topic_arrival_lag(
        parse_events(read_lines(spark, data_dir, "log_topic"))
    )


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse's live traffic totals against the event store."""
    dimensions = read_star_tables(spark, data_dir, *LOCATION_FLOW.dimensions)
    stored = resolve_dimension_ids(
        read_table(spark, data_dir, "stored_location_flow"), dimensions
    )
    return quality.reconcile_flow(location_flow(read_events(spark, data_dir)), stored)


def crawler_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients whose event rate is too high for human traffic."""
    return load.crawler_bursts(read_events(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent visits for capacity planning."""
    return load.peak_concurrent_visits(read_events(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each province's hourly page views relative to the previous week."""
    return load.hourly_traffic_anomalies(read_events(spark, data_dir))
