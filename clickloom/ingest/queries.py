"""Queries over the raw log lines and IP geolocation rules in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from clickloom.functions.query_string import get_parameter_map
from clickloom.ingest import audit
from clickloom.ingest.parse import parse_events, parse_lines, rejected_lines
from clickloom.runtime import new_scratch_path
from clickloom.schema import PARAMETER_COLUMNS
from clickloom.sources.tables import read_events, read_lines, read_table
from clickloom.storage.table import Table


def parsed_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted log lines as typed events with standard parameters, before deduplication and geolocation."""
    events = parse_events(read_lines(spark, data_dir))
    return events.select(
        "line_id", "ip", "access_time", "event_date", *PARAMETER_COLUMNS.values()
    )


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected log lines to a quarantine table and return their IDs, log dates and reject reasons."""
    schema = "line_id bigint, log_date date, line string, reject_reason string"
    quarantine = Table(
        spark, new_scratch_path(spark, "quarantine"), schema, partition_by="log_date"
    )
    quarantine.replace(rejected_lines(parse_lines(read_lines(spark, data_dir))))
    return quarantine.read().drop("line")


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per log line and decoded request parameter, including non-standard parameters."""
    parsed = parse_lines(read_lines(spark, data_dir))
    return parsed.select(
        "line_id",
        explode(get_parameter_map(col("params"))).alias("param_name", "param_value"),
    )


def etl_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, filtered, invalid, accepted and late records, plus distinct events, per log date."""
    return audit.record_counts(parse_lines(read_lines(spark, data_dir)))


def parameter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which request parameters are added, retained or removed between consecutive log dates."""
    return audit.parameter_drift(parse_events(read_lines(spark, data_dir)))


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were sent more than once and must be deduplicated on load."""
    return audit.resent_events(parse_events(read_lines(spark, data_dir)))
