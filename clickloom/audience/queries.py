"""Named audience queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickloom.audience import launches, loyalty, places, profiles, sessions
from clickloom.ingest.merge import newest_wins
from clickloom.ingest.parse import parse_events
from clickloom.operators.sessions import sessionize
from clickloom.plans.etl import load_lines
from clickloom.plans.migration import create_event_store_copy
from clickloom.runtime import new_scratch_path
from clickloom.sources.tables import read_events, read_lines, read_table


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a session using only the tracker's two-minute inactivity timeout."""
    sessionized = sessionize(read_events(spark, data_dir))
    return sessionized.select(
        "row_key", "uid", "access_time", "session_start", "session_no", "new_sid"
    )


def incremental_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from historical events, merge in the new logs, and add each session's change status."""
    table = sessions.SessionTable(spark, new_scratch_path(spark, "sessions"))
    initial_load_no = table.load(read_events(spark, data_dir))
    table.load(parse_events(read_lines(spark, data_dir)))
    status = when(col("last_load") == initial_load_no, "kept").when(
        col("first_load") > initial_load_no, "new"
    )
    return (
        table.read()
        .withColumn("status", status.otherwise("changed"))
        .drop("first_load", "last_load")
    )


def repaired_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily user report, deriving sessions and new users from activity instead of cookies and launches."""
    return sessions.repaired_user_stats(read_events(spark, data_dir))


def derive_launch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive exactly one first-visit event per visitor."""
    return launches.derive_launch_events(read_events(spark, data_dir))


def new_visitor_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-visit events for visitors who appear in the new logs but not in the event history."""
    registry = launches.VisitorRegistry(
        spark, new_scratch_path(spark, "known-visitors")
    )
    registry.remember(read_events(spark, data_dir))
    return registry.welcome(parse_events(read_lines(spark, data_dir)))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per visitor from the full event history."""
    return profiles.visitor_profiles(read_events(spark, data_dir))


def visitor_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each visitor's location history from historical events, then update it with the new logs."""
    store = create_event_store_copy(spark, data_dir)
    history = places.LocationHistory(spark, new_scratch_path(spark, "places"))
    history.catch_up(store)
    load_lines(
        store,
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "ip_rules"),
        newest_wins,
    )
    history.catch_up(store)
    return history.read()


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visitor id to an identity, so that a lost cookie doesn't count as a new person."""
    return profiles.stitch_identities(read_events(spark, data_dir))


def visitor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event history of a deterministic 10% sample of visitors."""
    return profiles.sample_visitors(read_events(spark, data_dir)).select(
        "row_key", "uid", "access_time", "event_name"
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active users."""
    return loyalty.rolling_active_users(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of first-time visitors."""
    return loyalty.retention_cohorts(read_events(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and lapsed visitors per week."""
    return loyalty.weekly_growth_accounting(read_events(spark, data_dir))
