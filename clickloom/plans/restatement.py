"""Restate previously reported days to account for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.days import collect_distinct_days, filter_by_days, parse_day
from clickloom.ingest.merge import merge_duplicates
from clickloom.operators.upsert import upsert
from clickloom.reports.sessions import BY_PLATFORM
from clickloom.reports.traffic import user_stats
from clickloom.runtime import materialize
from clickloom.schema import EVENT_KEY
from clickloom.storage.table import Table

_REPORT_SCHEMA = """
    event_date date, platform string,
    active_users bigint, new_install_users bigint, session_count bigint, session_length bigint"""


def open_user_report_table(spark: SparkSession, path: str) -> Table:
    """Open the daily user report table, partitioned by `event_date`."""
    return Table(spark, path, _REPORT_SCHEMA, partition_by="event_date")


def restate_user_report(
    report: Table, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Recompute and overwrite only the existing `report` partitions affected by `incoming` events.

    Returns the restated rows alongside their previous values. A resent event is counted once, with its updated session
    and platform.
    """
    columns = [*EVENT_KEY, "event_date", "sid", "platform"]
    late_df = materialize(
        merge_duplicates(
            filter_by_days(incoming, map(parse_day, report.partitions))
        ).select(columns)
    )
    days = collect_distinct_days(late_df)
    previous_report = report.read(days).select(
        *BY_PLATFORM.keys,
        *(
            col(measure).alias(f"old_{measure}")
            for measure in ("active_users", "session_count")
        ),
    )
    report.replace(
        user_stats(
            upsert(filter_by_days(stored, days).select(columns), late_df, EVENT_KEY)
        )
    )
    return report.read(days).join(previous_report, BY_PLATFORM.keys, "full")
