"""User, session, bounce and event counts by platform, location, browser and OS. All distinct counts are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, trunc

from clickloom.functions.calendar import utc_hour, week_start
from clickloom.functions.numbers import floor_div
from clickloom.operators.rollup import (
    RollupSpec,
    compute_audience_metrics,
    audience_members,
    audience_tasks,
    aggregate_audience_members,
)
from clickloom.reports.sessions import BY_PLATFORM

BY_LOCATION = RollupSpec(["event_date", "country"], ["province", "city"])

# Maps traffic metrics to their warehouse column names.
FLOW_MEASURES = {
    "launches": "nu",
    "visitors": "uv",
    "page_views": "pv",
    "sessions": "sn",
    "bounces": "on_count",
}


def user_stats(events: DataFrame, event_count: int | None = None) -> DataFrame:
    """Compute user and session statistics per day and platform.

    `new_install_users` counts launch events, and `session_length` is page views per session, rounded down.
    Parallelism is based on the number of events. Pass `event_count` to avoid an extra count.
    """
    return _build_user_report(
        compute_audience_metrics(events, BY_PLATFORM, event_count), BY_PLATFORM
    )


def period_user_stats(events: DataFrame) -> DataFrame:
    """Compute `user_stats` per week (starting on Sunday), month, season (quarter) and year."""
    event_date = col("event_date")
    period_starts = {
        "week": week_start(event_date),
        "month": trunc(event_date, "month"),
        "season": trunc(event_date, "quarter"),
        "year": trunc(event_date, "year"),
    }
    periods = [
        struct(lit(period).alias("period_type"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    rollup = RollupSpec(["period_type", "period_start"], ["platform"])
    num_tasks = audience_tasks(events, len(periods) * len(rollup.levels))
    members = audience_members(events, BY_PLATFORM.keys, tasks=num_tasks).select(
        "*", inline(array(*periods))
    )
    return _build_user_report(aggregate_audience_members(members, rollup), rollup)


def device_location_stats(
    events: DataFrame, event_count: int | None = None
) -> DataFrame:
    """Count daily users, sessions and bounces (single-event sessions) per platform, by city, province and country."""
    return compute_audience_metrics(
        events,
        RollupSpec(["event_date", "country"], ["platform"], ["province", "city"]),
        event_count,
    ).select(
        "event_date",
        "platform",
        "country",
        "province",
        "city",
        col("visitors").alias("active_users"),
        col("sessions").alias("session_count"),
        col("bounces").alias("bounce_sessions"),
    )


def location_flow(events: DataFrame) -> DataFrame:
    """Compute the streaming job's daily traffic metrics from stored events, per city, province and country."""
    return _build_flow_report(events, BY_LOCATION)


def compute_hourly_location_flow(events: DataFrame) -> DataFrame:
    """Compute `location_flow` per UTC hour. A visitor or session is counted in every hour in which it has an event."""
    rollup = RollupSpec(["event_date", "hour_no", "country"], ["province", "city"])
    return _build_flow_report(
        events.withColumn("hour_no", utc_hour(col("access_time"))), rollup
    )


def browser_os_stats(events: DataFrame) -> DataFrame:
    """Count daily users, sessions and page views by browser and operating system, with subtotals for each."""
    rollup = RollupSpec(["event_date"], ["browser_name"], ["os_name"])
    return compute_audience_metrics(events, rollup).select(
        *rollup.keys,
        col("visitors").alias("active_users"),
        col("sessions").alias("session_count"),
        "page_views",
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Count events per day, platform and event name, with subtotals across platforms and across event names."""
    rollup = RollupSpec(["event_date"], ["platform"], ["event_name"])
    return rollup.aggregate(
        events.groupBy(*rollup.keys).count(), F.sum("count").alias("event_count")
    )


def _build_flow_report(events: DataFrame, rollup: RollupSpec) -> DataFrame:
    return (
        compute_audience_metrics(events, rollup)
        .select(*rollup.keys, *FLOW_MEASURES)
        .withColumnsRenamed(FLOW_MEASURES)
    )


def _build_user_report(totals: DataFrame, rollup: RollupSpec) -> DataFrame:
    return totals.select(
        *rollup.keys,
        col("visitors").alias("active_users"),
        col("launches").alias("new_install_users"),
        col("sessions").alias("session_count"),
        floor_div(col("page_views"), col("sessions")).alias("session_length"),
    )
