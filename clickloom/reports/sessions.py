"""Session duration and depth reports. A session is one `sid` within a day, per platform or across all platforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickloom.functions.calendar import SECOND_MS
from clickloom.functions.events import is_page_view, coalesce_unknown
from clickloom.functions.numbers import floor_div, rounded_ratio
from clickloom.operators.rollup import RollupSpec

BY_PLATFORM = RollupSpec(["event_date"], ["platform"])

# Inclusive bucket bounds, in seconds (duration) and page views (depth). Sessions without page views have no depth bucket.
DURATION_BUCKETS = {
    "time_1s_3s": (0, 3),
    "time_4s_6s": (4, 6),
    "time_7s_9s": (7, 9),
    "time_10s_30s": (10, 30),
    "time_30s_60s": (31, 60),
    "time_1m_3m": (61, 180),
    "time_3m_10m": (181, 600),
    "time_10m_30m": (601, 1800),
    "time_30m": (1801, None),
}
DEPTH_BUCKETS = {
    "step_1_3": (1, 3),
    "step_4_6": (4, 6),
    "step_7_9": (7, 9),
    "step_10_30": (10, 30),
    "step_30_60": (31, 60),
    "step_60": (61, None),
}
HISTOGRAM_BUCKETS = (*DURATION_BUCKETS, *DEPTH_BUCKETS)


def session_metrics(events: DataFrame) -> DataFrame:
    """Compute `visit_seconds` and `visit_steps` (page views) per session. Sessions are split at midnight."""
    return BY_PLATFORM.aggregate(
        events.withColumn("sid", coalesce_unknown("sid")),
        floor_div(F.max("access_time") - F.min("access_time"), SECOND_MS).alias(
            "visit_seconds"
        ),
        count_if(is_page_view()).alias("visit_steps"),
        by=["sid"],
    )


def count_sessions_by_bucket(sessions: DataFrame) -> DataFrame:
    """Count sessions per day and platform, with a total `session_count` and one count column per bucket."""
    return sessions.groupBy(*BY_PLATFORM.keys).agg(
        count("*").alias("session_count"),
        *(
            count_if(_in_range("visit_seconds", *bounds)).alias(bucket)
            for bucket, bounds in DURATION_BUCKETS.items()
        ),
        *(
            count_if(_in_range("visit_steps", *bounds)).alias(bucket)
            for bucket, bounds in DEPTH_BUCKETS.items()
        ),
    )


def compute_session_histograms(events: DataFrame) -> DataFrame:
    """Return session counts with one row per day, platform and bucket (`band`), including empty buckets."""
    return count_sessions_by_bucket(session_metrics(events)).unpivot(
        BY_PLATFORM.keys, list(HISTOGRAM_BUCKETS), "band", "session_count"
    )


def session_shares(events: DataFrame) -> DataFrame:
    """Compute `session_count` and each bucket's share of it, rounded to two decimals, per day and platform."""
    shares = {
        bucket: rounded_ratio(col(bucket), col("session_count"))
        for bucket in HISTOGRAM_BUCKETS
    }
    return count_sessions_by_bucket(session_metrics(events)).withColumns(shares)


def _in_range(col_name: str, low: int, high: int | None) -> Column:
    return col(col_name) >= low if high is None else col(col_name).between(low, high)
