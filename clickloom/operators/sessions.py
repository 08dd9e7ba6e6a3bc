"""Gap-based sessionization: a session ends when a visitor is inactive for longer than the timeout.

Time is divided into buckets as wide as the timeout. A visitor's spans that start in the same bucket belong to the same
session, so they are pre-aggregated to one span per bucket. Only these spans need sorting: at most 720 per visitor per
day with the default timeout, regardless of how many devices share the visitor id.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from clickloom.functions.calendar import MINUTE_MS, time_bucket
from clickloom.operators.lookup import Lookup
from clickloom.operators.skew import SkewProfile

SESSION_TIMEOUT_MS = 2 * MINUTE_MS


def assign_session_numbers(
    spans: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS
) -> DataFrame:
    """Add a 1-based `session_no` per visitor to possibly overlapping spans (`uid`, `session_start`, `session_end`)."""
    visitor_window = Window.partitionBy("uid").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("session_start") - previous_max_end > timeout_ms, lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("_opens").over(visitor_window))
        .drop("_opens")
    )


def merge_spans(
    spans: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    timeout_ms: int = SESSION_TIMEOUT_MS,
) -> DataFrame:
    """Merge spans (`uid`, `session_start`, `session_end`) into sessions, aggregating each column in `measures`.

    A span is a single event or an existing session, so this can create, extend or merge sessions.
    """
    agg_funcs = {"session_start": F.min, "session_end": F.max, **measures}
    aggs = [agg_func(column).alias(column) for column, agg_func in agg_funcs.items()]
    bucket_spans = spans.groupBy("uid", time_bucket("session_start", timeout_ms)).agg(
        *aggs
    )
    return (
        assign_session_numbers(bucket_spans, timeout_ms)
        .groupBy("uid", "session_no")
        .agg(*aggs)
        .drop("session_no")
    )


def sessionize(events: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS) -> DataFrame:
    """Add `session_start`, `session_no` and a deterministic session id `new_sid` to every event."""

    def assign_sessions(spans: DataFrame) -> DataFrame:
        start = F.min("session_start").over(Window.partitionBy("uid", "session_no"))
        return (
            assign_session_numbers(spans, timeout_ms)
            .withColumn("session_start", start)
            .drop("session_end")
        )

    def sessionize_by_event(df: DataFrame) -> DataFrame:
        return assign_sessions(
            df.withColumns(
                dict.fromkeys(("session_start", "session_end"), col("access_time"))
            )
        )

    def sessionize_by_time_bucket(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("_slice", time_bucket(width=timeout_ms))
        bounds = F.min("access_time").alias("session_start"), F.max(
            "access_time"
        ).alias("session_end")
        sessions = assign_sessions(bucketed.groupBy("uid", "_slice").agg(*bounds))
        return Lookup(sessions).join(bucketed, ["uid", "_slice"]).drop("_slice")

    sessionized = SkewProfile(events, ["uid"]).split(
        events, sessionize_by_event, sessionize_by_time_bucket
    )
    return sessionized.withColumn("new_sid", concat_ws("@", "uid", "session_start"))
