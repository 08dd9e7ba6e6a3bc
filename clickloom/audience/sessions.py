"""Inactivity-based sessionization, for when the session cookie is missing, stale or shared."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, exists, lit

from clickloom.days import collect_distinct_days
from clickloom.functions.calendar import DAY_MS, time_bucket, utc_date
from clickloom.functions.events import event_order_key, is_page_view
from clickloom.functions.numbers import floor_div
from clickloom.operators.rollup import (
    audience_members,
    audience_tasks,
    aggregate_audience_members,
)
from clickloom.operators.sessions import (
    SESSION_TIMEOUT_MS,
    merge_spans,
    assign_session_numbers,
)
from clickloom.reports.sessions import BY_PLATFORM
from clickloom.runtime import materialize
from clickloom.schema import EVENT_KEY
from clickloom.storage.table import Table

_PROCESSED_EVENTS_SCHEMA = (
    "access_time bigint, uid string, event_name string, event_date date, load_no int"
)
_SESSION_SCHEMA = """
    uid string, session_start bigint, session_end bigint, event_count bigint,
    first_load int, last_load int, end_date date"""


class SessionTable:
    """A table of inactivity-based sessions under `root`, updated incrementally without reprocessing the history.

    `first_load` and `last_load` are the earliest and latest load numbers that contributed an event to a session.
    """

    def __init__(
        self, spark: SparkSession, root: str, timeout_ms: int = SESSION_TIMEOUT_MS
    ):
        self._timeout_ms = timeout_ms
        self.counted = Table(
            spark,
            f"{root}/counted_events",
            _PROCESSED_EVENTS_SCHEMA,
            partition_by="event_date",
        )
        self.sessions = Table(
            spark, f"{root}/sessions", _SESSION_SCHEMA, partition_by="end_date"
        )

    def load(self, events: DataFrame) -> int:
        """Load events and return the load number. Late events extend or merge sessions; duplicates are ignored."""
        load_no = self.counted.version + 1
        self.counted.append(self._unseen(events).withColumn("load_no", lit(load_no)))
        self._catch_up()
        return load_no

    def read(self) -> DataFrame:
        """Return the current sessions."""
        return self.sessions.read().drop("end_date")

    def _unseen(self, events: DataFrame) -> DataFrame:
        keys = events.select(*EVENT_KEY, "event_date").distinct()
        if not self.counted.partitions:
            return keys
        keys = materialize(keys)
        return keys.join(
            self.counted.read(collect_distinct_days(keys)), list(EVENT_KEY), "left_anti"
        )

    def _catch_up(self) -> None:
        """Merge all pending loads into the session table, including any that were interrupted."""
        last_merged_load = self.sessions.notes.get("load_no", 0)
        events = self.counted.read_added(last_merged_load).filter(
            col("load_no") > last_merged_load
        )
        spans = events.select(
            "uid",
            col("access_time").alias("session_start"),
            col("access_time").alias("session_end"),
            lit(1).alias("event_count"),
            col("load_no").alias("first_load"),
            col("load_no").alias("last_load"),
        )
        affected_days = self._end_dates_within_reach(events)
        existing_sessions = self.sessions.read(affected_days).drop("end_date")
        aggregations = {"event_count": F.sum, "first_load": F.min, "last_load": F.max}
        merged = merge_spans(
            existing_sessions.unionByName(spans), aggregations, self._timeout_ms
        )
        self.sessions.replace(
            merged.withColumn("end_date", utc_date(col("session_end"))),
            affected_days,
            load_no=self.counted.version,
        )

    def _end_dates_within_reach(self, events: DataFrame) -> list[date]:
        """Return the `end_date` partitions containing a session within the timeout of a day with new events."""
        partition_days = [date.fromisoformat(day) for day in self.sessions.partitions]
        days = collect_distinct_days(events) if partition_days else []
        if not days:
            return []
        earliest_end = days[0] - timedelta(days=self._timeout_ms // DAY_MS + 1)
        bounds = utc_date(col("session_start") - self._timeout_ms), utc_date(
            col("session_end") + self._timeout_ms
        )
        candidates = self.sessions.read(
            day for day in partition_days if day >= earliest_end
        )
        return collect_distinct_days(
            candidates.filter(exists(lit(days), lambda day: day.between(*bounds))),
            "end_date",
        )


def repaired_user_stats(
    events: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS
) -> DataFrame:
    """Compute the daily user report from inactivity-based sessions and first events, not cookies and launch events."""
    spans = events.groupBy("uid", time_bucket(width=timeout_ms), *BY_PLATFORM.keys).agg(
        F.min("access_time").alias("session_start"),
        F.max("access_time").alias("session_end"),
        F.min(event_order_key()).alias("first_event"),
        count_if(is_page_view()).alias("page_views"),
    )
    has_first_event = col("first_event") == F.min("first_event").over(
        Window.partitionBy("uid")
    )
    sessionized = assign_session_numbers(spans, timeout_ms).withColumns(
        {"sid": concat_ws("@", "uid", "session_no"), "is_first": has_first_event}
    )
    num_tasks = audience_tasks(events, len(BY_PLATFORM.levels))
    members = audience_members(
        sessionized,
        BY_PLATFORM.keys,
        tasks=num_tasks,
        launches=count_if("is_first"),
        page_views=F.sum("page_views"),
    )
    return aggregate_audience_members(members, BY_PLATFORM).select(
        *BY_PLATFORM.keys,
        col("visitors").alias("active_users"),
        col("launches").alias("new_users"),
        col("sessions").alias("session_count"),
        floor_div(col("page_views"), col("sessions")).alias("session_length"),
    )
