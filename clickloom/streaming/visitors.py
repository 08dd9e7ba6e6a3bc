"""Streaming jobs for sessionization, online visitor counts and new visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    session_window,
    size,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.calendar import utc_date
from clickloom.functions.events import is_page_view, coalesce_unknown
from clickloom.ingest.parse import parse_events
from clickloom.operators.sessions import SESSION_TIMEOUT_MS
from clickloom.storage.files import Folder
from clickloom.streaming.intake import behind_horizon
from clickloom.streaming.job import (
    StreamJob,
    BoundedLatenessTopicJob,
    file_sink,
    for_each_update,
    merge_by_day,
)
from clickloom.streaming.novelty import is_new, with_batch_stamp

_SESSION_SCHEMA = "uid string, session_start bigint, session_end bigint, event_count bigint, page_views bigint"


class LiveSessions(BoundedLatenessTopicJob):
    """Sessionizes out-of-order events by inactivity gap. A session is written once no event can extend it."""

    columns = ("uid", "access_time", "event_name", "event_time")

    def process(self, events: DataFrame) -> DataStreamWriter:
        """Aggregate session windows. The gap is the timeout plus 0.5 ms, so a pause equal to it won't split one."""
        gap = f"{1000 * SESSION_TIMEOUT_MS + 500} microseconds"
        sessions = (
            behind_horizon(events)
            .groupBy("uid", session_window("event_time", gap))
            .agg(
                F.min("access_time").alias("session_start"),
                F.max("access_time").alias("session_end"),
                count("*").alias("event_count"),
                F.sum(is_page_view().cast("int")).alias("page_views"),
            )
            .drop("session_window")
        )
        return file_sink(
            sessions.withColumn("end_date", utc_date(col("session_end"))),
            f"{self.root}/sessions",
            "end_date",
        )

    def finished(self) -> DataFrame:
        """Return the closed sessions written so far."""
        return (
            self.spark.read.schema(_SESSION_SCHEMA)
            .parquet(f"{self.root}/sessions")
            .drop("end_date")
        )

    def still_open(self) -> DataFrame:
        """Read the open sessions, which later events may still extend, from the state store."""
        if not Folder(self.spark, self.checkpoint("events")).list("commits"):
            return self.finished().limit(0)
        state = self.spark.read.format("statestore").load(self.checkpoint("events"))
        uid_column, *measures = self.finished().columns
        # The last fields of a state row are the aggregation buffers, in the same order as the aggregates.
        agg_buffers = (
            col("value")[name]
            for name in state.schema["value"].dataType.names[-len(measures) :]
        )
        return state.select(col("key")[uid_column], *agg_buffers).toDF(
            uid_column, *measures
        )

    def result(self) -> DataFrame:
        """Return closed and open sessions. Call this while the job is stopped to get a consistent snapshot."""
        return self.finished().unionByName(self.still_open())


class OnlineVisitors(BoundedLatenessTopicJob):
    """Maintains exact visitor and page view counts per platform in sliding windows, updated every micro-batch."""

    columns = ("uid", "platform", "event_name", "event_time")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        duration: str = "5 minutes",
        slide: str = "1 minute",
    ):
        super().__init__(spark, root)
        self._window = duration, slide
        schema = "window_start bigint, platform string, visitors bigint, page_views bigint, event_date date"
        self.windows = self.table("windows", schema)

    def process(self, events: DataFrame) -> DataStreamWriter:
        """Aggregate by window and platform, and by visitor within each group. State expires with the window."""
        windowed = with_batch_stamp(behind_horizon(events)).withColumns(
            {
                "window": window("event_time", *self._window),
                "platform": coalesce_unknown("platform"),
            }
        )
        group_keys = ["window", "platform"]
        updates = windowed.groupingSets(
            [group_keys, [*group_keys, "uid"]], *group_keys, "uid"
        ).agg(count_if(is_page_view()).alias("page_views"), is_new().alias("is_new"))
        return for_each_update(updates, self.write_batch)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Add newly seen visitors to each window's count and replace its page view total."""

        def aggregate_by_window(df: DataFrame) -> DataFrame:
            aggregates = F.sum("visitors").alias("visitors"), F.max("page_views").alias(
                "page_views"
            )
            return df.groupBy("event_date", "window_start", "platform").agg(*aggregates)

        start_ms = unix_millis("window.start")
        visitor_delta = (col("uid").isNotNull() & col("is_new")).cast("int")
        changes = aggregate_by_window(
            updates.withColumns(
                {
                    "event_date": utc_date(start_ms),
                    "window_start": start_ms,
                    "visitors": visitor_delta,
                }
            )
        )
        merge_by_day(self.windows, changes, batch_id, aggregate_by_window)

    def result(self) -> DataFrame:
        """Return all windows so far, including those still open."""
        return self.windows.read().drop("event_date")


class NewVisitorsJob(StreamJob):
    """Counts new and returning visitors per day. A new visitor has no earlier events in the stream or in `history`.

    Historical visitor IDs are loaded into the query state once, as a separate stream, so micro-batches don't have to
    rescan them.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        super().__init__(spark, root)
        self._history = history
        self.counts = self.table(
            "counts", "event_date date, visitors bigint, new_visitors bigint"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build one query with a state row per visitor, holding their active days, and one per visitor and day."""
        live_visits = parse_events(stream).select("uid", "event_date")
        all_visits = live_visits.unionByName(self._known(), allowMissingColumns=True)
        updates = (
            with_batch_stamp(all_visits)
            .withColumn("day", col("event_date"))
            .groupingSets([["uid"], ["uid", "event_date"]], "uid", "event_date")
            .agg(
                collect_set("day").alias("days"),
                bool_or(col("day").isNull()).alias("is_known"),
                is_new().alias("is_new"),
            )
        )
        return {
            "events": for_each_update(
                updates.filter(size("days") > 0), self.write_batch
            )
        }

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Count each visitor on their newly active days. A late event can move their first-seen date earlier."""
        day = col("event_date")
        visitors = updates.groupBy("uid").agg(
            F.max(when(day.isNull(), col("days"))).alias("days"),
            collect_list(when(col("is_new"), day)).alias("gained"),
            bool_or("is_known").alias("is_known"),
        )
        first_seen = when(~col("is_known"), array_min("days"))
        prev_first_seen = when(
            ~col("is_known"), array_min(array_except("days", "gained"))
        )
        changes = visitors.withColumn(
            "event_date",
            explode(array_compact(array_append("gained", prev_first_seen))),
        )
        changes = changes.withColumns(
            {
                "visitors": array_contains("gained", day).cast("int"),
                "new_visitors": day.eqNullSafe(first_seen).cast("int")
                - day.eqNullSafe(prev_first_seen).cast("int"),
            }
        )

        def aggregate_by_day(df: DataFrame) -> DataFrame:
            return df.groupBy(day).agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("visitors", "new_visitors")
                )
            )

        merge_by_day(self.counts, aggregate_by_day(changes), batch_id, aggregate_by_day)

    def result(self) -> DataFrame:
        """Return daily visitor counts, split into new and returning."""
        return self.counts.read().withColumn(
            "returning_visitors", col("visitors") - col("new_visitors")
        )

    def _known(self) -> DataFrame:
        folder = Folder(self.spark, f"{self.root}/known_visitors")
        if not folder.exists("_SUCCESS"):
            self._history.select("uid").distinct().write.mode("append").parquet(
                folder.path
            )
        return self.spark.readStream.schema("uid string").parquet(folder.path)
