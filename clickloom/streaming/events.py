"""Streaming jobs that geolocate, deduplicate and print events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from clickloom.console import console_writer
from clickloom.ingest.geo import Geolocator
from clickloom.ingest.parse import parse_events, parse_lines
from clickloom.schema import EVENT_KEY, EVENT_SCHEMA
from clickloom.sources.tables import SCHEMAS
from clickloom.streaming.job import (
    StreamJob,
    append_batch,
    cached,
    file_sink,
    for_each_update,
)
from clickloom.streaming.novelty import is_new, with_batch_stamp


class EventGeolocationJob(StreamJob):
    """Appends topic messages to one table: valid ones parsed, geolocated and partitioned by date, rejected ones raw.

    Both share a single sink, so each message is read and parsed once. The query is stateless and needs no shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, geolocator: Geolocator):
        super().__init__(spark, root)
        self._geolocator = geolocator

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build a single query whose output is partitioned by `outcome` and `event_date`."""
        is_valid = col("reject_reason").isNull()
        routing_columns = {
            "outcome": when(is_valid, "accepted").otherwise("rejected"),
            "event_date": when(is_valid, col("event_date")),
            "line": when(~is_valid, col("line")),
        }
        messages_df = self._geolocator.locate(
            parse_lines(stream).withColumns(routing_columns).drop("params")
        ).drop("ip_number")
        return {
            "events": file_sink(
                messages_df, f"{self.root}/messages", "outcome", "event_date"
            )
        }

    def result(self) -> DataFrame:
        """Return the accepted events, including duplicates, with their `message_id` and all their parameters."""
        return self._read("accepted").drop(
            "line", "reject_reason", "row_key", "first_load", "last_load"
        )

    def set_aside(self) -> DataFrame:
        """Return the raw rejected messages with their `reject_reason`."""
        return self._read("rejected").select(
            "message_id", "shard_no", "broker_time", "line", "reject_reason"
        )

    def _read(self, outcome: str) -> DataFrame:
        schema = f"{SCHEMAS['log_topic']}, reject_reason string, outcome string, {EVENT_SCHEMA}"
        messages_df = self.spark.read.schema(schema).parquet(f"{self.root}/messages")
        return messages_df.filter(col("outcome") == outcome).drop("outcome")


class EventDeduplicationJob(StreamJob):
    """Deduplicates a stream of log lines, appending each event when first seen, however late its duplicates arrive.

    Uses an aggregation instead of `dropDuplicates`, which would shuffle all duplicates of an event to one task.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "access_time bigint, uid string, event_name string, event_date date, ip string, sid string"
        self.events = self.table("events", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build a single query that keeps one state row per event."""
        grouped_events = with_batch_stamp(parse_events(stream)).groupBy(
            *EVENT_KEY, "event_date"
        )
        new_events_df = grouped_events.agg(
            F.min(struct("ip", "sid")).alias("copy"), is_new().alias("is_new")
        ).filter("is_new")
        return {
            "events": for_each_update(
                new_events_df.select(*EVENT_KEY, "event_date", "copy.*"),
                self.write_batch,
            )
        }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. Replayed batches are still evaluated so that Spark commits their state."""
        with cached(batch_df):
            if batch_df.count():
                append_batch(self.events, batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the deduplicated events, each with the IP address and session id of one of its occurrences."""
        return self.events.read()


class ConsoleTailJob(StreamJob):
    """Prints the parsed fields of each incoming line, for debugging a tracker."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build a single query that writes to the console."""
        parsed_df = parse_lines(stream).select(
            *EVENT_KEY, "ip", "sid", "platform", "url", "reject_reason"
        )
        return {"console": console_writer(parsed_df)}
