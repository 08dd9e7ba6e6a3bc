"""Base classes and helpers for streaming jobs: checkpoints, query lifecycle, idempotent writes and dead-lettering."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.functions.calendar import HOUR_MS
from clickloom.ingest.parse import parse_lines
from clickloom.runtime import configured, is_local_mode
from clickloom.sources.replay import replay
from clickloom.storage.table import Table
from clickloom.streaming.intake import MESSAGE_COLUMNS, Intake

# Applied unless already set on the session: keep state off-heap in RocksDB with changelog checkpointing, and merge
# a high-volume visitor's events into sessions before the shuffle.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs. Checkpoints and tables share `root`, so offsets and output stay consistent."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: list[Table] = []

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's stream writers, keyed by query name. A query may read the output of an earlier one."""

    def result(self) -> DataFrame:
        """Return the result for all input processed so far, if the job stores one."""
        raise NotImplementedError(f"{type(self).__name__} keeps no result")

    def start(self, stream: DataFrame, interval: str) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, triggering a micro-batch every `interval`."""
        return [
            self._launch(name, writer, processingTime=interval)
            for name, writer in self.writers(stream).items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the job and await termination. Without an `interval`, process the available data and stop.

        If a query fails, all queries are stopped and the error is raised.
        """
        if interval:
            _await_queries(self.start(stream, interval))
            return
        for name, writer in self.writers(stream).items():
            _await_queries([self._launch(name, writer, availableNow=True)])

    def run_on_replay(
        self, source_dfs: Sequence[DataFrame], arrival_column: str
    ) -> DataFrame:
        """Replay archived tables through the job, merged in `arrival_column` order, and return the result."""
        for stream in replay(source_dfs, arrival_column, f"{self.root}/replay"):
            self.run(stream)
        return self.result()

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for a query."""
        return f"{self.root}/checkpoints/{query_name}"

    def table(
        self, name: str, schema: str, partition_by: str | None = "event_date"
    ) -> Table:
        """Register and return a table under the job's root."""
        self._tables.append(
            Table(self.spark, f"{self.root}/{name}", schema, partition_by)
        )
        return self._tables[-1]

    def _launch(self, name: str, writer: DataStreamWriter, **trigger) -> StreamingQuery:
        """Start a query. Micro-batches are identified by timestamp, so the clock must be past the last batch write."""
        last_write_time = max(
            (table.notes.get("written_at", 0) for table in self._tables), default=0
        )
        if time.time() <= last_write_time:
            raise RuntimeError(
                f"this machine's clock is {last_write_time - time.time():.0f} s behind the job's last batch"
            )
        with _stream_defaults(self.spark):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint(name))
                .start()
            )


class TopicJob(StreamJob):
    """Base class for jobs that consume the log topic. Rejected messages are dead-lettered with a reason.

    Jobs with expiring state pass `lag_ms`, the maximum delay between a message's `event_time` and its arrival.
    """

    # The columns required by `process`.
    columns: Sequence[str]

    def __init__(self, spark: SparkSession, root: str, lag_ms: int | None = None):
        super().__init__(spark, root)
        self._intake = Intake(spark, root, lag_ms)

    @abstractmethod
    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Add any required `columns` that are missing from the parsed messages."""

    @abstractmethod
    def process(self, input_df: DataFrame) -> DataStreamWriter:
        """Build the query that processes the intake's output."""

    def further_reject_reason(self) -> Column:
        """Return the job-specific reject reason for a well-formed message, or null to accept it."""
        return lit(None)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the intake query, which reads and parses the topic once, and the downstream `process` query."""
        topic_df = (
            stream if "topic" in stream.columns else stream.withColumn("topic", lit(""))
        )
        reject_reason = coalesce("reject_reason", self.further_reject_reason())
        messages_df = self.prepare(
            parse_lines(topic_df).withColumn("reject_reason", reject_reason)
        )
        projected_df = messages_df.select(
            *dict.fromkeys([*MESSAGE_COLUMNS, *self.columns])
        )
        return {
            "intake": for_each_update(projected_df, self._intake.admit),
            "events": self.process(
                self._intake.inbox(messages_df.select(*self.columns).schema)
            ),
        }

    def set_aside(self) -> DataFrame:
        """Return the raw rejected messages with their `reject_reason`."""
        return self._intake.set_aside()


class BoundedLatenessTopicJob(TopicJob):
    """Bounds its state by rejecting messages whose arrival time and event time differ by more than `allowance_ms`.

    The check is per message, so results don't depend on batch boundaries as they would with a watermark alone.
    """

    allowance_ms = HOUR_MS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, self.allowance_ms)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Add `event_time`."""
        return messages_df.withColumn("event_time", timestamp_millis("access_time"))

    def further_reject_reason(self) -> Column:
        """Return 'untimely' for messages that arrive too late or too early."""
        lag_micros = unix_micros("broker_time") - 1000 * col("access_time")
        return when(F.abs(lag_micros) > 1000 * self.allowance_ms, "untimely")


def file_sink(stream: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet directory with exactly-once semantics."""
    return (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )


def for_each_update(
    stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `batch_handler` with each micro-batch's new or updated rows and its batch id."""
    return stream.writeStream.outputMode("update").foreachBatch(batch_handler)


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch is not yet committed to `table`. The last batch may be replayed after a restart."""
    return table.notes.get("batch_id", -1) < batch_id


def build_batch_metadata(batch_id: int) -> dict:
    """Build the commit metadata that records a table's latest micro-batch."""
    return {"batch_id": batch_id, "written_at": time.time()}


def append_batch(
    table: Table, batch_df: DataFrame, batch_id: int, replacing: Sequence = ()
) -> None:
    """Append a micro-batch idempotently, then compact small writes to limit the number of directories."""
    if is_new_batch(table, batch_id):
        table.append(batch_df, replacing=replacing, **build_batch_metadata(batch_id))
        table.merge_small_writes()


def merge_by_day(
    table: Table,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
    **aggregates: Column,
) -> Row:
    """Overwrite the date partitions in `updates_df` with `merge_fn` applied to their existing rows plus the updates.

    Returns a row with the affected `days` and any extra `aggregates` computed over the updates.
    """
    with cached(updates_df):
        aggregates["days"] = sort_array(collect_set("event_date"))
        (batch_stats,) = updates_df.agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ).collect()
        if batch_stats.days and is_new_batch(table, batch_id):
            merged_df = merge_fn(
                table.read(batch_stats.days).unionByName(
                    updates_df, allowMissingColumns=True
                )
            )
            table.replace(merged_df, rebalance=False, **build_batch_metadata(batch_id))
    return batch_stats


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions. Spark recomputes the data if an executor is lost."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _await_queries(queries: list[StreamingQuery]) -> None:
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply the streaming defaults temporarily, which is enough because a query copies the session config on start."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local_mode(spark):
        # State partitions are never coalesced, so in local mode having more partitions than cores only adds overhead.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with configured(
            spark, missing_conf | {"spark.sql.streaming.multipleWatermarkPolicy": "min"}
        ):
            yield
