"""Streaming sources: Kafka topics, TCP sockets and directories of text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft

STARTING_OFFSETS = ("earliest", "latest")
_OFFSET_BITS = 48


def build_kafka_options(
    servers: str,
    topics: Sequence[str],
    start: str = "latest",
    max_batch: int | None = None,
    client: Mapping[str, object] | None = None,
) -> dict[str, str]:
    """Build the options for Spark's Kafka source. `start` only applies when there are no checkpointed offsets.

    `client` holds Kafka client properties without the `kafka.` prefix, such as `group.id` or `security.protocol`.
    """
    if start not in STARTING_OFFSETS:
        raise ValueError(f"a topic is read from 'earliest' or 'latest', not {start!r}")
    options = {
        f"kafka.{name}": str(value)
        for name, value in {**(client or {}), "bootstrap.servers": servers}.items()
    }
    options |= {"subscribe": ",".join(topics), "startingOffsets": start}
    return options | ({"maxOffsetsPerTrigger": str(max_batch)} if max_batch else {})


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records into `topic`, `message_id` (unique per topic), `shard_no`, `broker_time` and `line`."""
    return records.select(
        "topic",
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("partition").alias("shard_no"),
        col("timestamp").alias("broker_time"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
    )


def read_topic(
    spark: SparkSession, servers: str, topics: Sequence[str], **options
) -> DataFrame:
    """Stream Kafka messages, passing `options` to `build_kafka_options`. Requires Spark's Kafka connector."""
    return decode_kafka_records(
        spark.readStream.load(
            format="kafka", **build_kafka_options(servers, topics, **options)
        )
    )


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream (`line`, `received_at`) rows from a TCP socket. The source can't be replayed after a restart."""
    lines = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    return lines.toDF("line", "received_at")


def read_text_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from text files under `root`, recursively, using the file modification time as `received_at`."""
    lines = spark.readStream.text(root, recursiveFileLookup=True)
    return lines.select(
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("received_at"),
    )
