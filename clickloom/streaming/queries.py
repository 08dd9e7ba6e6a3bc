"""Streaming queries that run on a replay of a data directory's archived messages.

Each job runs in a new subdirectory of the shared scratch directory, is stopped and restarted between input batches,
and returns its final result.
"""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickloom.days import collect_distinct_days
from clickloom.operators.union import union_all
from clickloom.plans.daily_reports import run_daily_reports
from clickloom.plans.migration import create_warehouse_copy, read_star_tables
from clickloom.runtime import run_concurrently, new_scratch_path
from clickloom.schema import ALL, LOCATION_KEY
from clickloom.sources.tables import read_events, read_table
from clickloom.storage import star
from clickloom.storage.star import LOCATION_FLOW
from clickloom.storage.warehouse import Warehouse
from clickloom.streaming.events import EventGeolocationJob, EventDeduplicationJob
from clickloom.streaming.heavy_hitters import HeavyHittersJob
from clickloom.streaming.job import StreamJob
from clickloom.streaming.products import LiveTopProductsJob, ViewToCart
from clickloom.streaming.visitors import LiveSessions, NewVisitorsJob, OnlineVisitors
from clickloom.streaming.words import WordCountJob


def stream_union_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the access logs and the log topic into one deduplicated event stream."""
    access_log = read_table(spark, data_dir, "access_log").select(
        "line", col("log_date").cast("timestamp")
    )
    log_topic = read_table(spark, data_dir, "log_topic").select("line", "broker_time")
    feeds = [feed.toDF("line", "received_at") for feed in (access_log, log_topic)]
    return EventDeduplicationJob(
        spark, new_scratch_path(spark, "unique-events")
    ).run_on_replay(feeds, "received_at")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic with a two-minute inactivity timeout, including sessions still open at the end."""
    return _replay_topic(
        LiveSessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def stream_online_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors and page views per platform in five-minute windows that slide every minute."""
    return _replay_topic(
        OnlineVisitors(spark, new_scratch_path(spark, "online")), data_dir
    )


def stream_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning visitors per day, checking them against the stored event history."""
    return _replay_topic(
        NewVisitorsJob(
            spark, new_scratch_path(spark, "new-visitors"), read_events(spark, data_dir)
        ),
        data_dir,
    )


def stream_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each product view to the add-to-cart event that follows within thirty minutes, if any."""
    return _replay_topic(
        ViewToCart(spark, new_scratch_path(spark, "view-to-cart")), data_dir
    ).drop("topic")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses, visitors and URLs that appear in at least 0.5% of the topic's lines."""
    return _replay_topic(
        HeavyHittersJob(spark, new_scratch_path(spark, "heavy-hitters")), data_dir
    )


def merged_feeds_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across the three socket feeds in two-second tumbling windows."""
    feeds = _read_text_feeds(spark, data_dir, "socket_1", "socket_2", "socket_3")
    return WordCountJob(
        spark, new_scratch_path(spark, "words"), seconds=2
    ).run_on_replay(feeds, "received_at")


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words from the text topic in three-second tumbling windows."""
    feeds = _read_text_feeds(spark, data_dir, "topic")
    return WordCountJob(
        spark, new_scratch_path(spark, "words"), seconds=3
    ).run_on_replay(feeds, "received_at")


def _summarize_facts_by_dimensions(warehouse: Warehouse, fact: star.Fact) -> DataFrame:
    """Count fact rows and sum the main measure by dimension. Dimensions the fact table lacks are set to 'all'."""
    measure = {star.TOP_PRODUCTS: "browser_product_count", LOCATION_FLOW: "sn"}.get(
        fact, "session_count"
    )
    aggregates = count("*").alias("fact_count"), F.sum(measure).alias("amount")
    summary = warehouse.table(fact).read().groupBy(*fact.id_columns).agg(*aggregates)
    for dimension in star.DIMENSIONS:
        id_column = dimension.id_column
        if dimension in fact.dimensions:
            summary = summary.join(
                warehouse.table(dimension).read().withColumnRenamed("id", id_column),
                id_column,
            )
        else:
            summary = summary.withColumns(
                {id_column: lit(None).cast("bigint")}
                | dict.fromkeys(dimension.key, lit(ALL))
            )
    return summary.select(
        lit("live_location_flow" if fact is LOCATION_FLOW else fact.name).alias(
            "fact_table"
        ),
        "calendar",
        col("platform_name").alias("platform"),
        *LOCATION_KEY,
        *(dimension.id_column for dimension in star.DIMENSIONS),
        "fact_count",
        "amount",
    )


def _replay_topic(job: StreamJob, data_dir: str) -> DataFrame:
    return job.run_on_replay(
        [read_table(job.spark, data_dir, "log_topic")], "broker_time"
    )


def _read_text_feeds(
    spark: SparkSession, data_dir: str, *feed_names: str
) -> list[DataFrame]:
    lines = read_table(spark, data_dir, "text_feed")
    return [
        lines.filter(col("feed") == name).select("line", "received_at")
        for name in feed_names
    ]
