"""Readers for a data directory containing one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.calendar import utc_date
from clickloom.storage.event_store import EventStore

SCHEMAS = {
    "access_log": "line_id bigint, log_date date, line string",
    "log_topic": "message_id bigint, shard_no int, broker_time timestamp, line string",
    "ip_rules": "line_no bigint, line string",
    "text_feed": "line_id bigint, feed string, received_at timestamp, line string",
    "event_log": """
        row_key string, access_time bigint, ip string, country string, province string, city string,
        uid string, sid string, event_name string, platform string, browser_name string, os_name string,
        product_id string, url string, referrer string, title string, keyword string, client_time string,
        tracker_version string, user_agent string""",
    "dimension_date": """
        id bigint, year_no int, season_no int, month_no int, week_no int, day_no int,
        calendar string, date_type string""",
    "dimension_platform": "id bigint, platform_name string",
    "dimension_location": "id bigint, country string, province string, city string",
    "stored_location_flow": """
        date_dimension_id bigint, location_dimension_id bigint,
        nu bigint, uv bigint, pv bigint, sn bigint, on_count bigint, created string""",
    "stored_top_products": """
        date_dimension_id bigint, location_dimension_id bigint,
        product_id bigint, browser_product_count bigint, city_infos string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored events with their UTC date as `event_date`. `data_dir` may also be the root of an event store."""
    store = EventStore(spark, data_dir)
    if store.events.version:
        return store.read()
    return read_table(spark, data_dir, "event_log").withColumn(
        "event_date", utc_date(col("access_time"))
    )


def read_lines(
    spark: SparkSession, data_dir: str, name: str = "access_log"
) -> DataFrame:
    """Read a table of raw log lines, repartitioning if needed for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has so few partitions that most cores would be idle. Otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
