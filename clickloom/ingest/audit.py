"""Data quality audits for log partitions and IP geolocation coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    map_entries,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.query_string import get_parameter_map
from clickloom.ingest.geo import Geolocator
from clickloom.ingest.parse import FILTER_REASONS
from clickloom.runtime import materialize
from clickloom.schema import EVENT_KEY, UNKNOWN


def line_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count input, filtered, invalid and accepted records in parsed lines."""
    reason = col("reject_reason")
    return {
        "input_records": F.count("*"),
        "filtered_records": count_if(reason.isin(*FILTER_REASONS)),
        "invalid_records": count_if(~reason.isin(*FILTER_REASONS)),
        "accepted_records": count_if(reason.isNull()),
    }


def record_counts(parsed: DataFrame) -> DataFrame:
    """Compute `line_count_aggregates` per log date, plus counts of distinct events and late-arriving records."""
    is_accepted = col("reject_reason").isNull()
    return parsed.groupBy("log_date").agg(
        *(count.alias(name) for name, count in line_count_aggregates().items()),
        count_distinct(when(is_accepted, struct(*EVENT_KEY))).alias("distinct_events"),
        count_if(is_accepted & (col("event_date") < col("log_date"))).alias(
            "late_records"
        ),
    )


def parameter_drift(events: DataFrame) -> DataFrame:
    """Report request parameter usage per log date, marked 'new', 'kept' or 'gone' relative to the previous log date."""
    usage = materialize(
        events.select(
            "log_date",
            explode(get_parameter_map(col("params"))).alias("param_name", "value"),
        )
        .groupBy("log_date", "param_name")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    # Every accepted line has a uid, so this yields one row per log partition with its total line count.
    partition_totals = usage.filter(col("param_name") == "uid").select(
        "log_date",
        col("line_count").alias("folder_lines"),
        lag("log_date")
        .over(Window.partitionBy("param_name").orderBy("log_date"))
        .alias("previous_date"),
    )
    previous_params = (
        usage.select(col("log_date").alias("previous_date"), "param_name")
        .join(partition_totals, "previous_date")
        .select("log_date", "param_name", lit(True).alias("was_present"))
    )
    status = (
        when(col("line_count") == 0, "gone")
        .when(col("was_present"), "kept")
        .otherwise("new")
    )
    return (
        usage.join(previous_params, ["log_date", "param_name"], "full")
        .fillna(0, ["line_count", "distinct_values"])
        .join(partition_totals, "log_date")
        .select(
            *usage.columns,
            (col("line_count") / col("folder_lines")).alias("line_share"),
            status.alias("status"),
        )
    )


def resent_events(events: DataFrame) -> DataFrame:
    """Return duplicated event keys with their record count, first and last log date, and whether payloads differ."""
    payload = struct("ip", sort_array(map_entries(get_parameter_map(col("params")))))
    return (
        events.withColumn("content", xxhash64(payload))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("log_date").alias("first_folder"),
            F.max("log_date").alias("last_folder"),
            (F.min("content") != F.max("content")).alias("copies_differ"),
        )
        .filter(col("copies") > 1)
    )


def find_unlocated_networks(events: DataFrame, geolocator: Geolocator) -> DataFrame:
    """Count events, visitors and IPs with an unknown country per /24 `network`, to prioritize new geolocation rules."""
    visitor_ip_counts = events.groupBy("ip", "uid").count()
    ip_long = col("ip_number")
    octets = (shiftright(ip_long, bits).bitwiseAND(255) for bits in (24, 16, 8))
    return (
        geolocator.locate(visitor_ip_counts)
        .filter(ip_long.isNotNull() & (col("country") == UNKNOWN))
        .groupBy(concat_ws(".", *octets, lit("0/24")).alias("network"))
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct("uid").alias("visitors"),
            count_distinct(ip_long).alias("addresses"),
        )
    )
