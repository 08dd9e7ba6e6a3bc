"""Event deduplication and upserts. Trackers resend events, so a (time, visitor, event name) key can repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    greatest,
    least,
    map_from_entries,
    map_zip_with,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.calendar import utc_date
from clickloom.ingest.geo import Geolocator
from clickloom.operators.lookup import Lookup
from clickloom.runtime import materialize
from clickloom.schema import EVENT_KEY, PARAMETER_COLUMNS, LOCATION_KEY

ConflictResolver = Callable[[Column, Column], Column]

_NON_KEY_PARAMETER_COLUMNS = [
    column for column in PARAMETER_COLUMNS.values() if column not in EVENT_KEY
]


def greatest_wins(stored: Column, new: Column) -> Column:
    """Keep the greater value, so the result is independent of how loads are ordered or batched."""
    return greatest(stored, new)


def newest_wins(stored: Column, new: Column) -> Column:
    """Overwrite the stored value unless the new one is null. Use for loads that correct historical data."""
    return coalesce(new, stored)


def with_key_hash(events: DataFrame) -> DataFrame:
    """Add `key_hash`, a compact hash of the event key for finding candidate duplicates. Collisions are harmless."""
    return events.withColumn("key_hash", xxhash64(*EVENT_KEY))


def merge_duplicates(events: DataFrame) -> DataFrame:
    """Deduplicate events by key, keeping the maximum non-null value of the IP address and of each parameter.

    Maxima are aggregated map-side, so heavily duplicated keys do not skew the shuffle.
    """
    merged_scalars = events.groupBy(*EVENT_KEY).agg(
        *(F.max(column).alias(column) for column in ("ip", *_NON_KEY_PARAMETER_COLUMNS))
    )
    extra_params = (
        events.select(*EVENT_KEY, explode("extra_params").alias("name", "value"))
        .groupBy(*EVENT_KEY, "name")
        .agg(F.max("value").alias("value"))
        .groupBy(*EVENT_KEY)
        .agg(
            map_from_entries(sort_array(collect_list(struct("name", "value")))).alias(
                "extra_params"
            )
        )
    )
    return merged_scalars.join(extra_params, list(EVENT_KEY), "left").withColumns(
        {
            "extra_params": coalesce("extra_params", create_map()),
            "event_date": utc_date(col("access_time")),
        }
    )


def storable_events(events: DataFrame, geolocator: Geolocator) -> DataFrame:
    """Prepare materialized, parsed events for the event store: deduplicate, then geolocate by the merged IP address.

    Duplicates are rare, so they are found by counting key hashes and all other events skip the wide-row aggregation.
    Merged rows are materialized to avoid recomputation, because the store reads the result several times.
    """
    hashed = with_key_hash(events)
    duplicate_hashes = Lookup(
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    merged = materialize(
        merge_duplicates(duplicate_hashes.join(hashed, ["key_hash"], "left_semi"))
    )
    deduplicated = (
        duplicate_hashes.join(hashed, ["key_hash"], "left_anti")
        .select(merged.columns)
        .unionByName(merged)
    )
    row_key = concat_ws("_", "access_time", F.hex(xxhash64("uid", "event_name")))
    return (
        geolocator.locate(deduplicated).drop("ip_number").withColumn("row_key", row_key)
    )


def upsert_events(
    stored: DataFrame, new: DataFrame, resolver: ConflictResolver
) -> DataFrame:
    """Upsert new events into stored events, merging column by column.

    Values present on only one side are kept, and `resolver` handles conflicts. Location columns come from the same
    side as the selected IP address.
    """

    def nest_columns(events: DataFrame, alias: str) -> DataFrame:
        columns = (
            "row_key",
            *_NON_KEY_PARAMETER_COLUMNS,
            "extra_params",
            "first_load",
            "last_load",
        )
        return events.select(
            *EVENT_KEY,
            struct(struct("ip", *LOCATION_KEY).alias("address"), *columns).alias(alias),
        )

    stored_row = col("stored")
    new_row = col("new")
    address = resolver(stored_row["address"], new_row["address"])
    extra_params = stored_row["extra_params"], new_row["extra_params"]
    return (
        nest_columns(stored, "stored")
        .join(nest_columns(new, "new"), list(EVENT_KEY), "full")
        .select(
            *EVENT_KEY,
            utc_date(col("access_time")).alias("event_date"),
            coalesce(stored_row["row_key"], new_row["row_key"]).alias("row_key"),
            *(address[column].alias(column) for column in ("ip", *LOCATION_KEY)),
            *(
                resolver(stored_row[column], new_row[column]).alias(column)
                for column in _NON_KEY_PARAMETER_COLUMNS
            ),
            coalesce(
                map_zip_with(
                    *extra_params,
                    lambda _, stored_value, new_value: resolver(
                        stored_value, new_value
                    ),
                ),
                *extra_params,
            ).alias("extra_params"),
            least(stored_row["first_load"], new_row["first_load"]).alias("first_load"),
            greatest(stored_row["last_load"], new_row["last_load"]).alias("last_load"),
        )
    )


def parameter_count() -> Column:
    """Count the request parameters of a stored event."""
    standard_param_count = sum(
        col(column).isNotNull().cast("int") for column in PARAMETER_COLUMNS.values()
    )
    return standard_param_count + when(
        col("extra_params").isNotNull(), size("extra_params")
    ).otherwise(0)
