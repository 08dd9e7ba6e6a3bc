"""Visitor profiles, identity stitching and deterministic visitor sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.events import (
    event_order_key,
    is_event,
    is_page_view,
    product_number,
)
from clickloom.operators.graph import connected_components
from clickloom.operators.lookup import Lookup
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD, LOCATION_KEY, PRODUCT_VIEW, UNKNOWN


def visitor_profiles(events: DataFrame) -> DataFrame:
    """Return one row per visitor with first and last event times, activity counts, main platform and last location."""
    last_event = event_order_key(
        *(col(level).alias(f"last_{level}") for level in LOCATION_KEY)
    )
    per_platform = events.groupBy("uid", "platform").agg(
        F.min("access_time").alias("first_time"),
        F.max(last_event).alias("last"),
        count("*").alias("event_count"),
        count_if(is_page_view()).alias("page_views"),
        count_if(is_event(CART_ADD)).alias("cart_adds"),
    )
    platform_sort_key = when(
        col("platform").isNotNull(), struct(-col("event_count"), "platform")
    )
    totals = per_platform.groupBy("uid").agg(
        F.min("first_time").alias("first_time"),
        F.max("last").alias("last"),
        F.min(platform_sort_key)["platform"].alias("main_platform"),
        *(
            F.sum(metric).alias(metric)
            for metric in ("event_count", "page_views", "cart_adds")
        ),
    )
    distinct_counts = events.groupBy("uid").agg(
        count_distinct("event_date").alias("active_days"),
        count_distinct("sid").alias("session_count"),
        count_distinct(when(is_event(PRODUCT_VIEW), product_number())).alias(
            "products_viewed"
        ),
    )
    return totals.join(distinct_counts, "uid").select(
        "uid",
        "first_time",
        col("last.access_time").alias("last_time"),
        "active_days",
        "session_count",
        "event_count",
        "page_views",
        "cart_adds",
        "products_viewed",
        "main_platform",
        *(f"last.last_{level}" for level in LOCATION_KEY),
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Group visitor ids connected by shared session cookies, and label each group with its minimum id.

    Each id in a session is linked only to the session's minimum id, so the number of edges stays linear.
    """
    sid_uid_pairs = materialize(
        events.filter(col("sid") != UNKNOWN).select("sid", "uid").distinct()
    )
    shared_sids = (
        sid_uid_pairs.groupBy("sid")
        .agg(F.min("uid").alias("target"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = (
        Lookup(shared_sids)
        .join(sid_uid_pairs, ["sid"])
        .select(col("uid").alias("source"), "target")
    )
    visitors = materialize(
        events.groupBy("uid")
        .agg(F.min("access_time").alias("first_time"))
        .join(
            connected_components(edges).withColumnRenamed("node", "uid"), "uid", "left"
        )
    )
    identities = (
        visitors.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("uid").alias("least_uid"),
            count("*").alias("size"),
            F.min("first_time").alias("earliest"),
        )
    )
    return (
        Lookup(identities)
        .join(visitors, ["component"], "left")
        .select(
            "uid",
            coalesce("least_uid", "uid").alias("identity_uid"),
            coalesce("size", lit(1)).alias("identity_size"),
            coalesce("earliest", "first_time").alias("identity_first_time"),
        )
    )


def sample_visitors(events: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return all events for about `fraction` of visitors. Hashing the id keeps the sample consistent across days."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64("uid"), 11) / 2**53
    return events.filter(normalized_hash < fraction)
