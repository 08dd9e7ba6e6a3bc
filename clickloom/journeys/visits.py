"""Visits: all events that share a visitor ID and session cookie, across days, ordered by time and row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickloom.functions.events import event_order_key, is_event, is_page_view
from clickloom.functions.text import extract_host, extract_page
from clickloom.schema import CART_ADD, VISIT_KEY

SITE_HOST = "shop.example"
HOME_PAGE = f"https://{SITE_HOST}/"


def visit_events(events: DataFrame) -> DataFrame:
    """Return the events that belong to a visit, i.e. those with a session cookie."""
    return events.filter(col("sid").isNotNull())


def viewed_page() -> Column:
    """Return the viewed page, or null if the event is not a page view or has no URL."""
    return when(is_page_view(), extract_page(col("url")))


def page_views(events: DataFrame) -> DataFrame:
    """Filter to page views with a non-null URL and add a `page` column."""
    return events.filter(is_page_view() & col("url").isNotNull()).withColumn(
        "page", extract_page(col("url"))
    )


def summarize_visits(events: DataFrame, *first_event_columns: str) -> DataFrame:
    """Return one row per visit: event count, first cart add, and the first event's time, row key and given columns."""
    return (
        visit_events(events)
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(event_order_key(*first_event_columns)).alias("first"),
            count("*").alias("event_count"),
            F.min(when(is_event(CART_ADD), col("access_time"))).alias("first_add_time"),
        )
        .select(*VISIT_KEY, "first.*", "event_count", "first_add_time")
        .withColumn("added_to_cart", col("first_add_time").isNotNull())
    )


def traffic_source(site_host: str = SITE_HOST) -> Column:
    """Return the referrer host, or '(direct)' for no referrer, '(internal)' for this site and '(other)' for no host."""
    host = extract_host(col("referrer"))
    return (
        when(host.isNull(), "(direct)")
        .when(host == site_host, "(internal)")
        .when(host == "", "(other)")
        .otherwise(host)
        .alias("traffic_source")
    )


def external_referrer_host(site_host: str = SITE_HOST) -> Column:
    """Return the referrer host if it is external, otherwise null."""
    host = extract_host(col("referrer"))
    # Most referrers are internal, and a prefix check is much cheaper than extracting the host.
    return when(
        ~col("referrer").startswith(f"https://{site_host}/")
        & ~host.isin("", site_host),
        host,
    )
