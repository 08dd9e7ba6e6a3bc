"""Traffic source metrics and last-touch attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    when,
)

from clickloom.functions.calendar import DAY_MS, utc_date
from clickloom.functions.events import event_order_key, is_event
from clickloom.journeys.visits import (
    SITE_HOST,
    external_referrer_host,
    summarize_visits,
    traffic_source,
)
from clickloom.operators.ordered import with_running_aggregate
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD

ATTRIBUTION_WINDOW_MS = 7 * DAY_MS


def traffic_sources(events: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Count visits, visitors, bounces and cart visits by the date and traffic source of each visit's first event."""
    return (
        summarize_visits(events, "referrer")
        .groupBy(
            utc_date(col("access_time")).alias("event_date"), traffic_source(site_host)
        )
        .agg(
            count("*").alias("visits"),
            count_distinct("uid").alias("visitors"),
            count_if(col("event_count") == 1).alias("bounces"),
            count_if("added_to_cart").alias("cart_visits"),
        )
    )


def cart_attribution(
    events: DataFrame,
    site_host: str = SITE_HOST,
    window_ms: float = ATTRIBUTION_WINDOW_MS,
) -> DataFrame:
    """Attribute each cart add to the visitor's latest external referral within the preceding `window_ms`, if any.

    The as-of join uses a running maximum over the visitor's timeline to avoid joining each add to every touch.
    """
    host = external_referrer_host(site_host)
    # An event that is both a touch and an add yields two rows. On timestamp ties, touches sort before adds.
    is_add_flags = array_compact(
        array(when(host.isNotNull(), False), when(is_event(CART_ADD), True))
    )
    timeline = materialize(
        events.filter(host.isNotNull() | is_event(CART_ADD))
        .withColumn("is_add", explode(is_add_flags))
        .withColumn("touch", when(~col("is_add"), event_order_key(host.alias("host"))))
        .select("uid", "access_time", "row_key", "is_add", "touch")
    )
    sort_columns = ["access_time", "is_add", "row_key"]
    cart_adds = with_running_aggregate(
        timeline, "latest", F.max, "touch", keys=["uid"], order=sort_columns
    ).filter("is_add")
    delay_ms = col("access_time") - col("latest.access_time")
    attribution = {
        "touch_key": col("latest.row_key"),
        "touch_host": col("latest.host"),
        "delay_ms": delay_ms,
    }
    attribution_columns = (
        when(delay_ms <= window_ms, column).alias(name)
        for name, column in attribution.items()
    )
    return cart_adds.select("row_key", "uid", "access_time", *attribution_columns)
