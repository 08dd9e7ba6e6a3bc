"""Conversion funnels from page view to product view to cart add."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from clickloom.functions.calendar import utc_date
from clickloom.functions.events import (
    event_order_key,
    is_event,
    coalesce_unknown,
    product_number,
)
from clickloom.journeys.visits import visit_events
from clickloom.operators.ordered import with_running_aggregate
from clickloom.schema import CART_ADD, PAGE_VIEW, PRODUCT_VIEW, VISIT_KEY


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count visits that reach the page, product and cart stages in order, by start date and initial platform."""
    flagged = visit_events(events).withColumn("is_page", is_event(PAGE_VIEW))
    funnel_events = with_running_aggregate(
        flagged, "after_page", F.max, "is_page", keys=VISIT_KEY
    )
    first_product_view = F.min(
        when(is_event(PRODUCT_VIEW) & col("after_page"), event_order_key())
    )
    visits = funnel_events.groupBy(*VISIT_KEY).agg(
        F.min(event_order_key(coalesce_unknown("platform"))).alias("first"),
        F.max("is_page").alias("page_visits"),
        first_product_view.isNotNull().alias("product_visits"),
        (first_product_view < F.max(when(is_event(CART_ADD), event_order_key()))).alias(
            "cart_visits"
        ),
    )
    return visits.groupBy(
        utc_date(col("first.access_time")).alias("event_date"), "first.platform"
    ).agg(
        count("*").alias("visits"),
        *(
            count_if(stage).alias(stage)
            for stage in ("page_visits", "product_visits", "cart_visits")
        ),
    )


def product_cart_conversion(events: DataFrame) -> DataFrame:
    """Compute each product's views, cart adds, and share of viewing visits that add it to the cart after a view."""
    is_view = is_event(PRODUCT_VIEW)
    is_cart_add = is_event(CART_ADD)
    per_visit = (
        events.withColumn("product_id", product_number())
        .filter((is_view | is_cart_add) & col("product_id").isNotNull())
        .groupBy("product_id", *VISIT_KEY)
        .agg(
            count_if(is_view).alias("views"),
            count_if(is_cart_add).alias("adds"),
            (
                F.min(when(is_view, event_order_key()))
                < F.max(when(is_cart_add, event_order_key()))
            ).alias("converted"),
        )
    )
    has_session_id = col("sid").isNotNull()
    return (
        per_visit.groupBy("product_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.sum("adds").alias("cart_adds"),
            count_if(has_session_id & (col("views") > 0)).alias("viewing_visits"),
            count_if(has_session_id & col("converted")).alias("converting_visits"),
        )
        .withColumn(
            "conversion_rate", try_divide("converting_visits", "viewing_visits")
        )
    )
