"""Column expressions for classifying, ordering and labelling events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickloom.functions.numbers import parse_unsigned_int
from clickloom.schema import ALL, ESCAPED_ALL, PAGE_VIEW, PRODUCT_VIEW, UNKNOWN

MAX_PRODUCT_DIGITS = 18
MAX_TIME_DIGITS = 13


def is_event(*names: str) -> Column:
    """Return whether the event name is one of `names`."""
    return col("event_name").isin(*names)


def is_page_view() -> Column:
    """Return whether the event is a page view. Product views also count as page views."""
    return is_event(PAGE_VIEW, PRODUCT_VIEW)


def product_number() -> Column:
    """Parse `product_id` as a bigint, returning null if it is missing or not a valid unsigned integer."""
    return parse_unsigned_int(col("product_id"), MAX_PRODUCT_DIGITS)


def event_order_key(*payload: str | Column) -> Column:
    """Build a struct that sorts events by time, then row key. Use `min` or `max` to select one event's `payload`."""
    return struct("access_time", "row_key", *payload)


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in the column with 'unknown'."""
    return coalesce(column, lit(UNKNOWN)).alias(column)


def dimension_label(column: str) -> Column:
    """Label nulls as 'unknown' and escape a literal 'all' as '(all)' to distinguish it from the subtotal."""
    return (
        when(col(column) == ALL, ESCAPED_ALL)
        .otherwise(coalesce_unknown(column))
        .alias(column)
    )
