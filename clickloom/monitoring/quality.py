"""Data quality checks for tracker events, topic delivery and warehouse facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from clickloom.functions.calendar import HOUR_MS, MINUTE_MS, utc_date
from clickloom.functions.events import (
    MAX_TIME_DIGITS,
    is_event,
    coalesce_unknown,
    product_number,
)
from clickloom.functions.numbers import floor_div, parse_unsigned_int
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_running_aggregate
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD, KNOWN_EVENTS, LOCATION_KEY, PRODUCT_VIEW, UNKNOWN

MAX_CLOCK_SKEW_MS = 5 * MINUTE_MS
FLOW_DIFF_COLUMNS = {
    "nu": "nu_gap",
    "uv": "uv_gap",
    "pv": "pv_gap",
    "sn": "sn_gap",
    "on_count": "on_gap",
}


def tracker_data_quality(events: DataFrame) -> DataFrame:
    """Count events with missing, malformed or implausible fields per day and tracker version.

    An event can fail multiple checks.
    """
    client_time = parse_unsigned_int(col("client_time"), MAX_TIME_DIGITS)
    checks = {
        "missing_sid": col("sid").isNull(),
        "missing_platform": col("platform").isNull(),
        "unknown_place": col("country") == UNKNOWN,
        "unknown_event": ~is_event(*KNOWN_EVENTS),
        "bad_product": is_event(PRODUCT_VIEW, CART_ADD) & product_number().isNull(),
        "bad_client_time": client_time.isNull(),
        "skewed_clock": F.abs(client_time - col("access_time")) > MAX_CLOCK_SKEW_MS,
    }
    return events.groupBy("event_date", coalesce_unknown("tracker_version")).agg(
        count("*").alias("event_count"),
        *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
    )


def topic_arrival_lag(events: DataFrame) -> DataFrame:
    """Compute the event-to-broker lag and out-of-order count of parsed messages per day and shard.

    Percentiles are exact. They come from a cumulative histogram of lags, so no single task sorts an entire shard.
    """
    order = ["arrival_micros", "access_time", "message_id"]
    arrivals = materialize(
        events.withColumn("arrival_micros", unix_micros("broker_time")).select(
            "shard_no", *order
        )
    )
    # Arrival ties are broken by event time, so only a strictly earlier arrival can make a message out of order.
    ordered = with_running_aggregate(
        arrivals, "latest", F.max, "access_time", keys=["shard_no"], order=order
    )
    arrival_time = floor_div(col("arrival_micros"), 1000)
    event_time = col("access_time")
    keys = ["arrival_date", "shard_no"]
    lag = col("lag")
    histogram = materialize(
        ordered.withColumns(
            {"arrival_date": utc_date(arrival_time), "lag": arrival_time - event_time}
        )
        .groupBy(*keys, "lag")
        .agg(
            count("*").alias("messages"),
            count_if(event_time < col("latest")).alias("behind"),
        )
    )
    totals = Lookup(
        histogram.groupBy(keys).agg(F.sum("messages").alias("message_count"))
    )
    ranked = with_running_aggregate(
        histogram, "rank", F.sum, "messages", keys=keys, order=["lag"]
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(100 * col("rank") >= percent * col("message_count"), lag))

    return (
        totals.join(ranked, keys)
        .groupBy(*keys, "message_count")
        .agg(
            lag_percentile(50).alias("median_lag_ms"),
            lag_percentile(99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
            F.sum(when(lag > HOUR_MS, col("messages")).otherwise(0)).alias(
                "over_one_hour"
            ),
            F.sum("behind").alias("out_of_order"),
        )
    )


def reconcile_flow(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare `recomputed` traffic totals with the `stored` facts for the same days.

    Each row's status is 'missing' (recomputed only), 'surplus' (stored only), 'equal' or 'differs'. Gap columns are
    recomputed minus stored.
    """
    recomputed = materialize(
        recomputed.withColumn("calendar", col("event_date").cast("string"))
    )
    stored = stored.join(
        recomputed.select("calendar").distinct(), "calendar", "left_semi"
    )
    join_keys = ["calendar", *LOCATION_KEY]
    expected = col("fresh")
    actual = col("kept")
    joined = recomputed.select(
        *join_keys, struct(*FLOW_DIFF_COLUMNS).alias("fresh")
    ).join(
        stored.select(*join_keys, struct(*FLOW_DIFF_COLUMNS).alias("kept")),
        join_keys,
        "full",
    )
    status = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "surplus")
        .when(expected == actual, "equal")
    )
    return joined.select(
        *join_keys,
        status.otherwise("differs").alias("status"),
        *(
            (zeroifnull(expected[metric]) - zeroifnull(actual[metric])).alias(diff_col)
            for metric, diff_col in FLOW_DIFF_COLUMNS.items()
        ),
    )
