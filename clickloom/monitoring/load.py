"""Site load monitoring: crawler bursts, concurrent visits and hourly traffic anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    get,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.calendar import MINUTE_MS, time_bucket, utc_hour
from clickloom.functions.events import is_page_view
from clickloom.journeys.visits import visit_events
from clickloom.operators.calendar import first_day, last_day
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_running_aggregate
from clickloom.runtime import materialize
from clickloom.schema import PROVINCE_KEY, VISIT_KEY

BASELINE_DAYS = 7


def crawler_bursts(
    events: DataFrame, window_ms: int = MINUTE_MS, min_events: int = 60
) -> DataFrame:
    """Return the peak burst of each client (IP and visitor id) with at least `min_events` events within `window_ms`.

    A sliding window overlaps at most two adjacent time buckets of the same width. Bucket counts prune nearly all
    clients, and the remaining events are processed one pair of buckets at a time.
    """
    client_key = ["ip", "uid"]
    bucketed = events.select(
        *client_key, "access_time", time_bucket(width=window_ms).alias("slice")
    )
    lookahead_window = (
        Window.partitionBy(client_key).orderBy("slice").rangeBetween(0, 1)
    )
    candidates = Lookup(
        bucketed.groupBy(*client_key, "slice")
        .count()
        .withColumn("event_count", F.sum("count").over(Window.partitionBy(client_key)))
        .withColumn("reachable", F.sum("count").over(lookahead_window))
        .filter(col("reachable") >= min_events)
        .select(*client_key, "slice", "event_count")
    )
    pair_window = Window.partitionBy(*client_key, "slice").orderBy("access_time")
    count_before_end, count_before_start = (
        F.sum("count").over(
            pair_window.rangeBetween(Window.unboundedPreceding, offset - 1)
        )
        for offset in (window_ms, 0)
    )
    pair_events = bucketed.withColumn(
        "slice", explode(array("slice", col("slice") - 1))
    )
    return (
        candidates.join(pair_events, [*client_key, "slice"])
        .groupBy(*client_key, "slice", "event_count", "access_time")
        .count()
        .withColumn("burst", count_before_end - zeroifnull(count_before_start))
        .filter(
            (col("slice") == time_bucket(width=window_ms))
            & (col("burst") >= min_events)
        )
        .groupBy(client_key)
        .agg(
            F.max("burst").alias("peak_events"),
            min_by("access_time", struct(-col("burst"), "access_time")).alias(
                "peak_start"
            ),
            F.max("event_count").alias("event_count"),
        )
    )


def peak_concurrent_visits(events: DataFrame) -> DataFrame:
    """Compute each day's visit count, peak concurrency at millisecond resolution, and earliest peak time."""
    visits = (
        visit_events(events)
        .groupBy("event_date", *VISIT_KEY)
        .agg(
            F.min("access_time").alias("opened"),
            (F.max("access_time") + 1).alias("closed"),
        )
    )
    deltas = materialize(
        visits.unpivot("event_date", ["opened", "closed"], "kind", "time")
        .groupBy("event_date", "time")
        .agg(
            count_if(col("kind") == "opened").alias("opened"),
            count_if(col("kind") == "closed").alias("closed"),
        )
        .withColumn("change", col("opened") - col("closed"))
    )
    return (
        with_running_aggregate(
            deltas, "open", F.sum, "change", keys=["event_date"], order=["time"]
        )
        .groupBy("event_date")
        .agg(
            F.sum("opened").alias("visits"),
            F.max("open").alias("peak_visits"),
            min_by("time", struct(-col("open"), "time")).alias("peak_time"),
        )
    )


def count_hourly_page_views(events: DataFrame) -> DataFrame:
    """Count `page_views` per province, day and UTC hour. Hours without views are omitted."""
    hour = utc_hour(col("access_time")).alias("hour_no")
    return (
        events.filter(is_page_view())
        .groupBy("event_date", hour, *PROVINCE_KEY)
        .agg(count("*").alias("page_views"))
    )


def hourly_traffic_anomalies(
    events: DataFrame, factor: int = 3, margin: int = 10
) -> DataFrame:
    """Compare each province's hourly page views with `baseline`, the same hour's median over the previous seven days.

    An hour is a 'spike' if views are at least `factor` times the baseline plus `margin`, and a 'drop' if the reverse
    holds.
    """
    views = col("page_views")
    baseline = col("baseline")
    is_current_day = col("days_ago") == 0
    # Hours without views have no row, so sort descending to index the median, which is 0 if the array is too short.
    prior_views = sort_array(collect_list(when(~is_current_day, views)), asc=False)
    status = when(views >= factor * baseline + margin, "spike").when(
        baseline >= factor * views + margin, "drop"
    )
    return (
        count_hourly_page_views(events)
        .withColumn("days_ago", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .withColumn("event_date", date_add("event_date", "days_ago"))
        .filter(
            col("event_date").between(
                date_add(first_day(events), BASELINE_DAYS), last_day(events)
            )
        )
        .groupBy("event_date", "hour_no", *PROVINCE_KEY)
        .agg(
            F.sum(when(is_current_day, views).otherwise(0)).alias("page_views"),
            zeroifnull(get(prior_views, BASELINE_DAYS // 2)).alias("baseline"),
        )
        .filter((views > 0) | (baseline > 0))
        .withColumn("status", status.otherwise("normal"))
    )
