"""Streaming jobs for product analytics: top products by region and view-to-cart conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.calendar import MINUTE_MS, time_bucket, utc_date
from clickloom.functions.events import is_event, product_number
from clickloom.ingest.geo import Geolocator
from clickloom.ingest.parse import parse_events
from clickloom.operators.ordered import with_running_aggregate
from clickloom.operators.ranking import top_per_group
from clickloom.reports.products import DAY_AND_PROVINCE, extract_product_views
from clickloom.schema import CART_ADD, PRODUCT_VIEW, VISIT_KEY
from clickloom.streaming.job import (
    StreamJob,
    BoundedLatenessTopicJob,
    append_batch,
    cached,
    for_each_update,
    is_new_batch,
    merge_by_day,
)

TIME_BUCKET_MS = 30 * MINUTE_MS


class LiveTopProductsJob(StreamJob):
    """Maintains the top `k` products by views per day and province. Late views are always counted."""

    def __init__(
        self, spark: SparkSession, root: str, geolocator: Geolocator, k: int = 3
    ):
        super().__init__(spark, root)
        self._geolocator = geolocator
        self._k = k
        schema = "event_date date, country string, province string, product_id bigint, rank_no int, view_count bigint"
        self.ranking = self.table("ranking", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Build a single query whose state is a view count per day, province and product."""
        views_df = self._geolocator.locate(extract_product_views(parse_events(stream)))
        counts_df = views_df.groupBy(*DAY_AND_PROVINCE, "product_id").agg(
            count("*").alias("view_count")
        )
        return {"events": for_each_update(counts_df, self.write_batch)}

    def write_batch(self, counts_df: DataFrame, batch_id: int) -> None:
        """Merge updated view counts into the ranking.

        Counts only increase, so the new top k must come from the previous top k and the products updated in this batch.
        """

        def get_top_products(df: DataFrame) -> DataFrame:
            return top_per_group(
                df, DAY_AND_PROVINCE, [desc("view_count"), "product_id"], self._k
            )

        def merge_rankings(df: DataFrame) -> DataFrame:
            return get_top_products(
                df.groupBy(*DAY_AND_PROVINCE, "product_id").agg(
                    F.max("view_count").alias("view_count")
                )
            )

        merge_by_day(
            self.ranking, get_top_products(counts_df), batch_id, merge_rankings
        )

    def result(self) -> DataFrame:
        """Return the current ranking."""
        return self.ranking.read()


class ViewToCart(BoundedLatenessTopicJob):
    """Matches each product view with the visit's first cart add of that product within `within_ms`.

    Recent views and cart adds are buffered in a table partitioned by time bucket; each micro-batch appends only its
    own events. Once no on-time cart add can affect a bucket's views, they are matched and written, and the bucket is
    evicted. This is an as-of join: a stream-stream join would pair every view with every add of a visit in one task.
    """

    columns = (
        "topic",
        "message_id",
        *VISIT_KEY,
        "product_id",
        "access_time",
        "event_name",
        "event_time",
    )

    def __init__(self, spark: SparkSession, root: str, within_ms: int = 30 * MINUTE_MS):
        super().__init__(spark, root)
        self._within_ms = within_ms
        common_ddl = (
            "topic string, message_id bigint, uid string, sid string, product_id bigint"
        )
        self.waiting = self.table(
            "waiting",
            f"{common_ddl}, access_time bigint, event_name string, slice bigint",
            "slice",
        )
        self.settled = self.table(
            "settled",
            f"{common_ddl}, view_time bigint, cart_time bigint, event_date date",
        )

    def process(self, input_df: DataFrame) -> DataStreamWriter:
        """Build the query over watermark (`horizon`) rows and the views and cart adds with a session and product id."""
        events_df = input_df.withColumns(
            {"product_id": product_number(), "slice": time_bucket(width=TIME_BUCKET_MS)}
        )
        is_eligible = (
            is_event(PRODUCT_VIEW, CART_ADD)
            & col("sid").isNotNull()
            & col("product_id").isNotNull()
        )
        return for_each_update(
            events_df.filter(is_eligible | col("horizon").isNotNull()), self.write_batch
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Finalize the time buckets closed by the watermark and buffer the remaining events."""
        if not is_new_batch(self.waiting, batch_id):
            return
        with cached(batch_df):
            events_df, closed_buckets = (
                batch_df.filter(col("horizon").isNull()).select(
                    self.waiting.schema.names
                ),
                [],
            )
            watermark_ms, min_bucket = batch_df.agg(
                F.max(unix_millis("horizon")), F.min("slice")
            ).first()
            if watermark_ms is not None:
                first_open_bucket = (watermark_ms - self._within_ms) // TIME_BUCKET_MS
                buckets = list(map(int, self.waiting.partitions))
                closed_buckets = [
                    bucket
                    for bucket in [*buckets, min_bucket]
                    if bucket is not None and bucket < first_open_bucket
                ]
            if closed_buckets:
                buffered_df = self.waiting.read(
                    bucket
                    for bucket in buckets
                    if bucket <= watermark_ms // TIME_BUCKET_MS
                )
                finalized_df = self._match(buffered_df.unionByName(events_df)).filter(
                    col("view_time") < first_open_bucket * TIME_BUCKET_MS
                )
                append_batch(
                    self.settled,
                    finalized_df.withColumn("event_date", utc_date(col("view_time"))),
                    batch_id,
                )
                events_df = events_df.filter(col("slice") >= first_open_bucket)
            append_batch(self.waiting, events_df, batch_id, replacing=closed_buckets)

    def result(self) -> DataFrame:
        """Return finalized views plus buffered views with provisional matches. Call only while the job is stopped."""
        return (
            self.settled.read()
            .drop("event_date")
            .unionByName(self._match(self.waiting.read()))
        )

    def _match(self, events_df: DataFrame) -> DataFrame:
        access_time = col("access_time")
        next_add_time = col("next_add")
        with_add_time_df = events_df.withColumn(
            "add_time", when(is_event(CART_ADD), access_time)
        )
        reverse_order = [-access_time, is_event(PRODUCT_VIEW), "message_id"]
        matched_df = with_running_aggregate(
            with_add_time_df,
            "next_add",
            F.min,
            "add_time",
            keys=[*VISIT_KEY, "product_id"],
            order=reverse_order,
        )
        return matched_df.filter(is_event(PRODUCT_VIEW)).select(
            "topic",
            "message_id",
            *VISIT_KEY,
            "product_id",
            access_time.alias("view_time"),
            when(next_add_time - access_time <= self._within_ms, next_add_time).alias(
                "cart_time"
            ),
        )
