"""Derive first-visit (launch) events, because the tracker often drops or duplicates them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, min_by, struct

from clickloom.functions.events import event_order_key, is_event
from clickloom.schema import LAUNCH, LOCATION_KEY
from clickloom.storage.table import Table


def derive_launch_events(events: DataFrame) -> DataFrame:
    """Derive one launch event per visitor from their first event. `sent_launches` counts those actually sent."""
    return (
        events.groupBy("uid")
        .agg(
            F.min(event_order_key("sid", "platform", *LOCATION_KEY)).alias("first"),
            count_if(is_event(LAUNCH)).alias("sent_launches"),
        )
        .select("uid", lit(LAUNCH).alias("event_name"), "first.*", "sent_launches")
        .drop("row_key")
    )


class VisitorRegistry:
    """A table of known visitor ids at `path`, used to detect new visitors without scanning the event history."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "uid string, first_visit struct<access_time: bigint, ip: string, sid: string, platform: string>"
        self.table = Table(spark, path, schema)

    def remember(self, historical_events: DataFrame) -> None:
        """Register the visitors in historical events without generating launch events."""
        self._add(
            historical_events.select("uid")
            .distinct()
            .withColumn("first_visit", lit(None))
        )

    def welcome(self, events: DataFrame) -> DataFrame:
        """Register the new visitors in parsed log lines and return a launch event from each one's first line.

        The launch is stored in the visitor's row, so an interrupted job can't commit one without the other.
        """
        first_line = min_by(
            struct("access_time", "ip", "sid", "platform"),
            struct("access_time", "line_id"),
        )
        prev_version = self.table.version
        self._add(events.groupBy("uid").agg(first_line.alias("first_visit")))
        return self.table.read_added(prev_version).select(
            "uid", lit(LAUNCH).alias("event_name"), "first_visit.*"
        )

    def _add(self, visitors: DataFrame) -> None:
        self.table.append(visitors.join(self.table.read(), "uid", "left_anti"))
