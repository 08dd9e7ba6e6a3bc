"""Visitor location history as validity intervals (SCD Type 2), corrected when late or resent events arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from clickloom.functions.calendar import utc_date
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_neighbours, with_running_aggregate
from clickloom.operators.skew import SkewProfile
from clickloom.runtime import materialize
from clickloom.schema import LOCATION_KEY
from clickloom.storage.event_store import EventStore
from clickloom.storage.table import Table

_STAY_SCHEMA = """
    uid string, stay_no bigint, country string, province string, city string, valid_from bigint, valid_to bigint,
    event_count bigint, first_event string, start_date date"""
_ORDER_COLUMNS = ("access_time", "event_name")


class LocationHistory:
    """A table of stays under `root`. A stay is a visitor's consecutive events from one location, ignoring time gaps."""

    def __init__(self, spark: SparkSession, root: str):
        self.stays = Table(
            spark, f"{root}/stays", _STAY_SCHEMA, partition_by="start_date"
        )

    def read(self) -> DataFrame:
        """Return all stays, numbered per visitor. Each is valid from its first event until the next stay, if any."""
        return self.stays.read().drop("first_event", "start_date")

    def catch_up(self, store: EventStore) -> None:
        """Apply all event store changes since the last call in a single commit.

        Only visitors with a new or updated event are reprocessed, starting from the stay that the event could
        extend. Their later stays are recomputed from the store, which can split, shift or merge them.
        """
        synced_version = self.stays.notes.get("store_version", 0)
        version = store.events.version
        if synced_version == version:
            return
        if not synced_version:
            self.stays.append(
                _build_stays(store.read().withColumn("earlier_stays", lit(0))),
                store_version=version,
            )
            return

        changes = store.events.read_added(synced_version).filter(
            col("last_load") > synced_version
        )
        first_changes = Lookup(
            changes.groupBy("uid").agg(
                F.min(struct(*_ORDER_COLUMNS)).alias("first_change")
            )
        )
        stay_start = struct(
            col("valid_from").alias("access_time"),
            col("first_event").alias("event_name"),
        )
        is_earlier = col("stay_no").isNotNull() & (stay_start < col("first_change"))
        resume_at = coalesce(F.max(when(is_earlier, stay_start)), "first_change").alias(
            "resume_at"
        )
        earlier_stays = zeroifnull(F.max(when(is_earlier, col("stay_no") - 1))).alias(
            "earlier_stays"
        )
        joined = first_changes.join(self.stays.read(), ["uid"]).unionByName(
            first_changes.table, allowMissingColumns=True
        )
        resume_points = Lookup(
            joined.groupBy("uid", "first_change").agg(resume_at, earlier_stays),
            first_day=F.min(utc_date(col("resume_at.access_time"))),
        )
        first_day = str(resume_points.measured["first_day"] or date.max)
        events = resume_points.join(
            store.read(day for day in store.events.partitions if day >= first_day),
            ["uid"],
        )
        days = [day for day in self.stays.partitions if day >= first_day]
        existing_stays = resume_points.join(self.stays.read(days), ["uid"], "left")
        unchanged = existing_stays.filter(
            col("stay_no") <= coalesce("earlier_stays", "stay_no")
        )
        affected = events.filter(struct(*_ORDER_COLUMNS) >= col("resume_at"))
        rebuilt = _build_stays(
            materialize(
                affected.select("uid", *_ORDER_COLUMNS, *LOCATION_KEY, "earlier_stays")
            )
        )
        self.stays.replace(
            rebuilt.unionByName(unchanged.select(rebuilt.columns)),
            days,
            store_version=version,
        )


def _build_stays(events: DataFrame) -> DataFrame:
    """Build stays from events, offsetting each visitor's stay numbers by `earlier_stays`.

    The input is scanned up to three times, so materialize it first if it is expensive. Non-skewed visitors need one
    shuffle for both windows and the aggregation. Only skewed ones, whose slices take extra passes, are materialized.
    """
    locations = events.select(
        "uid", *_ORDER_COLUMNS, struct(*LOCATION_KEY).alias("place"), "earlier_stays"
    )
    skew = SkewProfile(locations, ["uid"])
    non_skewed = skew.part(heavy=False)
    skewed = skew.part(heavy=True)
    return skew.split(
        locations,
        lambda df: _aggregate_stays(_flag_location_changes(df, non_skewed), non_skewed),
        lambda df: _aggregate_stays(
            materialize(_flag_location_changes(materialize(df), skewed)), skewed
        ),
    )


def _flag_location_changes(events: DataFrame, skew: SkewProfile) -> DataFrame:
    """Add `moves` (1 if the event starts a new stay) and `next_time` (the time of the visitor's next event)."""
    windowed = with_neighbours(
        events, ["uid"], ["place", "access_time"], _ORDER_COLUMNS, skew
    )
    change_flag = (
        (~col("place").eqNullSafe(col("previous.place"))).cast("int").alias("moves")
    )
    return windowed.select(
        *events.columns, change_flag, col("next.access_time").alias("next_time")
    )


def _aggregate_stays(flagged: DataFrame, skew: SkewProfile) -> DataFrame:
    numbered = with_running_aggregate(
        flagged,
        "stay_no",
        F.sum,
        "moves",
        keys=["uid"],
        order=_ORDER_COLUMNS,
        skew=skew,
    )
    first_event = F.min(struct(*_ORDER_COLUMNS))
    has_end = count("next_time") == count("*")
    stay_no = (col("earlier_stays") + col("stay_no")).alias("stay_no")
    return (
        numbered.select("*", "place.*")
        .groupBy("uid", stay_no, *LOCATION_KEY)
        .agg(
            first_event["access_time"].alias("valid_from"),
            when(has_end, F.max("next_time")).alias("valid_to"),
            count("*").alias("event_count"),
            first_event["event_name"].alias("first_event"),
            utc_date(first_event["access_time"]).alias("start_date"),
        )
    )
