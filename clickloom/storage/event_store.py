"""The event store: one row per timestamp, visitor and event name, partitioned by UTC event date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from clickloom.days import filter_by_days, parse_day, parse_zone
from clickloom.functions.calendar import UTC, local_date
from clickloom.ingest.merge import (
    ConflictResolver,
    greatest_wins,
    upsert_events,
    with_key_hash,
)
from clickloom.operators.lookup import Lookup
from clickloom.schema import EVENT_SCHEMA
from clickloom.storage.table import Table


class EventStore:
    """Manages the `events`, `quarantine` (rejected lines) and latest `rule_findings` tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events = Table(
            spark, f"{root}/events", EVENT_SCHEMA, partition_by="event_date"
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            "log_date date, line string, reject_reason string",
            partition_by="log_date",
        )
        self.rule_findings = Table(
            spark, f"{root}/rule_findings", "line string, status string"
        )

    def read(
        self, days: Iterable[str | date] | None = None, zone: str = UTC
    ) -> DataFrame:
        """Read events for `days` (all by default). Both `days` and the returned `event_date` are local to `zone`.

        Only the partitions for those days are scanned, plus adjacent days for non-UTC time zones.
        """
        days = None if days is None else [parse_day(day) for day in days]
        if parse_zone(zone) == UTC:
            return self.events.read(days)
        partition_days = days and {
            day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
        }
        events = self.events.read(partition_days).withColumn(
            "event_date", local_date(col("access_time"), zone)
        )
        return events if days is None else filter_by_days(events, days, zone)

    def import_history(self, events: DataFrame) -> None:
        """Backfill an empty store with historical events, filling missing columns with nulls."""
        if self.events.version:
            raise ValueError("history can only be imported into an empty event store")
        missing_cols = {
            name: lit(None)
            for name in self.events.schema.names
            if name not in events.columns
        }
        self.events.append(
            _with_next_load_number(events.withColumns(missing_cols), self.events)
        )

    def merge(
        self,
        events: DataFrame,
        days: Iterable[date],
        resolver: ConflictResolver = greatest_wins,
    ) -> None:
        """Atomically upsert `events`, which must have unique keys and fall on the given UTC `days`.

        Late-arriving events are appended to their date partition. Only files containing a matching key are
        rewritten: matched events are merged, and the remaining rows are copied unchanged.
        """
        days = set(days)
        self.events.update(
            lambda table: _upsert_events(
                table, _with_next_load_number(events, table), days, resolver
            )
        )


def _with_next_load_number(events: DataFrame, table: Table) -> DataFrame:
    load_no = lit(table.version + 1)
    return events.withColumns({"first_load": load_no, "last_load": load_no})


def _upsert_events(
    table: Table, events: DataFrame, days: set[date], resolver: ConflictResolver
) -> None:
    existing_days = set(map(parse_day, table.partitions)) & days
    if not existing_days:
        table.append(events)
        return

    join_keys, events = ["event_date", "key_hash"], with_key_hash(events)
    existing = with_key_hash(table.read(existing_days, with_file=True))
    matched_keys = existing.select(*join_keys, "file").join(
        filter_by_days(events, existing_days), join_keys, "left_semi"
    )
    match_lookup = Lookup(matched_keys, files=collect_set("file"))
    existing = existing.filter(col("file").isin(match_lookup.measured["files"])).drop(
        "file"
    )
    unchanged, inserts = (
        match_lookup.join(df, join_keys, "left_anti").drop("key_hash")
        for df in (existing, events)
    )
    matched, updates = (
        match_lookup.join(df, join_keys, "left_semi")
        for df in (existing, filter_by_days(events, existing_days))
    )
    changes = inserts.unionByName(upsert_events(matched, updates, resolver)).hint(
        "rebalance", "event_date"
    )
    table.append(
        unchanged.unionByName(changes),
        retiring=match_lookup.measured["files"],
        rebalance=False,
    )
