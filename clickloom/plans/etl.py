"""ETL jobs that write to the event store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    monotonically_increasing_id,
    sort_array,
    when,
)

from clickloom.days import parse_zone
from clickloom.functions.calendar import UTC, local_date
from clickloom.ingest.audit import line_count_aggregates
from clickloom.ingest.geo import Geolocator, audit_rules
from clickloom.ingest.merge import ConflictResolver, greatest_wins, storable_events
from clickloom.ingest.parse import accepted_events, parse_lines, rejected_lines
from clickloom.runtime import run_concurrently, materialize_and_measure
from clickloom.schema import LOCATION_KEY
from clickloom.sources.logs import read_log_folders, read_rule_file
from clickloom.storage.event_store import EventStore


@dataclass(frozen=True)
class LoadSummary:
    """Input statistics for a load.

    Filtered, invalid and accepted records sum to `input_records`. `event_days` are in the load's time zone.
    """

    input_records: int
    filtered_records: int
    invalid_records: int
    accepted_records: int
    invalid_rules: int
    overlapping_rules: int
    event_days: list[date]

    def __str__(self) -> str:
        return (
            f"{self.input_records} lines read: {self.filtered_records} filtered, {self.invalid_records} invalid, "
            f"{self.accepted_records} accepted for {len(self.event_days)} event days; "
            f"{self.invalid_rules} invalid and {self.overlapping_rules} overlapping address rules"
        )


def load_log_folders(
    store: EventStore,
    log_root: str,
    rule_file: str,
    days: Sequence[str | date],
    resolver: ConflictResolver = greatest_wins,
) -> LoadSummary:
    """Run the daily load: apply `load_lines` to the `log_root/yyyy/MM/dd` folders for the given days.

    An invalid day or a missing folder raises an error before anything is written.
    """
    lines = read_log_folders(store.spark, log_root, days)
    return load_lines(store, lines, read_rule_file(store.spark, rule_file), resolver)


def load_lines(
    store: EventStore,
    lines: DataFrame,
    rule_lines: DataFrame,
    resolver: ConflictResolver = greatest_wins,
    zone: str = UTC,
) -> LoadSummary:
    """Parse log lines (`log_date`, `line`), quarantine the rejected ones and merge the rest into the store.

    `lines` must cover complete log folders and is parsed only once. The load is idempotent: a rerun, even after an
    interruption, produces the same events and quarantine.
    """
    steps = (
        partial(_parse_and_materialize, lines, parse_zone(zone)),
        partial(Geolocator, rule_lines),
        partial(_record_rule_findings, store, rule_lines),
    )
    (parsed, metrics), geolocator, rule_metrics = run_concurrently(
        store.spark, call, steps
    )
    folder_days = metrics.pop("folders")
    utc_days = metrics.pop("utc_days")
    steps = (
        partial(store.quarantine.replace, rejected_lines(parsed), folder_days),
        partial(storable_events, accepted_events(parsed), geolocator),
    )
    _, events = run_concurrently(store.spark, call, steps)
    store.merge(events, utc_days, resolver)
    return LoadSummary(**metrics, **rule_metrics)


def refresh_event_locations(
    events: DataFrame, geolocator: Geolocator, target_store: EventStore
) -> DataFrame:
    """Geolocate all events again, write them to the empty `target_store`, and return those whose location changed."""
    old_columns = {f"old_{level}": col(level) for level in LOCATION_KEY}
    updated = geolocator.locate(events.withColumns(old_columns))
    target_store.import_history(updated)
    return updated.filter(array(*old_columns) != array(*LOCATION_KEY)).select(
        "row_key", *old_columns, *LOCATION_KEY
    )


def _parse_and_materialize(lines: DataFrame, zone: str) -> tuple[DataFrame, dict]:
    """Parse and materialize the lines, and return them with their record counts and days.

    A unique `line_id` allows identical lines to be distributed across tasks.
    """
    is_rejected = col("reject_reason").isNotNull()
    parsed = parse_lines(
        lines.select("log_date", "line", monotonically_increasing_id().alias("line_id"))
    )
    return materialize_and_measure(
        parsed.withColumn("line", when(is_rejected, col("line"))).drop("params"),
        folders=collect_set("log_date"),
        utc_days=collect_set(when(~is_rejected, col("event_date"))),
        event_days=sort_array(
            collect_set(when(~is_rejected, local_date(col("access_time"), zone)))
        ),
        **line_count_aggregates(),
    )


def _record_rule_findings(store: EventStore, rule_lines: DataFrame) -> dict[str, int]:
    observation = Observation()
    is_overlap = col("status") == "overlap"
    counts = [
        count_if(~is_overlap).alias("invalid_rules"),
        count_if(is_overlap).alias("overlapping_rules"),
    ]
    findings = audit_rules(rule_lines).filter(col("status") != "ok")
    store.rule_findings.replace(findings.observe(observation, *counts), rebalance=False)
    return observation.get
