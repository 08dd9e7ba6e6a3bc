"""End-to-end nightly pipeline: ingest new log folders into the event store, then load reports into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickloom.functions.calendar import UTC
from clickloom.ingest.merge import newest_wins
from clickloom.plans.daily_reports import run_daily_reports
from clickloom.plans.etl import load_lines
from clickloom.sources.logs import read_log_folders, read_rule_file
from clickloom.storage.event_store import EventStore
from clickloom.storage.warehouse import Warehouse


def run_nightly(
    store: EventStore,
    warehouse: Warehouse,
    log_root: str,
    rule_file: str,
    folder_days: Sequence[str | date],
    zone: str = UTC,
) -> DataFrame:
    """Merge log folders into the store, run the reports for each affected day in `zone`, and return the event counts.

    Resent events overwrite their stored values. Affected days are derived from the input lines, not just from newly
    inserted events, so a retry after a failure between the merge and the reports still covers them all. An invalid day
    or time zone, or a missing folder, raises an error before anything is written.
    """
    lines = read_log_folders(store.spark, log_root, folder_days)
    rules = read_rule_file(store.spark, rule_file)
    summary = load_lines(store, lines, rules, newest_wins, zone)
    print(summary)
    return run_daily_reports(
        store.read(summary.event_days, zone), warehouse, summary.event_days, zone
    )
