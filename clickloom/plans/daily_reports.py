"""Jobs that compute reports from the event store's `events` and load them into the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from clickloom.console import print_rows
from clickloom.days import materialize_with_days, filter_by_days, parse_day
from clickloom.functions.calendar import UTC
from clickloom.reports import products, sessions, traffic
from clickloom.runtime import run_concurrently, materialize_and_measure
from clickloom.schema import ALL
from clickloom.storage import star
from clickloom.storage.warehouse import Warehouse

DAILY_REPORTS = {
    star.SESSION_SHARES: sessions.session_shares,
    star.USER_STATS: traffic.user_stats,
    star.DEVICE_LOCATION_STATS: traffic.device_location_stats,
    star.TOP_PRODUCTS: products.area_top_products,
}
# These reports use the event count to choose the number of partitions for their distinct counts.
_REPORTS_USING_EVENT_COUNT = (star.USER_STATS, star.DEVICE_LOCATION_STATS)


def load_reports(
    events: DataFrame,
    warehouse: Warehouse,
    days: Iterable[str | date] | None,
    facts: Sequence[star.Fact],
    zone: str = UTC,
    event_count: int | None = None,
) -> None:
    """Compute the reports for the given fact tables and overwrite `days` in each, leaving other days unchanged.

    If `days` is None, every day with a report row is overwritten. `zone` is the time zone of `event_date`.
    `event_count` is the number of events on those days; pass it, if known, so the reports can skip counting them.
    """
    if days is not None:
        days = [parse_day(day) for day in days]
        events = filter_by_days(events, days, zone)

    def compute_report(fact: star.Fact) -> tuple[DataFrame, list[date]]:
        report_kwargs = (
            {"event_count": event_count} if fact in _REPORTS_USING_EVENT_COUNT else {}
        )
        return materialize_with_days(DAILY_REPORTS[fact](events, **report_kwargs))

    results = run_concurrently(warehouse.spark, compute_report, facts)
    all_report_days = {day for _, report_days in results for day in report_days}
    fact_rows = warehouse.attach_ids(
        {fact: report for fact, (report, _) in zip(facts, results)}, all_report_days
    )
    warehouse.replace_days(fact_rows, all_report_days if days is None else days)


def run_daily_reports(
    events: DataFrame, warehouse: Warehouse, days: Iterable[str | date], zone=UTC
) -> DataFrame:
    """Load the four daily warehouse reports, then print and return the event counts."""
    days = [parse_day(day) for day in days]
    daily_total = when(
        (col("platform") == ALL) & (col("event_name") == ALL), col("event_count")
    )
    counts, metrics = materialize_and_measure(
        traffic.event_counts(filter_by_days(events, days, zone)),
        events=zeroifnull(F.sum(daily_total)),
    )
    load_reports(events, warehouse, days, list(DAILY_REPORTS), zone, metrics["events"])
    print_rows(counts.orderBy(counts.columns))
    return counts


def backfill_flow(events: DataFrame, warehouse: Warehouse) -> None:
    """Recompute the live traffic totals from complete days of events and upsert them, e.g. after an outage."""
    warehouse.upsert(
        star.LOCATION_FLOW, *materialize_with_days(traffic.location_flow(events))
    )
