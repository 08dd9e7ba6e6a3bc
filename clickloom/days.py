"""Date parsing, date ranges and date filters for batch jobs."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta
from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array

from clickloom.functions.calendar import DAY_MS, UTC
from clickloom.runtime import materialize_and_measure

EPOCH = date(1970, 1, 1)


def parse_day(day: str | date) -> date:
    """Parse a yyyy-MM-dd date. Raise ValueError for any other format or an invalid date."""
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"{day!r} is not a valid yyyy-MM-dd day")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a valid yyyy-MM-dd day: {error}") from None


def parse_zone(zone: str) -> str:
    """Validate a time zone name, such as Asia/Shanghai. Raise ValueError if it is unknown."""
    if zone != UTC and zone not in available_timezones():
        raise ValueError(f"{zone!r} is not a known time zone")
    return zone


def day_range(first_day: str | date, last_day: str | date | None = None) -> list[date]:
    """Return the days from `first_day` to `last_day` inclusive, or only `first_day` if `last_day` is omitted."""
    start = parse_day(first_day)
    end = start if last_day is None else parse_day(last_day)
    if end < start:
        raise ValueError(f"the last day {end} lies before the first day {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def collect_distinct_days(df: DataFrame, column: str = "event_date") -> list[date]:
    """Collect the sorted distinct days in `column`. The result is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def materialize_with_days(df: DataFrame) -> tuple[DataFrame, list[date]]:
    """Materialize `df` and return it with its sorted distinct event dates, without a second scan."""
    materialized, metrics = materialize_and_measure(
        df, days=sort_array(collect_set("event_date"))
    )
    return materialized, metrics["days"]


def filter_by_days(
    events: DataFrame, days: Iterable[date], zone: str = UTC
) -> DataFrame:
    """Return the events whose `event_date`, a local date in `zone`, is in `days`.

    The filter allows partition pruning on `event_date`, or otherwise row group pruning on `access_time`.
    """
    days = sorted(days)
    margin = 0 if zone == UTC else 1
    if not days:
        return events.filter(lit(False))
    start = ((days[0] - EPOCH).days - margin) * DAY_MS
    end = ((days[-1] - EPOCH).days + 1 + margin) * DAY_MS
    return events.filter(
        col("event_date").isin(days) & col("access_time").between(start, end - 1)
    )
