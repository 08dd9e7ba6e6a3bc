"""Date arithmetic on epoch milliseconds. Dates are UTC unless a time zone is given, regardless of session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    dayofyear,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
)

from clickloom.functions.numbers import floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
UTC = "UTC"


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def local_date(epoch_ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to a date in the given time zone."""
    return utc_date(
        epoch_ms
        if zone == UTC
        else unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), zone))
    )


def utc_hour(epoch_ms: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor_div(pmod(epoch_ms, lit(DAY_MS)), HOUR_MS).cast("int")


def week_start(day: Column) -> Column:
    """Return the Sunday on or before `day`."""
    return date_sub(day, dayofweek(day) - 1)


def week_number(day: Column) -> Column:
    """Return the Sunday-based week number. The week containing 1 January is week 1, including its December days."""
    saturday = date_add(week_start(day), 6)
    return (floor_div(dayofyear(saturday) - 1, 7) + 1).cast("int")


def time_bucket(time_column: str = "access_time", width: int = MINUTE_MS) -> Column:
    """Return a timestamp's bucket index, using buckets of `width` milliseconds."""
    return floor_div(col(time_column), width)
