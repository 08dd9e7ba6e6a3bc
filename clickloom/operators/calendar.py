"""Date spine helpers for reports that include days with no activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, make_interval, sequence


def fill_calendar(df: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Generate a date spine from the earliest to the latest date in `date_col`, at intervals of `step_days`."""
    dates = sequence(
        F.min(date_col), F.max(date_col), make_interval(days=lit(step_days))
    )
    return df.agg(dates.alias("days")).select(explode("days").alias(date_col))


def first_day(events: DataFrame) -> Column:
    """Return the earliest `event_date` as a scalar subquery."""
    return events.agg(F.min("event_date")).scalar()


def last_day(events: DataFrame) -> Column:
    """Return the latest `event_date` as a scalar subquery."""
    return events.agg(F.max("event_date")).scalar()
