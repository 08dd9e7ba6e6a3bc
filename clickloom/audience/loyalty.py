"""Active user, retention and growth metrics by day and week.

Each job first deduplicates events to one row per visitor and day or week. Per-visitor window partitions are then
bounded by the number of calendar days, regardless of the visitor's traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from clickloom.functions.calendar import week_start
from clickloom.operators.calendar import fill_calendar, last_day
from clickloom.runtime import materialize

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU, trailing 30-day MAU and stickiness (`dau / mau`) per calendar day.

    To avoid double counting, each active day represents a visitor only until their next active day.
    """
    max_days = max(TRAILING_DAYS.values())
    next_active_day = lead("event_date").over(
        Window.partitionBy("uid").orderBy("event_date")
    )
    intervals = materialize(
        _distinct_visitor_days(events)
        .select(
            "event_date",
            least(datediff(next_active_day, "event_date"), lit(max_days)).alias("days"),
        )
        .groupBy("event_date", "days")
        .count()
    )
    counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("count"))).alias(name)
                for name, days in TRAILING_DAYS.items()
            )
        )
    )
    return (
        fill_calendar(intervals, "event_date")
        .join(counts, "event_date", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Count the visitors of each daily cohort who are active exactly `day_offset` days later, up to the last day."""
    cohort_activity = materialize(
        _distinct_visitor_days(events)
        .withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("uid")))
        .groupBy("cohort_date", "event_date")
        .agg(count("*").alias("retained_users"))
    )
    cohort_grid = (
        cohort_activity.filter(col("event_date") == col("cohort_date"))
        .select(
            "cohort_date",
            col("retained_users").alias("cohort_size"),
            last_day(cohort_activity).alias("last_day"),
        )
        .withColumn("event_date", explode(sequence("cohort_date", "last_day")))
    )
    return (
        cohort_grid.join(cohort_activity, ["cohort_date", "event_date"], "left")
        .fillna(0)
        .select(
            "cohort_date",
            datediff("event_date", "cohort_date").alias("day_offset"),
            "cohort_size",
            "retained_users",
            (col("retained_users") / col("cohort_size")).alias("retention"),
        )
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count each week's new, retained and resurrected visitors, and those who lapsed since the previous week."""
    prev_active_week = lag("week_start").over(
        Window.partitionBy("uid").orderBy("week_start")
    )
    gap_days = col("days_away")
    weekly_counts = materialize(
        events.select("uid", week_start(col("event_date")).alias("week_start"))
        .distinct()
        .withColumn("days_away", datediff("week_start", prev_active_week))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == 7).alias("retained_users"),
            count_if(gap_days > 7).alias("resurrected_users"),
        )
    )
    prev_week = weekly_counts.select(
        date_add("week_start", 7).alias("week_start"),
        col("active_users").alias("before"),
    )
    return (
        fill_calendar(weekly_counts, "week_start", step_days=7)
        .join(weekly_counts, "week_start", "left")
        .join(prev_week, "week_start", "left")
        .fillna(0)
        .select(
            *weekly_counts.columns,
            (col("before") - col("retained_users")).alias("lapsed_users"),
        )
    )


def _distinct_visitor_days(events: DataFrame) -> DataFrame:
    return events.select("uid", "event_date").distinct()
