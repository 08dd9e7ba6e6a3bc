"""Tests that sketch estimates stay within their error bounds at cardinalities too high to retain every ID."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from clickloom.functions.calendar import DAY_MS, utc_date
from clickloom.reports.sessions import session_metrics
from clickloom.reports.traffic import BY_LOCATION, location_flow
from clickloom.sketches import estimates
from clickloom.sources.tables import read_events
from tests.support import MONDAY_MS, collect_sorted_rows

DAILY_VISITORS, DAILY_SHIFT = 100_000, 10_000
DAY_OFFSETS = (0, 1, 6, 7, 30)


@pytest.fixture
def crowd(spark):
    """Generate 100,000 visitors per day with two events each, replacing 10,000 visitors every day."""
    visits_df = spark.range(DAILY_VISITORS).withColumn(
        "day", explode(lit(list(DAY_OFFSETS)).cast("array<bigint>"))
    )
    visitor_id = (col("id") + col("day") * DAILY_SHIFT).cast("string")
    access_time = MONDAY_MS + col("day") * DAY_MS + col("step") * col("id") * 100
    constants = {
        "event_name": "e_pv",
        "platform": "pc",
        "country": "C",
        "province": "P",
        "city": "X",
    }
    return visits_df.withColumn("step", explode(lit([0, 1]))).withColumns(
        {
            "uid": visitor_id,
            "sid": visitor_id,
            "access_time": access_time,
            "event_date": utc_date(access_time),
        }
        | {name: lit(value) for name, value in constants.items()}
    )


def get_day_offset(day):
    return (day - date(2025, 1, 6)).days


def is_close(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_visitor_estimates_match_exact_aggregates_within_tolerance(
    spark, crowd, awkward_data
):
    events_df = read_events(spark, awkward_data).unionByName(
        crowd, allowMissingColumns=True
    )
    exact = collect_sorted_rows(
        location_flow(events_df), *BY_LOCATION.keys, "pv", "uv", "sn"
    )
    estimated = collect_sorted_rows(estimates.estimate_location_visitors(events_df))
    assert [row[:5] for row in estimated] == [row[:5] for row in exact]
    assert all(
        is_close(actual[5], expected[5]) and is_close(actual[6], expected[6])
        for actual, expected in zip(estimated, exact)
    )


def test_reach_counts_distinct_visitors_per_window_after_incremental_updates(
    spark, tmp_path, crowd
):
    store = estimates.ReachSketchStore(spark, str(tmp_path))
    store.update(crowd.filter("day <= 6"))
    store.update(crowd.filter("day >= 6"))
    windows = store.trailing_reach().collect()
    assert len(windows) == 3 * len(DAY_OFFSETS)
    for window in windows:
        days = [
            day
            for day in DAY_OFFSETS
            if 0 <= get_day_offset(window.event_date) - day < window.window_days
        ]
        visitors = set().union(
            *(
                range(day * DAILY_SHIFT, day * DAILY_SHIFT + DAILY_VISITORS)
                for day in days
            )
        )
        assert window.event_count == 2 * DAILY_VISITORS * len(days)
        assert is_close(window.reach_estimate, len(visitors))


def test_day_overlap_error_is_within_two_percent_of_union_size(crowd):
    pairs = collect_sorted_rows(estimates.approx_day_overlap(crowd))
    assert len(pairs) == 10
    for first_day, second_day, estimate in pairs:
        exact_overlap = max(
            DAILY_VISITORS - (second_day - first_day).days * DAILY_SHIFT, 0
        )
        assert abs(estimate - exact_overlap) <= 0.02 * (
            2 * DAILY_VISITORS - exact_overlap
        )


def test_session_quantile_rank_error_is_within_half_a_percent(crowd):
    quantiles = (
        estimates.estimate_session_quantiles(crowd.filter("day = 0"))
        .filter("platform = 'all'")
        .collect()
    )
    assert len(quantiles) == 10
    for row in quantiles:
        # Durations are uniformly distributed over 10,000 seconds, and every session has two steps.
        expected = (
            pytest.approx(100 * row.percent_no, abs=50)
            if row.measure == "visit_seconds"
            else 2
        )
        assert (row.session_count, row.estimate) == (DAILY_VISITORS, expected)


def test_small_group_quantiles_are_observed_values_at_expected_rank(
    spark, awkward_data
):
    events_df = read_events(spark, awkward_data)
    values_by_group = defaultdict(list)
    for session in session_metrics(events_df).collect():
        for measure in ("visit_seconds", "visit_steps"):
            values_by_group[session.event_date, session.platform, measure].append(
                session[measure]
            )
    quantiles = estimates.estimate_session_quantiles(events_df).collect()
    assert len(quantiles) == 5 * len(values_by_group)
    for row in quantiles:
        sorted_values = sorted(
            values_by_group[row.event_date, row.platform, row.measure]
        )
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, start=1)
            if value == row.estimate
        ]
        assert row.session_count == len(sorted_values)
        assert any(
            abs(rank - len(sorted_values) * row.percent_no / 100) <= 1 for rank in ranks
        )
