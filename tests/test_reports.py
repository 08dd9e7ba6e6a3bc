"""Test daily report metric definitions against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, to_date

from clickloom.days import day_range, parse_day
from clickloom.functions.calendar import DAY_MS, utc_date, week_number
from clickloom.functions.numbers import rounded_ratio
from clickloom.reports import products, sessions, traffic
from tests.support import (
    MONDAY_MS,
    make_event,
    make_events_df,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def two_cities(spark):
    """Return events where session s1 has one event in each of two cities, on different platforms."""
    return make_events_df(
        spark,
        [
            make_event(MONDAY_MS, "u1", "e_l", sid="s1"),
            make_event(
                MONDAY_MS + 3_999, "u1", "e_pv", sid="s1", platform="ios", city="Y"
            ),
            make_event(MONDAY_MS + 10_000, "u1", "e_bp", sid="s2"),
            make_event(MONDAY_MS + 20_000, "u2", "e_l", sid="s3"),
            make_event(MONDAY_MS + 24_000, "u2", "e_l", sid="s3"),
        ],
    )


def select_platform_totals(report_df):
    return report_df.filter(col("platform") == "all").drop("event_date", "platform")


def test_session_durations_are_truncated_and_steps_exclude_launches(two_cities):
    assert collect_sorted_rows(
        select_platform_totals(sessions.session_metrics(two_cities))
    ) == [("s1", 3, 1), ("s2", 0, 1), ("s3", 4, 0)]


def test_new_users_count_launch_events_and_session_length_truncates_to_whole_pages(
    two_cities,
):
    assert collect_sorted_rows(
        select_platform_totals(traffic.user_stats(two_cities))
    ) == [(2, 3, 3, 0)]


def test_bounces_are_computed_separately_per_location_level(two_cities):
    assert collect_sorted_rows(
        traffic.location_flow(two_cities).drop("event_date", "country")
    ) == [
        ("P", "X", 3, 2, 1, 3, 2),
        ("P", "Y", 0, 1, 1, 1, 1),
        ("P", "all", 3, 2, 2, 3, 1),
        ("all", "all", 3, 2, 2, 3, 1),
    ]


def test_sessions_split_at_midnight(spark):
    events_df = make_events_df(
        spark, [make_event(MONDAY_MS - 1), make_event(MONDAY_MS)]
    )
    metrics_df = sessions.session_metrics(events_df).filter(col("platform") == "all")
    assert collect_sorted_rows(metrics_df, "event_date", "visit_steps") == [
        (date(2025, 1, 5), 1),
        (date(2025, 1, 6), 1),
    ]


def test_histogram_bucket_bounds_are_inclusive(spark):
    seconds = [
        0,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        86_399,
    ]
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 9_999] + [0] * 6
    rows = [(date(2025, 1, 6), "pc", *session) for session in zip(seconds, steps)]
    schema = (
        "event_date date, platform string, visit_seconds bigint, visit_steps bigint"
    )
    counts = sessions.count_sessions_by_bucket(make_df(spark, rows, schema)).first()
    assert counts.session_count == 18
    assert {
        bucket: counts[bucket] for bucket in sessions.HISTOGRAM_BUCKETS
    } == dict.fromkeys(sessions.HISTOGRAM_BUCKETS, 2)


def test_ratios_round_half_up(spark):
    cases = [
        (1, 8, 0.13),
        (3, 40, 0.08),
        (29, 200, 0.15),
        (0, 7, 0.0),
        (2, 3, 0.67),
        (7, 7, 1.0),
    ]
    ratios_df = make_df(spark, cases, "part bigint, whole bigint").select(
        "*", rounded_ratio(col("part"), col("whole"))
    )
    assert collect_sorted_rows(ratios_df) == sorted(cases)


def test_top_products_break_ties_by_lower_product_id(spark):
    views = [
        ("20", "Y"),
        ("20", "X"),
        ("020", "X"),
        ("10", "all"),
        ("9", ""),
        ("100", "X"),
        ("x", "X"),
        (" 1", "X"),
    ]
    events_df = make_events_df(
        spark,
        [
            make_event(event_name="e_bp", product_id=product, city=city)
            for product, city in views
        ],
    )
    top_products = collect_sorted_rows(
        products.area_top_products(events_df),
        "product_id",
        "browser_product_count",
        "city_infos",
    )
    assert top_products == [(9, 1, ""), (10, 1, "(all)"), (20, 3, "X,Y")]


def test_weeks_start_on_sunday_and_week_one_contains_january_first(spark):
    expected_weeks = {
        "2019-04-25": 17,
        "2019-04-28": 18,
        "2019-12-29": 1,
        "2021-01-01": 1,
        "2022-12-31": 53,
        "2024-01-07": 2,
    }
    days_df = make_df(spark, [(day,) for day in expected_weeks], "day string")
    assert (
        dict(collect_sorted_rows(days_df.select("day", week_number(to_date("day")))))
        == expected_weeks
    )


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    expected_dates = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        DAY_MS - 1: date(1970, 1, 1),
    }
    times_df = make_df(spark, [(time,) for time in expected_dates], "time bigint")
    assert (
        dict(collect_sorted_rows(times_df.select("time", utc_date(col("time")))))
        == expected_dates
    )


@pytest.mark.parametrize(
    "day",
    [
        "2023-02-29",
        "1900-02-29",
        "0000-01-01",
        "2024-1-05",
        "20240105",
        "2024-01-05\n",
        "",
    ],
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        parse_day(day)


def test_day_range_is_inclusive_and_rejects_end_before_start():
    assert day_range("2024-02-28", "2024-03-01") == [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    with pytest.raises(ValueError, match="before"):
        day_range("2024-03-01", "2024-02-28")
