"""Tests for query boundary conditions and tie-breaking, using small inputs and hand-computed expected values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from clickloom.catalog import named_queries
from clickloom.functions.calendar import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support import (
    MONDAY_MS,
    assert_same_rows,
    make_event,
    millis_to_datetime,
    make_log_line,
    write_tables,
)

HOME_URL = "https://shop.example/"


def day(offset: int = 0) -> date:
    return date(2025, 1, 6) + timedelta(days=offset)


def make_event_on_day(
    offset: int, uid: str = "u1", event_name: str = "e_pv", **fields
) -> dict:
    """Build an event at midnight, `offset` days after the reference Monday."""
    return make_event(MONDAY_MS + offset * DAY_MS, uid, event_name, **fields)


def make_visit(sid: str | None, *steps: str, uid: str = "u1", **fields) -> list[dict]:
    """Build a visit's events one second apart. Each step is an event name or a page view URL."""
    step_fields = (
        {"event_name": step} if step.startswith("e_") else {"url": step}
        for step in steps
    )
    return [
        make_event(MONDAY_MS + 1000 * i, uid, sid=sid, **step, **fields)
        for i, step in enumerate(step_fields)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    """Run a named query on the given tables and compare its result, optionally filtered by `where`, to expected rows."""

    def assert_query_result(query_name, expected, where="true", **tables):
        write_tables(tmp_path, tables)
        assert_same_rows(
            named_queries()[query_name](spark, str(tmp_path)).filter(where), expected
        )

    return assert_query_result


def test_session_spanning_two_cities_bounces_at_city_but_not_province_level(expect):
    events = [
        make_event(),
        make_event(MONDAY_MS + 1, "u2", "e_s", city="all"),
        make_event(MONDAY_MS + DAY_MS - 1, sid=None, platform=None),
    ]
    aggregates = [
        *((platform, "P", "(all)", 1, 1, 1) for platform in ("pc", "all")),
        *((platform, "P", "X", 1, 1, 1) for platform in ("pc", "unknown")),
        ("all", "P", "X", 1, 2, 2),
        *(("pc", province, "all", 2, 1, 0) for province in ("P", "all")),
        *(("unknown", province, "all", 1, 1, 1) for province in ("P", "all")),
        *(("all", province, "all", 2, 2, 1) for province in ("P", "all")),
    ]
    expect(
        "stats_device_location",
        [(day(), platform, "C", *rest) for platform, *rest in aggregates],
        event_log=events,
    )


def test_event_is_counted_in_four_daily_grouping_sets(expect):
    events = [
        make_event(),
        make_event(MONDAY_MS + DAY_MS - 1, event_name="all"),
        make_event_on_day(1, event_name="E_PV", platform=None),
    ]
    counts = {"e_pv": 1, "(all)": 1, "all": 2}
    monday_rows = [
        (day(), platform, *name_and_count)
        for platform in ("pc", "all")
        for name_and_count in counts.items()
    ]
    tuesday_rows = [
        (day(1), platform, name, 1)
        for platform in ("unknown", "all")
        for name in ("E_PV", "all")
    ]
    expect("event_counts", monday_rows + tuesday_rows, event_log=events)


def test_launch_is_derived_from_first_event_even_when_tied_with_logged_launch(expect):
    events = [
        make_event(MONDAY_MS + 1, event_name="e_l"),
        make_event(sid=None, city="First"),
        make_event(event_name="e_l"),
        make_event_on_day(0, "u2"),
    ]
    expected = [
        ("u1", "e_l", MONDAY_MS, None, "pc", "C", "P", "First", 2),
        ("u2", "e_l", MONDAY_MS, "s1", "pc", *"CPX", 0),
    ]
    expect("derive_launch_events", expected, event_log=events)


def test_province_city_list_is_sorted_by_code_point(expect):
    views = [
        ("007", "a"),
        ("7", "a"),
        ("7", "Z"),
        ("7", ""),
        (" 7", "Z"),
        ("7" * 19, "Z"),
    ]
    events = [
        make_event(event_name="e_bp", product_id=product_id, city=city)
        for product_id, city in views
    ]
    city_rows = [
        ("a", 7, 2, "a"),
        ("Z", 7, 1, "Z"),
        ("", 7, 1, ""),
        ("all", 7, 4, ",Z,a"),
    ]
    expect(
        "regional_product_views",
        [(day(), "C", "P", *city) for city in city_rows],
        event_log=events,
    )


def test_week_starts_on_sunday_and_spans_year_boundary(expect):
    events = [
        make_event_on_day(-9, event_name="e_l"),
        make_event_on_day(-8),
        make_event_on_day(-6, event_name="e_bp"),
        make_event_on_day(-5, sid=None),
    ]
    periods = [("week", day(-15), 1, 1, 1, 0), ("week", day(-8), 1, 0, 2, 1)]
    for grain, month in (("month", 12), ("season", 10), ("year", 1)):
        periods += [
            (grain, date(2024, month, 1), 1, 1, 1, 2),
            (grain, date(2025, 1, 1), 1, 0, 1, 1),
        ]
    expected = [
        (grain, start, platform, *metrics)
        for grain, start, *metrics in periods
        for platform in ("pc", "all")
    ]
    expect("period_user_stats", expected, event_log=events)


def test_browser_distinct_counts_are_non_additive(expect):
    events = [
        make_event(browser_name="all"),
        make_event(event_name="e_s", browser_name="B", sid=None),
    ]
    browsers = {"(all)": (1, 1, 1), "B": (1, 1, 0), "all": (1, 2, 1)}
    expected = [
        (day(), name, os_name, *metrics)
        for name, metrics in browsers.items()
        for os_name in ("unknown", "all")
    ]
    expect("browser_os_stats", expected, event_log=events)


def test_sessionization_does_not_split_at_midnight_or_exact_two_minute_gap(expect):
    events = [
        make_event(MONDAY_MS + offset, sid=str(offset))
        for offset in (-1, 0, 120_000, 240_001)
    ]
    expected = [(day(-1), "all", 1, 1, 1, 1), (day(), "all", 1, 0, 2, 1)]
    expect("repaired_user_stats", expected, "platform = 'all'", event_log=events)


def test_profile_breaks_ties_by_min_platform_and_max_row_key(expect):
    events = [
        make_event_on_day(0, event_name="e_bp", product_id="01", platform="pc"),
        make_event_on_day(
            2, event_name="e_bp", product_id="1", platform="ios", sid=None
        ),
        make_event_on_day(
            2, event_name="e_ad", product_id="2", platform=None, city="Last"
        ),
    ]
    profile = (
        "u1",
        MONDAY_MS,
        MONDAY_MS + 2 * DAY_MS,
        2,
        1,
        3,
        2,
        1,
        1,
        "ios",
        "C",
        "P",
        "Last",
    )
    expect("visitor_profiles", [profile], event_log=events)


def test_rolling_active_users_uses_seven_and_thirty_day_windows(expect):
    metrics = {
        0: (1, 1, 1, 1.0),
        6: (0, 1, 1, 0.0),
        7: (0, 0, 1, 0.0),
        29: (0, 0, 1, 0.0),
        30: (0, 0, 0, None),
    }
    expected = [(day(n), *row) for n, row in metrics.items()]
    date_filter = f"datediff(event_date, '{day()}') IN {(*metrics,)}"
    expect(
        "rolling_active_users",
        expected,
        date_filter,
        event_log=[make_event_on_day(0), make_event_on_day(31, "u2")],
    )


def test_cohorts_include_days_with_zero_retention(expect):
    expected = [
        (day(), 0, 2, 2, 1.0),
        (day(), 1, 2, 0, 0.0),
        (day(), 2, 2, 1, 0.5),
        (day(2), 0, 1, 1, 1.0),
    ]
    expect(
        "retention_cohorts",
        expected,
        event_log=[
            make_event_on_day(0),
            make_event_on_day(0, "u2"),
            make_event_on_day(2),
            make_event_on_day(2, event_name="e_l"),
            make_event_on_day(2, "u3"),
        ],
    )


def test_growth_accounting_starts_weeks_on_sunday_and_churns_all_visitors_in_empty_week(
    expect,
):
    expected = [
        (day(-8), 1, 1, 0, 0, 0),
        (day(-1), 2, 1, 1, 0, 0),
        (day(6), 0, 0, 0, 0, 2),
        (day(13), 1, 0, 0, 1, 0),
    ]
    expect(
        "weekly_growth_accounting",
        expected,
        event_log=[
            make_event_on_day(-2),
            make_event_on_day(-1),
            make_event_on_day(5, "u2"),
            make_event_on_day(13),
        ],
    )


def test_trending_products_require_growth_over_seven_day_baseline(expect):
    views = [
        *[(0, "1")] * 7,
        (0, "2"),
        (7, "1"),
        (7, "2"),
        (7, "10"),
        (7, "9"),
        (8, "1"),
    ]
    expected = [
        (day(7), 9, 1, 1, 0, 7),
        (day(7), 10, 2, 1, 0, 7),
        (day(7), 2, 3, 1, 1, 6),
        (day(8), 1, 1, 1, 1, 6),
    ]
    expect(
        "trending_products",
        expected,
        event_log=[
            make_event_on_day(n, event_name="e_bp", product_id=product_id)
            for n, product_id in views
        ],
    )


def test_funnel_counts_only_steps_completed_in_order(expect):
    events = make_visit("a", "e_pv", "e_s", "e_bp", "e_ad") + make_visit(
        "b", "e_bp", "e_pv", "e_ad", "e_bp"
    )
    events += make_visit("c", "e_bp", "e_ad") + make_visit(None, "e_pv")
    events += [make_event(event_name=name, sid="d") for name in ("e_bp", "e_pv")]
    expect("conversion_funnel", [(day(), "pc", 4, 3, 2, 1)], event_log=events)


def test_cart_conversion_requires_prior_view_in_same_visit(expect):
    steps = {
        "a": ("e_bp", "e_ad", "e_bp"),
        "b": ("e_ad", "e_bp"),
        None: ("e_bp", "e_ad"),
    }
    events = [
        row
        for sid, names in steps.items()
        for row in make_visit(sid, *names, product_id="1")
    ]
    expected = [(1, 4, 3, 2, 1, 0.5), (2, 0, 1, 0, 0, None)]
    expect(
        "product_cart_conversion",
        expected,
        event_log=events + make_visit("a", "e_ad", product_id="2"),
    )


def test_top_keywords_are_limited_to_twenty_with_lexicographic_tie_break(expect):
    keywords = [" Z\t Ü ", "z ü", " ", None, *"abcdefghijklmnopqrstu"]
    events = [make_event(event_name="e_s", keyword=keyword) for keyword in keywords]
    expected = [(day(), "z ü", 1, 2, 1), (day(), "a", 2, 1, 1), (day(), "s", 20, 1, 1)]
    expect(
        "top_search_keywords",
        expected,
        "rank_no NOT BETWEEN 3 AND 19",
        event_log=events,
    )


def test_search_is_classified_by_next_event(expect):
    events = make_visit(
        "a", "e_s", "e_s", "e_bp", "e_s", "e_ad", "e_bp", "e_s", keyword="Tea"
    )
    expect(
        "search_follow_up",
        [("tea", 4, 1, 1, 1, 1)],
        event_log=events + make_visit(None, "e_s", keyword="x"),
    )


def test_traffic_source_comes_from_first_event_of_visit(expect):
    referrers = {
        "a": "http://Ads.test:80/x",
        "b": "https://SHOP.example",
        "c": "ftp://ads.test",
        "d": None,
    }
    events = [
        make_event(sid=sid, referrer=referrer) for sid, referrer in referrers.items()
    ]
    expected = [
        (day(), source, 1, 1, 1, 0) for source in ("(internal)", "(other)", "(direct)")
    ]
    later_event = make_event_on_day(
        1, event_name="e_ad", sid="a", referrer="http://other.test"
    )
    expect(
        "traffic_sources",
        [*expected, (day(), "ads.test", 1, 1, 0, 1)],
        event_log=[*events, later_event],
    )


def test_attribution_window_is_exactly_seven_days(expect):
    week_ms = 7 * DAY_MS
    events = [
        make_event(row_key=key, referrer=f"http://{key}.test") for key in "ba"
    ] + [make_event(MONDAY_MS + 1, referrer=HOME_URL)]
    events += [
        make_event(
            MONDAY_MS + week_ms + offset, event_name="e_ad", row_key=f"add{offset}"
        )
        for offset in (0, 1)
    ]
    expected = [
        ("add0", "u1", "b", "b.test", week_ms),
        ("add1", "u1", None, None, None),
    ]
    expect("cart_attribution", expected, event_log=events)


def test_dwell_time_excludes_gaps_over_thirty_minutes(expect):
    views = [
        (0, "/a?x"),
        (30 * MINUTE_MS, "/b"),
        (HOUR_MS + 1, "/a#y"),
        (HOUR_MS + 501, "/a"),
    ]
    events = [
        make_event(MONDAY_MS + offset, url=url) for offset, url in views
    ] + make_visit("lone", "/b", uid="u2")
    expect(
        "page_stats",
        [("/a", 3, 1, 1, 1, 2, 900.25), ("/b", 2, 2, 1, 1, 0, None)],
        event_log=events,
    )


def test_page_transitions_ignore_reloads_and_non_page_view_events(expect):
    expected = [("/a", "/b", 2, 2 / 3), ("/a", "/c", 1, 1 / 3), ("/b", "/a", 2, 1.0)]
    expect(
        "page_transitions",
        expected,
        event_log=make_visit("s", "/a", "/a?x", "e_s", "/b", "/a", "/b", "/a", "/c"),
    )


def test_click_depth_parent_is_min_page_at_previous_depth(expect):
    links = [
        ("/c", HOME_URL),
        (HOME_URL + "?x", "/b"),
        (HOME_URL, "/a"),
        ("/b", "/c"),
        ("/a", "/c"),
        ("/nowhere", "/d"),
    ]
    expected = [
        (HOME_URL, 0, None),
        ("/a", 1, HOME_URL),
        ("/b", 1, HOME_URL),
        ("/c", 2, "/a"),
        ("/d", None, None),
    ]
    expect(
        "click_depth",
        expected,
        event_log=[make_event(referrer=source, url=target) for source, target in links],
    )


def test_cart_reach_probability_limits_random_walk_to_ten_steps(expect):
    # From /a, a self-loop and the cart are equally likely. /b moves to /a with probability 0.5, leaving nine steps.
    events = make_visit("s", "/b", "/a", "/a", "e_ad") + make_visit("t", "/b")
    expect(
        "cart_reach_probability",
        [("/a", 2, 1 - 2**-10), ("/b", 2, (1 - 2**-9) / 2)],
        event_log=events,
    )


def test_parameter_drift_compares_with_previous_available_partition(expect):
    lines = [
        (0, day(), make_log_line(x="1")),
        (1, day(), make_log_line()),
        (2, day(1), ""),
        (3, day(3), make_log_line(y="1")),
    ]
    expected = [
        (day(), "x", 1, 1, 0.5, "new"),
        (day(3), "x", 0, 0, 0.0, "gone"),
        (day(3), "y", 1, 1, 1.0, "new"),
    ]
    expected += [(day(), "en", 2, 1, 1.0, "new"), (day(3), "en", 1, 1, 1.0, "kept")]
    expect("parameter_drift", expected, "param_name <> 'uid'", access_log=lines)


def test_duplicate_comparison_uses_parameter_values_and_ignores_order(expect):
    lines = [
        make_log_line(a=1, b=2),
        make_log_line(b=2, a=1),
        make_log_line(uid="u2"),
        make_log_line(uid="u2", a=1),
        make_log_line(uid="u3"),
    ]
    expected = [
        (MONDAY_MS, "u1", "e_pv", 2, day(), day(1), False),
        (MONDAY_MS, "u2", "e_pv", 2, day(2), day(3), True),
    ]
    expect(
        "resent_events",
        expected,
        access_log=[(i, day(i), line) for i, line in enumerate(lines)],
    )


def test_clock_skew_is_flagged_above_five_minutes(expect):
    events = [
        make_event(client_time=str(MONDAY_MS + 300_000), sid=None),
        make_event(
            event_name="e_bp",
            client_time=str(MONDAY_MS - 300_001),
            product_id="1 ",
            country="unknown",
        ),
        make_event(event_name="E_PV", client_time="1" * 14, platform=None),
        make_event(event_name="e_ad"),
    ]
    expect(
        "tracker_data_quality",
        [(day(), "unknown", 4, 1, 1, 1, 1, 2, 2, 1)],
        event_log=events,
    )


def test_lag_quantiles_round_up_and_simultaneous_messages_are_in_order(expect):
    lags = [(0, -5), (0, 10), (1, HOUR_MS), (2, HOUR_MS + 1)]
    messages = [
        (
            i,
            3,
            millis_to_datetime(MONDAY_MS + offset),
            make_log_line(MONDAY_MS + offset - lag),
        )
        for i, (offset, lag) in enumerate(lags)
    ]
    expect(
        "topic_arrival_lag",
        [(day(), 3, 4, 10, HOUR_MS + 1, HOUR_MS + 1, 1, 2)],
        log_topic=messages,
    )


def test_reconciliation_reports_all_four_statuses_only_for_days_with_events(expect):
    dates = [
        (date_id, 2025, 1, 1, 2, 5 + date_id, str(day(date_id - 1)), "day")
        for date_id in (1, 2)
    ]
    locations = [(1, "C", "P", "X"), (2, "C", "P", "all"), (3, "C", "P", "Y")]
    facts = [
        (1, 1, 0, 1, 1, 1, 1, ""),
        (1, 2, 0, 1, 1, 1, 4, ""),
        (1, 3, 1, 2, 3, 4, 5, ""),
        (2, 1, 9, 9, 9, 9, 9, ""),
    ]
    diffs = [
        ("P", "X", "equal", 0, 0, 0, 0, 0),
        ("P", "all", "differs", 0, 0, 0, 0, -3),
    ]
    diffs += [
        ("P", "Y", "surplus", -1, -2, -3, -4, -5),
        ("all", "all", "missing", 0, 1, 1, 1, 1),
    ]
    tables = {
        "dimension_date": dates,
        "dimension_location": locations,
        "stored_location_flow": facts,
    }
    expect(
        "flow_reconciliation",
        [(str(day()), "C", *diff) for diff in diffs],
        event_log=[make_event()],
        **tables,
    )


def test_crawler_burst_requires_sixty_events_in_under_one_minute(expect):
    end_offsets = {"fast": MINUTE_MS - 1, "slow": MINUTE_MS}
    events = [
        make_event(MONDAY_MS - 7 + offset, uid)
        for uid, end in end_offsets.items()
        for offset in (*[0] * 59, end, HOUR_MS)
    ]
    expect(
        "crawler_bursts",
        [("10.0.0.1", "fast", 60, MONDAY_MS - 7, 61)],
        event_log=events,
    )


def test_visits_sharing_a_boundary_timestamp_are_concurrent(expect):
    intervals = {"a": (0, 5), "b": (5, 9), "c": (10, 20), "d": (15, 15), None: (5, 5)}
    events = [
        make_event(MONDAY_MS + offset, sid=sid)
        for sid, interval in intervals.items()
        for offset in interval
    ]
    expect("peak_concurrent_visits", [(day(), 4, 2, MONDAY_MS + 5)], event_log=events)


def test_traffic_spike_and_drop_thresholds_are_inclusive(expect):
    counts = (
        {(7, 0): 10, (7, 1): 9}
        | {(n, 2): 10 for n in range(4)}
        | {(n, 3): 10 for n in range(3)}
    )
    events = [
        make_event(MONDAY_MS + n * DAY_MS + hour * HOUR_MS)
        for (n, hour), views in counts.items()
        for _ in range(views)
    ]
    hourly_rows = [(0, 10, 0, "spike"), (1, 9, 0, "normal"), (2, 0, 10, "drop")]
    expect(
        "hourly_traffic_anomalies",
        [(day(7), hour, "C", "P", *rest) for hour, *rest in hourly_rows],
        event_log=events,
    )


def test_experiment_assigns_first_arm_and_counts_conversions_from_exposure(expect):
    exposures = [
        (0, "tie", "b"),
        (0, "tie", "a"),
        (0, "early", "a"),
        (0, "same", "b"),
        (0, "late", "b"),
    ]
    lines = [
        make_log_line(MONDAY_MS + offset, uid=uid, ab=arm)
        for offset, uid, arm in exposures
    ]
    cart_add_offsets = {"early": -1, "same": 0, "late": 1, "unexposed": 0}
    lines += [
        make_log_line(MONDAY_MS + offset, uid=uid, en="e_ad")
        for uid, offset in cart_add_offsets.items()
    ]
    # The pooled conversion rate is 0.5, so the standard error is sqrt(1/4 * (1/2 + 1/2)).
    expected = [("a", 2, 1, 0, 0.0, None), ("b", 2, 0, 2, 1.0, 2.0)]
    expect(
        "experiment_readout",
        expected,
        access_log=[(i, day(), line) for i, line in enumerate(lines)],
    )
