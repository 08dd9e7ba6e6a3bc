"""Tests for incrementally updated visitor tables and visitor sampling."""

from __future__ import annotations

import math

from pyspark.sql.functions import count_distinct

from clickloom.audience.launches import VisitorRegistry
from clickloom.audience.profiles import sample_visitors
from clickloom.audience.sessions import SessionTable
from clickloom.functions.calendar import DAY_MS
from clickloom.ingest.parse import parse_events
from clickloom.sources.tables import read_events
from tests.support import (
    MONDAY_MS,
    make_event,
    make_events_df,
    make_df,
    make_log_line,
    collect_sorted_rows,
    stop_before_commit,
)


def test_late_event_merges_sessions_across_midnight_idempotently_after_failed_commit(
    spark, tmp_path
):
    table = SessionTable(spark, str(tmp_path))
    old_event_ms = MONDAY_MS - 9 * DAY_MS
    table.load(
        make_events_df(
            spark,
            [
                make_event(old_event_ms),
                make_event(MONDAY_MS - 130_000),
                make_event(MONDAY_MS + 110_000),
            ],
        )
    )
    old_files = table.sessions.read(["2024-12-28"]).inputFiles()

    late_events = make_events_df(
        spark,
        [
            make_event(MONDAY_MS - 10_000),
            make_event(MONDAY_MS - 10_000),
            make_event(MONDAY_MS - 130_000),
        ],
    )
    with stop_before_commit("sessions"):
        table.load(late_events)
    for _ in range(2):
        table.load(late_events)
        sessions = collect_sorted_rows(
            table.read(), "session_start", "session_end", "event_count"
        )
        assert sessions == [
            (old_event_ms, old_event_ms, 1),
            (MONDAY_MS - 130_000, MONDAY_MS + 110_000, 3),
        ]
    assert table.sessions.read(["2024-12-28"]).inputFiles() == old_files


def test_launch_event_is_emitted_once_per_new_visitor(spark, tmp_path):
    registry = VisitorRegistry(spark, str(tmp_path))
    registry.remember(make_events_df(spark, [make_event(uid="old")]))
    lines = [
        (2, make_log_line(uid="new", sid="second")),
        (1, make_log_line(uid="new", sid="first")),
        (0, make_log_line(uid="old")),
    ]
    events = parse_events(make_df(spark, lines, "line_id bigint, line string"))
    assert collect_sorted_rows(
        registry.welcome(events), "uid", "event_name", "sid"
    ) == [("new", "e_l", "first")]
    assert registry.welcome(events).isEmpty()
    assert collect_sorted_rows(registry.table.read(), "uid") == [("new",), ("old",)]


def test_sample_contains_full_histories_for_ten_percent_of_daily_visitors(
    spark, large_data
):
    events = read_events(spark, large_data)
    sample = sample_visitors(events)
    assert sample.count() == events.join(sample.select("uid").distinct(), "uid").count()
    total_by_day, sampled_by_day = (
        dict(collect_sorted_rows(df.groupBy("event_date").agg(count_distinct("uid"))))
        for df in (events, sample)
    )
    assert all(
        abs(sampled_by_day[day] - visitors / 10) <= 1.5 * math.sqrt(visitors) + 1
        for day, visitors in total_by_day.items()
    )
