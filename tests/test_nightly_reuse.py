"""Test that the nightly run computes deduplicated events and the event count once, then reuses them."""

from __future__ import annotations

import pytest

from clickloom.functions.calendar import DAY_MS
from clickloom.operators import rollup
from clickloom.plans.daily_reports import run_daily_reports
from clickloom.runtime import materialize
from clickloom.storage import star
from clickloom.storage.warehouse import Warehouse
from tests.support import (
    MONDAY_MS,
    make_event,
    make_events_df,
    make_log_line,
    collect_sorted_rows,
)

# The duplicate and malformed lines are synthetic test data.
DUPLICATE_LINES = [
    make_log_line(sid="a", note="b"),
    make_log_line(sid="a", note="b"),
    make_log_line(note="a", more="1"),
]
OTHER_LINES = [make_log_line(uid="u2"), None, ""]


@pytest.mark.parametrize(
    ("days", "total"), [(["2025-01-06", "2025-01-07"], 5), (["2025-02-01"], 0), ([], 0)]
)
def test_report_task_sizing_reuses_event_counts(
    spark, tmp_path, monkeypatch, days, total
):
    edge_case_events = [
        make_event(platform="all", event_name="all"),
        make_event(platform=None, event_name=None, sid=None),
        *[make_event()] * 2,
    ]
    events_df = make_events_df(
        spark,
        [
            *edge_case_events,
            make_event(MONDAY_MS + DAY_MS),
            make_event(MONDAY_MS + 2 * DAY_MS),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    recorded_counts = []
    original_audience_tasks = rollup.audience_tasks

    def spy_audience_tasks(df, cells_per_event, *event_count):
        recorded_counts.extend(event_count)
        return original_audience_tasks(df, cells_per_event, *event_count)

    monkeypatch.setattr(rollup, "audience_tasks", spy_audience_tasks)
    monkeypatch.setattr(
        type(events_df), "count", lambda _: pytest.fail("the events were counted again")
    )
    run_daily_reports(events_df, warehouse, days)
    assert recorded_counts == [total, total]
    daily_totals_df = warehouse.read_report(star.USER_STATS).filter("platform = 'all'")
    assert collect_sorted_rows(daily_totals_df, "active_users", "session_count") == (
        [(1, 1), (1, 2)] if total else []
    )
