"""Tests that distinct-count partitions scale with events and rollup levels, keeping per-task memory constant."""

from __future__ import annotations

import re

import pytest

from clickloom.operators import rollup
from clickloom.plans.daily_reports import run_daily_reports
from clickloom.reports import traffic
from clickloom.storage.warehouse import Warehouse
from tests.support import make_event, make_events_df, collect_sorted_rows


@pytest.fixture
def counting_tasks(monkeypatch):
    """Record the requested partition counts with each task limited to 20 (event, rollup cell) pairs."""
    partition_counts = []
    original_audience_members = rollup.audience_members

    def audience_members_spy(*args, **kwargs):
        df = original_audience_members(*args, **kwargs)
        plan = df._jdf.queryExecution().executedPlan().toString()
        partition_counts.extend(
            map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan))
        )
        return df

    monkeypatch.setattr(rollup, "CELL_EVENTS_PER_TASK", 20, raising=False)
    for module in (rollup, traffic):
        monkeypatch.setattr(module, "audience_members", audience_members_spy)
    return partition_counts


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


def make_visits_df(spark, num_events):
    return make_events_df(
        spark, [make_event(uid=f"u{i // 2}", sid=f"s{i}") for i in range(num_events)]
    )


def test_device_location_partitions_scale_with_event_count(
    spark, cores, counting_tasks
):
    for num_events in (10 * cores, 20 * cores):
        report = traffic.device_location_stats(make_visits_df(spark, num_events))
        assert (
            collect_sorted_rows(
                report, "active_users", "session_count", "bounce_sessions"
            )
            == [(num_events // 2, num_events, num_events)] * 6
        )
    assert counting_tasks == [3 * cores, 6 * cores]


def test_period_partitions_account_for_all_eight_rollup_cells(
    spark, cores, counting_tasks
):
    report = traffic.period_user_stats(make_visits_df(spark, 10 * cores))
    assert (
        collect_sorted_rows(report, "active_users", "session_count")
        == [(5 * cores, 10 * cores)] * 8
    )
    assert counting_tasks == [4 * cores]


def test_daily_run_sizes_partitions_for_both_distinct_counts(
    spark, cores, counting_tasks, tmp_path
):
    run_daily_reports(
        make_visits_df(spark, 10 * cores),
        Warehouse(spark, str(tmp_path)),
        ["2025-01-06"],
    )
    assert sorted(counting_tasks) == [cores, 3 * cores]
