"""Tests for batch jobs: load order, idempotent reruns, failure recovery and preservation of unaffected data."""

from __future__ import annotations

import gzip
import hmac
from datetime import date

import pytest

from clickloom.audience.places import LocationHistory
from clickloom.console import print_rows
from clickloom.functions.calendar import DAY_MS, HOUR_MS
from clickloom.ingest.merge import newest_wins
from clickloom.ingest.parse import parse_events
from clickloom.plans import daily_reports, etl, nightly, pseudonyms, restatement
from clickloom.reports.traffic import user_stats
from clickloom.storage import star
from clickloom.storage.event_store import EventStore
from clickloom.storage.warehouse import Warehouse
from tests.support import (
    MONDAY_MS,
    make_event,
    make_events_df,
    make_df,
    make_log_line,
    collect_sorted_rows,
    make_rule_line,
    stop_before_commit,
)

TUESDAY_MS = MONDAY_MS + DAY_MS
DAYS = ["2025-01-06", "2025-01-07"]


@pytest.fixture
def load(spark, tmp_path):
    """Return a loader for two log folders. The second is gzipped and resends Monday's event from another IP."""
    monday_dir = tmp_path / "logs/2025/01/06"
    tuesday_dir = tmp_path / "logs/2025/01/07"
    for log_dir in (monday_dir, tuesday_dir):
        log_dir.mkdir(parents=True)
    # The malformed lines are synthetic test data.
    (monday_dir / "a.log").write_text(
        "\n".join(
            [
                make_log_line(sid="z", pl="pc", note="b"),
                " broken ",
                "",
                make_log_line(ip="?"),
            ]
        )
    )
    resent_line = make_log_line(ip="10.0.0.2", sid="a", tt="title", note="a", more="1")
    (tuesday_dir / "a.log.gz").write_bytes(
        gzip.compress(f"{resent_line}\n{make_log_line(TUESDAY_MS)}\n".encode())
    )
    start_ip = (10 << 24) + 1
    rules = [
        make_rule_line(start_ip, start_ip + 1, "C|P|Wide"),
        make_rule_line(start_ip + 1, start_ip + 1, "C|P|Narrow"),
        "# comment",
    ]
    (tmp_path / "rules.txt").write_text("\n".join(rules))
    return lambda store, *args: etl.load_log_folders(
        store, f"{tmp_path}/logs", f"{tmp_path}/rules.txt", *args
    )


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, f"{tmp_path}/store")


def read_monday_rows(store):
    return collect_sorted_rows(
        store.read(DAYS[:1]), "ip", "city", "sid", "platform", "title", "extra_params"
    )


@pytest.mark.parametrize(
    "loads",
    [[DAYS], [DAYS[1:], DAYS[:1], DAYS[:1]]],
    ids=["together", "backwards and twice"],
)
def test_duplicate_event_merge_is_order_independent_and_idempotent(store, load, loads):
    for days in loads:
        load(store, days)
    assert read_monday_rows(store) == [
        ("10.0.0.2", "Narrow", "z", "pc", "title", {"note": "b", "more": "1"})
    ]
    assert store.read().count() == 2
    assert collect_sorted_rows(store.quarantine.read(), "line", "reject_reason") == [
        ("", "blank"),
        (" broken ", "field_count"),
        (make_log_line(ip="?"), "bad_ip"),
    ]


def test_load_returns_summary_and_newest_wins_overwrites_values(store, load):
    assert load(store, DAYS[:1]) == etl.LoadSummary(
        4, 2, 1, 1, 1, 2, [date(2025, 1, 6)]
    )
    load(store, DAYS[1:], newest_wins)
    assert read_monday_rows(store) == [
        ("10.0.0.2", "Narrow", "a", "pc", "title", {"note": "a", "more": "1"})
    ]


def test_interrupted_load_preserves_history_and_retry_skips_unaffected_partitions(
    spark, store, load
):
    store.import_history(
        make_events_df(
            spark, [make_event(MONDAY_MS - DAY_MS), make_event(MONDAY_MS, url="kept")]
        )
    )
    sunday_files = store.read(["2025-01-05"]).inputFiles()
    with stop_before_commit("events"):
        load(store, DAYS)
    assert collect_sorted_rows(store.read(), "sid") == [("s1",), ("s1",)]
    load(store, DAYS)
    assert collect_sorted_rows(store.read(DAYS[:1]), "sid", "url") == [("z", "kept")]
    assert store.read(["2025-01-05"]).inputFiles() == sunday_files
    assert all("event_date=2025-01-05" in file for file in sunday_files)


def test_insert_only_partition_keeps_existing_files(spark, store, load):
    store.import_history(
        make_events_df(spark, [make_event(MONDAY_MS), make_event(TUESDAY_MS + 1)])
    )
    tuesday_files = store.read(DAYS[1:]).inputFiles()
    load(store, DAYS)
    assert collect_sorted_rows(store.read(), "access_time") == [
        (MONDAY_MS,),
        (TUESDAY_MS,),
        (TUESDAY_MS + 1,),
    ]
    assert set(tuesday_files) < set(store.read(DAYS[1:]).inputFiles())


def test_load_rejects_missing_folder_or_invalid_date_before_writing(store, load):
    with pytest.raises(FileNotFoundError, match="2025/01/08"):
        load(store, [*DAYS, "2025-01-08"])
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        load(store, ["2025-1-6"])
    assert store.events.version == store.quarantine.version == 0


def test_interrupted_report_run_can_be_retried_and_empty_report_clears_partition(
    spark, tmp_path, capsys
):
    views = [
        make_event(time, event_name="e_bp", product_id="7")
        for time in (MONDAY_MS, TUESDAY_MS)
    ]
    events_df = make_events_df(spark, views)
    warehouse = Warehouse(spark, str(tmp_path))
    with stop_before_commit(star.USER_STATS.name):
        daily_reports.run_daily_reports(events_df, warehouse, DAYS)
    dimension_rows = [
        collect_sorted_rows(warehouse.table(dimension).read())
        for dimension in star.DIMENSIONS
    ]

    daily_reports.run_daily_reports(events_df, warehouse, DAYS)
    assert [warehouse.read(fact).count() for fact in daily_reports.DAILY_REPORTS] == [
        4,
        4,
        12,
        2,
    ]
    assert [
        collect_sorted_rows(warehouse.table(dimension).read())
        for dimension in star.DIMENSIONS
    ] == dimension_rows
    assert "e_bp" in capsys.readouterr().out

    daily_reports.load_reports(
        make_events_df(spark, [make_event(MONDAY_MS)]),
        warehouse,
        DAYS[:1],
        [star.TOP_PRODUCTS],
    )
    assert collect_sorted_rows(warehouse.read(star.TOP_PRODUCTS)) == [
        ("2025-01-07", "C", "P", "all", 7, 1, "X")
    ]
    assert set(
        collect_sorted_rows(warehouse.read(star.USER_STATS), "calendar", "created")
    ) == set(zip(DAYS, DAYS))


def test_restatement_rewrites_only_existing_partitions_with_late_events(
    spark, tmp_path
):
    stored_df = make_events_df(spark, [make_event(MONDAY_MS), make_event(TUESDAY_MS)])
    report = restatement.open_user_report_table(spark, str(tmp_path))
    report.replace(user_stats(stored_df))
    monday_files = report.read(DAYS[:1]).inputFiles()
    late_lines = [
        (make_log_line(TUESDAY_MS, pl="ios"),),
        (make_log_line(TUESDAY_MS + DAY_MS),),
    ]
    restated_df = restatement.restate_user_report(
        report, stored_df, parse_events(make_df(spark, late_lines, "line string"))
    )
    assert collect_sorted_rows(
        restated_df, "platform", "active_users", "old_active_users"
    ) == [("all", 1, 1), ("ios", 1, None), ("pc", None, 1)]
    assert (sorted(report.partitions), report.read(DAYS[:1]).inputFiles()) == (
        DAYS,
        monday_files,
    )


def test_resent_event_rewrites_only_affected_file(spark, store, load):
    store.import_history(make_events_df(spark, [make_event(MONDAY_MS + 5)]))
    history_files = set(store.read().inputFiles())
    load(store, DAYS[:1])
    load(store, DAYS[1:])
    assert collect_sorted_rows(store.read(DAYS[:1]), "access_time", "last_load") == [
        (MONDAY_MS, 3),
        (MONDAY_MS + 5, 1),
    ]
    assert collect_sorted_rows(store.events.read_added(2), "access_time") == [
        (MONDAY_MS,),
        (TUESDAY_MS,),
    ]
    assert history_files < set(store.read().inputFiles())
    store.events.compact()
    assert store.read().count() == 3


def test_local_date_read_handles_dst_and_rejects_invalid_time_zone(spark, store):
    # On 9 March 2025 New York's day began at 05:00 UTC and lasted 23 hours.
    midnight = MONDAY_MS + 62 * DAY_MS + 5 * HOUR_MS
    times = [
        midnight - 1,
        midnight,
        midnight + 23 * HOUR_MS - 1,
        midnight + 23 * HOUR_MS,
    ]
    store.import_history(make_events_df(spark, [make_event(time) for time in times]))
    local_day_df = store.read(["2025-03-09"], "America/New_York")
    assert collect_sorted_rows(local_day_df, "access_time", "event_date") == [
        (time, date(2025, 3, 9)) for time in times[1:3]
    ]
    with pytest.raises(ValueError, match="time zone"):
        store.read(zone="Mars/Olympus")


def test_nightly_retry_reports_local_dates_of_already_stored_events(
    spark, tmp_path, store, load
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    job_args = (
        store,
        warehouse,
        f"{tmp_path}/logs",
        f"{tmp_path}/rules.txt",
        DAYS[:1],
        "America/New_York",
    )
    with stop_before_commit(star.USER_STATS.name):
        nightly.run_nightly(*job_args)
    nightly.run_nightly(*job_args)
    assert (
        collect_sorted_rows(
            warehouse.read(star.USER_STATS), "calendar", "session_length"
        )
        == [("2025-01-05", 1)] * 2
    )


def test_late_events_and_location_updates_split_and_merge_stays(spark, tmp_path, store):
    events = [
        make_event(MONDAY_MS + day_offset * DAY_MS, city=city)
        for day_offset, city in enumerate("WXYXX")
    ]
    store.import_history(
        make_events_df(spark, [*events, make_event(MONDAY_MS + 3 * DAY_MS, "other")])
    )
    history = LocationHistory(spark, str(tmp_path))
    rules_df = make_df(spark, [(make_rule_line(10 << 24, 11 << 24),)], "line string")
    history.catch_up(store)
    last_time = MONDAY_MS + 4 * DAY_MS
    lines = [
        (date(2025, 1, 9), line)
        for line in (
            make_log_line(MONDAY_MS + 2 * DAY_MS),
            make_log_line(last_time, "1.1.1.1", en="e_l"),
        )
    ]
    for _ in range(2):
        etl.load_lines(
            store,
            make_df(spark, lines, "log_date date, line string"),
            rules_df,
            newest_wins,
        )
        history.catch_up(store)
        assert collect_sorted_rows(
            history.read(),
            "uid",
            "stay_no",
            "city",
            "valid_from",
            "valid_to",
            "event_count",
        ) == [
            ("other", 1, "X", MONDAY_MS + 3 * DAY_MS, None, 1),
            ("u1", 1, "W", MONDAY_MS, TUESDAY_MS, 1),
            ("u1", 2, "X", TUESDAY_MS, last_time, 3),
            ("u1", 3, "unknown", last_time, last_time, 1),
            ("u1", 4, "X", last_time, None, 1),
        ]


def test_export_pseudonymizes_ids_and_truncates_ips_and_urls(spark, tmp_path):
    # These are dummy secrets for testing.
    secret = b"a made-up secret"
    other_secret = b"another made-up one"
    rows = [
        ("u1", "999.2.03.4", "/a?b#c"),
        ("unknown", "1.2.3.4\n", None),
        (None, "1.2.3", "#"),
    ]
    events_df = make_events_df(
        spark, [make_event(sid=sid, ip=ip, url=url) for sid, ip, url in rows]
    )
    returned_df = pseudonyms.export_pseudonymized(
        events_df, secret, f"{tmp_path}/export"
    )
    written_df = spark.read.parquet(f"{tmp_path}/export/event_date=2025-01-06")
    visitor_digest, session_digest = (
        hmac.digest(hmac.digest(secret, key, "sha256"), b"u1", "sha256")
        for key in (b"uid", b"sid")
    )
    expected = [
        (None, None, ""),
        (session_digest.hex(), "999.2.03.0", "/a"),
        ("unknown", None, None),
    ]
    assert (
        collect_sorted_rows(written_df, "session_token", "network", "page") == expected
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        returned_df.drop("row_key")
    )
    assert written_df.first().visitor_token == visitor_digest.hex()
    assert (
        pseudonyms.pseudonymize(events_df, other_secret).first().visitor_token
        != visitor_digest.hex()
    )
    with pytest.raises(ValueError, match="at least"):
        pseudonyms.pseudonymize(events_df, b"short")


def test_long_report_prints_all_rows_in_order(spark, capsys):
    print_rows(spark.range(6000))
    cells = (line.strip("| ") for line in capsys.readouterr().out.splitlines())
    assert [int(cell) for cell in cells if cell.isdigit()] == list(range(6000))
