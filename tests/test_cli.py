"""End-to-end CLI tests, from log directories to the database."""

from __future__ import annotations

import pytest

from clickloom.audience.places import LocationHistory
from clickloom.catalog import named_queries
from clickloom.cli import main
from tests.support import MONDAY_MS, make_log_line, collect_sorted_rows, make_rule_line


def test_nightly_run_feeds_location_history_and_pseudonymized_export(
    spark, tmp_path, capsys
):
    (tmp_path / "logs/2025/01/06").mkdir(parents=True)
    (tmp_path / "logs/2025/01/06/a.log").write_text(make_log_line(MONDAY_MS - 1))
    (tmp_path / "rules").write_text(make_rule_line(10 << 24, 11 << 24))
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("nothing that is in use")
    option_names = ("logs", "rules", "store", "warehouse", "state", "secret", "output")
    logs, rules, store, warehouse, state, secret, output = (
        f"--{name}={tmp_path}/{name}" for name in option_names
    )

    main(
        ["nightly", "2025-01-06", "--zone=Asia/Shanghai", logs, rules, store, warehouse]
    )
    assert "|2025-01-06|" in capsys.readouterr().out
    main(["load-places", store, state])
    assert collect_sorted_rows(LocationHistory(spark, f"{tmp_path}/state").read()) == [
        ("u1", 1, "C", "P", "X", MONDAY_MS - 1, None, 1)
    ]
    main(["pseudonymize", "2025-01-05", store, secret, output])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/output"), "network") == [
        ("10.0.0.0",)
    ]


def test_word_count_reads_watched_directories(spark, tmp_path, capsys):
    (tmp_path / "feed/today").mkdir(parents=True)
    (tmp_path / "feed/today/lines.txt").write_text("to be or\nnot to be\n")
    main(["word-count", f"--state={tmp_path}/state", "--watch", f"{tmp_path}/feed"])
    assert "(be,2) (to,2) (not,1) (or,1)" in capsys.readouterr().out


def test_streaming_job_runs_on_replayed_data_and_prints_result(
    spark, small_data, tmp_path, capsys
):
    main(["live-heavy-hitters", f"--state={tmp_path}/state", f"--replay={small_data}"])
    assert "https://shop.example/" in capsys.readouterr().out


def test_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit):
        main(["load-reports", "2025-02-30", "--store=unused", "--warehouse=unused"])
    assert "not a valid yyyy-MM-dd day" in capsys.readouterr().err


def test_rejects_unknown_time_zone(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "load-reports",
                "2025-01-12",
                "--zone=Mars/Olympus",
                "--store=unused",
                "--warehouse=unused",
            ]
        )
    assert "Mars/Olympus" in capsys.readouterr().err


def test_rejects_missing_event_store_instead_of_clearing_daily_reports(spark, tmp_path):
    with pytest.raises(SystemExit, match="no event store"):
        main(
            [
                "load-reports",
                "2025-01-12",
                f"--store={tmp_path}/typo",
                f"--warehouse={tmp_path}/warehouse",
            ]
        )


def test_lists_every_query_with_its_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
