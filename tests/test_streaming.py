"""Tests for streaming jobs: multiple micro-batches, recovery from mid-batch failures, and state expiry."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from datetime import date
from itertools import count, repeat

import pytest

from clickloom.definitions import load_sql_definition
from clickloom.functions.calendar import DAY_MS, HOUR_MS, MINUTE_MS
from clickloom.sources import streams
from clickloom.sources.tables import SCHEMAS, read_table
from clickloom.storage.star import DATE, LOCATION, LOCATION_FLOW
from clickloom.streaming import queries
from clickloom.streaming.events import ConsoleTailJob, EventDeduplicationJob
from clickloom.streaming.heavy_hitters import HeavyHittersJob
from clickloom.streaming.products import ViewToCart
from clickloom.streaming.visitors import LiveSessions, NewVisitorsJob, OnlineVisitors
from clickloom.streaming.words import WordCountJob
from tests.support import (
    MONDAY_MS,
    assert_matches_reference_sql,
    connect_duckdb,
    make_event,
    make_events_df,
    make_df,
    millis_to_datetime,
    make_log_line,
    collect_sorted_rows,
    stop_before_commit,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append (arrival_ms, line) messages to a Parquet-backed mock topic, then run a job on all available data."""
    published = []

    def publish_and_run(job, *messages, shards=repeat(0)):
        indexed_messages = zip(count(len(published)), shards, messages)
        rows = [
            (message_id, shard, millis_to_datetime(arrival_ms), line)
            for message_id, shard, (arrival_ms, line) in indexed_messages
        ]
        published.extend(rows)
        make_df(spark, rows, SCHEMAS["log_topic"]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/topic")
        job.run(
            spark.readStream.schema(SCHEMAS["log_topic"]).parquet(f"{tmp_path}/topic")
        )

    return publish_and_run


def make_on_time_message(millis, **params):
    return millis, make_log_line(millis, **params)


def read_state_keys(job):
    return (
        job.spark.read.format("statestore")
        .load(job.checkpoint("events"))
        .select("key.*")
    )


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (LiveSessions, "event_count", 3),
        (OnlineVisitors, "page_views", 2),
        (ViewToCart, "cart_time", MONDAY_MS + 2),
    ],
)
def test_events_from_lagging_shard_are_not_dropped(
    spark, tmp_path, deliver, kind, column, expected
):
    job = kind(spark, f"{tmp_path}/job")
    product_params = {"sid": "s", "pid": 1}
    deliver(
        job,
        make_on_time_message(MONDAY_MS + 9 * HOUR_MS),
        make_on_time_message(MONDAY_MS, en="e_bp", **product_params),
        shards=[0, 1],
    )
    deliver(
        job,
        make_on_time_message(MONDAY_MS + 1),
        make_on_time_message(MONDAY_MS + 2, en="e_ad", **product_params),
        shards=[1, 1],
    )
    assert (
        max(collect_sorted_rows(job.result(), column)) == (expected,)
        and job.set_aside().isEmpty()
    )


def test_job_fails_to_start_when_clock_is_behind_last_batch(spark, tmp_path, deliver):
    job = EventDeduplicationJob(spark, f"{tmp_path}/job")
    job.events.append(job.events.read(), written_at=time.time() + 3600)
    with pytest.raises(RuntimeError, match="clock"):
        deliver(job, make_on_time_message(MONDAY_MS))


def test_pending_views_are_not_rewritten_by_later_batches(spark, tmp_path, deliver):
    job = ViewToCart(spark, f"{tmp_path}/job")
    deliver(job, make_on_time_message(MONDAY_MS, en="e_bp", sid="s", pid=1))
    initial_files = set(job.waiting.read().inputFiles())
    deliver(job, make_on_time_message(MONDAY_MS + HOUR_MS, en="e_bp", sid="s", pid=2))
    assert (
        initial_files < set(job.waiting.read().inputFiles())
        and not job.waiting.unused_folders()
    )


def test_late_event_merges_sessions_and_result_is_emitted_on_close(
    spark, tmp_path, deliver
):
    job = LiveSessions(spark, f"{tmp_path}/job")
    deliver(
        job,
        make_on_time_message(MONDAY_MS),
        make_on_time_message(MONDAY_MS + 4 * MINUTE_MS, en="e_s"),
    )
    assert (job.finished().count(), job.still_open().count()) == (0, 2)
    later_ms = MONDAY_MS + 5 * HOUR_MS
    deliver(
        job,
        (MONDAY_MS + 62 * MINUTE_MS, make_log_line(MONDAY_MS + 2 * MINUTE_MS)),
        make_on_time_message(later_ms),
        (later_ms, make_log_line(MONDAY_MS)),
    )
    assert collect_sorted_rows(job.finished()) == [
        ("u1", MONDAY_MS, MONDAY_MS + 4 * MINUTE_MS, 3, 2)
    ]
    assert collect_sorted_rows(job.still_open()) == [("u1", later_ms, later_ms, 1, 1)]
    assert collect_sorted_rows(job.set_aside(), "reject_reason") == [("untimely",)]


def test_online_visitors_deduplicates_across_batches_and_evicts_expired_state(
    spark, tmp_path, deliver
):
    job = OnlineVisitors(spark, f"{tmp_path}/job")
    deliver(job, make_on_time_message(MONDAY_MS))
    deliver(
        job,
        make_on_time_message(MONDAY_MS + 1),
        make_on_time_message(MONDAY_MS + 2, uid="u2", en="e_s"),
        make_on_time_message(MONDAY_MS + DAY_MS, uid="u3"),
    )
    assert collect_sorted_rows(job.result().filter(f"window_start = {MONDAY_MS}")) == [
        (MONDAY_MS, "unknown", 2, 2)
    ]
    assert set(collect_sorted_rows(read_state_keys(job), "uid")) == {(None,), ("u3",)}


def test_late_event_backdates_visitor_first_seen_date(spark, tmp_path, deliver):
    job = NewVisitorsJob(
        spark, f"{tmp_path}/job", make_events_df(spark, [make_event(uid="known")])
    )
    tuesday_ms = MONDAY_MS + DAY_MS
    deliver(job, make_on_time_message(tuesday_ms))
    assert collect_sorted_rows(job.result()) == [(date(2025, 1, 7), 1, 1, 0)]
    deliver(
        job,
        (tuesday_ms, make_log_line(MONDAY_MS)),
        (tuesday_ms, make_log_line(MONDAY_MS, uid="known")),
    )
    assert collect_sorted_rows(job.result()) == [
        (date(2025, 1, 6), 2, 1, 1),
        (date(2025, 1, 7), 1, 0, 1),
    ]


def test_view_is_emitted_exactly_once_after_conversion_window_closes(
    spark, tmp_path, deliver
):
    job = ViewToCart(spark, f"{tmp_path}/job")
    deliver(
        job,
        *(
            make_on_time_message(MONDAY_MS, en="e_bp", sid="s", pid=product_id)
            for product_id in (1, 2)
        ),
    )
    assert job.settled.read().isEmpty()
    deadline_ms = MONDAY_MS + 30 * MINUTE_MS
    later_ms = MONDAY_MS + 3 * HOUR_MS
    cart_adds = [
        (
            deadline_ms + HOUR_MS,
            make_log_line(
                deadline_ms + product_id - 1, en="e_ad", sid="s", pid=product_id
            ),
        )
        for product_id in (1, 2)
    ]
    with stop_before_commit("waiting"):
        deliver(
            job, *cart_adds, make_on_time_message(later_ms, en="e_bp", sid="s", pid=3)
        )
    deliver(job)
    assert collect_sorted_rows(job.settled.read(), "product_id", "cart_time") == [
        (1, deadline_ms),
        (2, None),
    ]
    assert collect_sorted_rows(job.waiting.read(), "product_id") == [(3,)]


def test_event_is_written_exactly_once_despite_batch_failure_and_duplicates(
    spark, tmp_path, deliver
):
    job = EventDeduplicationJob(spark, f"{tmp_path}/job")
    with stop_before_commit("events"):
        deliver(
            job,
            make_on_time_message(MONDAY_MS, sid="first"),
            make_on_time_message(MONDAY_MS, sid="first"),
        )
    deliver(
        job,
        (MONDAY_MS + 90 * DAY_MS, make_log_line(MONDAY_MS, sid="a copy")),
        make_on_time_message(MONDAY_MS + 1),
    )
    assert collect_sorted_rows(job.result(), "access_time", "sid") == [
        (MONDAY_MS, "first"),
        (MONDAY_MS + 1, None),
    ]


def test_union_of_file_and_topic_streams_keeps_one_source_row_per_event(
    spark, awkward_data
):
    columns = "access_time, uid, event_name, event_date, ip, sid"
    source_rows = set(
        connect_duckdb(awkward_data)
        .sql(f"SELECT {columns} FROM ({load_sql_definition('accepted_lines')})")
        .fetchall()
    )
    deduplicated_rows = collect_sorted_rows(
        queries.stream_union_dedup(spark, awkward_data)
    )
    assert set(deduplicated_rows) <= source_rows
    assert [row[:3] for row in deduplicated_rows] == sorted(
        {source_row[:3] for source_row in source_rows}
    )


def test_heavy_hitters_respect_error_bounds_and_evict_rare_values(
    spark, tmp_path, deliver
):
    rng = random.Random(4)
    job = HeavyHittersJob(spark, f"{tmp_path}/job", min_share=0.05, precision=100)
    batches = [
        ["early"] * 160 + ["late"] * 9,
        ["late"] * 9 + ["light"] * 110,
        ["late"] * 132,
    ]
    exact_counts = Counter()
    for uids in batches:
        uids += [f"rare{rng.random()}" for _ in range(1000 - len(uids))]
        exact_counts.update(uids)
        deliver(job, *(make_on_time_message(MONDAY_MS, uid=uid) for uid in uids))
    heavy_hitters = collect_sorted_rows(
        job.result().filter("field_name = 'uid'"),
        "field_value",
        "field_total",
        "count_estimate",
    )
    assert [row[:2] for row in heavy_hitters] == [("early", 3000), ("late", 3000)]
    assert all(
        exact_counts[uid] - 30 <= estimate <= exact_counts[uid]
        for uid, _, estimate in heavy_hitters
    )
    assert job.summary.read().count() < 10


def test_topic_heavy_hitters_match_exact_counts_within_tolerance(spark, large_data):
    sql = f"SELECT ip, uid, url FROM ({load_sql_definition('accepted_lines')}) WHERE channel = 'topic'"
    heavy_hitters = collect_sorted_rows(queries.approx_heavy_hitters(spark, large_data))
    for field, values in zip(
        ("ip", "uid", "url"), zip(*connect_duckdb(large_data).sql(sql).fetchall())
    ):
        exact_counts = Counter(value for value in values if value is not None)
        total = exact_counts.total()
        estimates = {
            value: estimate
            for name, value, field_total, estimate in heavy_hitters
            if (name, field_total) == (field, total)
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        } <= estimates.keys()
        assert all(
            exact_counts[value] >= 0.004 * total
            and abs(exact_counts[value] - estimates[value]) <= total / 1000
            for value in estimates
        )


def test_streaming_word_count_aggregates_window_across_batches(spark, tmp_path, capsys):
    schema = "line string, received_at timestamp"
    (tmp_path / "feed").mkdir()
    job = WordCountJob(spark, f"{tmp_path}/job", seconds=2)
    (query,) = job.start(
        spark.readStream.schema(schema).parquet(f"{tmp_path}/feed"),
        interval="100 milliseconds",
    )
    try:
        for lines in (
            [("a  b a", millis_to_datetime(MONDAY_MS))],
            [
                ("b b", millis_to_datetime(MONDAY_MS + 1_999)),
                ("b", millis_to_datetime(MONDAY_MS + 2_000)),
            ],
        ):
            make_df(spark, lines, schema).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/feed"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [
        (MONDAY_MS, "a", 2),
        (MONDAY_MS, "b", 3),
        (MONDAY_MS + 2_000, "b", 1),
    ]
    assert f"{MONDAY_MS} ms: (a,2) (b,1)" in capsys.readouterr().out


def test_replay_can_restart_after_interruption_or_completion(
    spark, tmp_path, awkward_data
):
    def run_replay():
        lines_df = read_table(spark, awkward_data, "text_feed").filter("feed = 'topic'")
        return WordCountJob(spark, str(tmp_path), seconds=3).run_on_replay(
            [lines_df], "received_at"
        )

    with stop_before_commit("counts"):
        run_replay()
    for _ in range(2):
        assert_matches_reference_sql(run_replay(), "topic_word_count", awkward_data)


def test_word_count_includes_feed_lagging_by_one_hour(spark, tmp_path):
    job = WordCountJob(spark, f"{tmp_path}/job", seconds=2)
    feed_dir = tmp_path / "feeds"
    feed_dir.mkdir()
    for word, millis in (("prompt", MONDAY_MS + HOUR_MS), ("lagging", MONDAY_MS)):
        (feed_dir / word).write_text(word)
        os.utime(feed_dir / word, (millis // 1000, millis // 1000))
        job.run(streams.read_text_stream(spark, str(feed_dir)))
    assert collect_sorted_rows(job.result()) == [
        (MONDAY_MS, "lagging", 1),
        (MONDAY_MS + HOUR_MS, "prompt", 1),
    ]


def test_console_tail_prints_parsed_lines_and_reject_reasons(spark, tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/a.log").write_text(
        f"{make_log_line(uid='somebody')}\n{make_log_line(ip='?')}\n"
    )
    ConsoleTailJob(spark, f"{tmp_path}/job").run(
        streams.read_text_stream(spark, f"{tmp_path}/logs")
    )
    stdout = capsys.readouterr().out
    assert "|somebody|" in stdout and "|bad_ip " in stdout


def test_read_socket_returns_stream_of_timestamped_lines(spark):
    # No connection is opened until a query starts.
    lines_df = streams.read_socket(spark, "feeds.invalid", 9999)
    plan = lines_df._jdf.queryExecution().analyzed().toString()
    assert lines_df.isStreaming and lines_df.dtypes == [
        ("line", "string"),
        ("received_at", "timestamp"),
    ]
    assert "host=feeds.invalid" in plan and "port=9999" in plan


def test_kafka_records_decode_to_messages_with_unique_ids_per_topic(spark):
    records = [
        ("a", 0, 1, "é".encode()),
        ("b", 0, 1, b""),
        ("a", 1, 1, b"a\xff"),
        ("a", 1, 2, None),
    ]
    schema = (
        "topic string, partition int, offset bigint, value binary, timestamp timestamp"
    )
    messages_df = streams.decode_kafka_records(
        make_df(
            spark,
            [(*record, millis_to_datetime(MONDAY_MS)) for record in records],
            schema,
        )
    )
    assert (
        messages_df.drop("topic").dtypes
        == make_df(spark, [], SCHEMAS["log_topic"]).dtypes
    )
    expected = [
        ("a", 1, "é"),
        ("a", 2**48 + 1, "a�"),
        ("a", 2**48 + 2, None),
        ("b", 1, ""),
    ]
    assert collect_sorted_rows(messages_df, "topic", "message_id", "line") == expected


def test_kafka_options_include_client_config_and_validate_starting_offsets():
    client_config = {"group.id": "flow", "fetch.min.bytes": 64}
    assert streams.build_kafka_options(
        "broker:9092", ["a", "b"], "earliest", max_batch=5, client=client_config
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "flow",
        "kafka.fetch.min.bytes": "64",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    with pytest.raises(ValueError, match="earliest"):
        streams.build_kafka_options("broker:9092", ["a"], "yesterday")
