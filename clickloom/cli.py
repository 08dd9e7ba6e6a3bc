"""The command line: one command per job. Arguments are checked before Spark starts."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.audience.places import LocationHistory
from clickloom.audience.sessions import SessionTable
from clickloom.catalog import named_queries
from clickloom.console import print_rows
from clickloom.days import day_range, parse_zone
from clickloom.functions.calendar import UTC
from clickloom.ingest.geo import Geolocator
from clickloom.ingest.merge import greatest_wins, newest_wins
from clickloom.operators.union import union_all
from clickloom.plans import daily_reports, etl, export, migration, nightly, pseudonyms
from clickloom.runtime import build_session
from clickloom.sketches.estimates import ReachSketchStore
from clickloom.sources import streams
from clickloom.sources.database import Database
from clickloom.sources.logs import read_rule_file
from clickloom.sources.tables import read_table
from clickloom.storage import star
from clickloom.storage.event_store import EventStore
from clickloom.storage.table import Table
from clickloom.storage.warehouse import Warehouse
from clickloom.streaming.events import (
    EventGeolocationJob,
    ConsoleTailJob,
    EventDeduplicationJob,
)
from clickloom.streaming.flow import LiveFlow
from clickloom.streaming.heavy_hitters import HeavyHittersJob
from clickloom.streaming.job import StreamJob
from clickloom.streaming.products import LiveTopProductsJob, ViewToCart
from clickloom.streaming.visitors import LiveSessions, NewVisitorsJob, OnlineVisitors
from clickloom.streaming.words import WordCountJob

PATH_OPTIONS = {
    "data": "a folder of Parquet tables",
    "logs": "the root of the log folders yyyy/MM/dd",
    "rules": "the address range file",
    "store": "the event store's folder",
    "warehouse": "the star schema's folder",
    "state": "the folder in which the job keeps its progress and results",
    "output": "a new folder for the result",
    "secret": "a file whose bytes are the secret",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "first_day" in args:
        try:
            args.days = day_range(args.first_day, args.last_day)
        except ValueError as error:
            parser.error(str(error))
    if args.command == "queries":
        for name, function in sorted(named_queries().items()):
            print(f"{name}: {function.__doc__}")
    else:
        args.action(SparkSession.getActiveSession() or build_session(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder or an event store."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        print_rows(result)


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Start an event store and a warehouse from existing tables."""
    migration.create_event_store_copy(spark, args.data, root=args.store)
    migration.create_warehouse_copy(
        spark, args.data, *star.DIMENSIONS, *migration.STORED_FACTS, root=args.warehouse
    )


def _load_logs(spark: SparkSession, args: Namespace) -> None:
    """Load log folders into the event store."""
    rule = newest_wins if args.overwrite else greatest_wins
    print(
        etl.load_log_folders(
            EventStore(spark, args.store), args.logs, args.rules, args.days, rule
        )
    )


def _relocate(spark: SparkSession, args: Namespace) -> None:
    """Write a new event store in which all events are located by new address rules."""
    moved = etl.refresh_event_locations(
        _read_stored_events(spark, args),
        _geolocator(spark, args),
        EventStore(spark, args.output),
    )
    print(f"{moved.count()} events changed place")


def _load_reports(spark: SparkSession, args: Namespace) -> None:
    """Compute the daily reports and replace their days in the warehouse."""
    events = _read_stored_events(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.only:
        facts = [fact for fact in daily_reports.DAILY_REPORTS if fact.name in args.only]
        daily_reports.load_reports(events, warehouse, args.days, facts, args.zone)
    else:
        daily_reports.run_daily_reports(events, warehouse, args.days, args.zone)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load log folders, and report every day of the site's time zone that they touch."""
    store = EventStore(spark, args.store)
    warehouse = Warehouse(spark, args.warehouse)
    nightly.run_nightly(store, warehouse, args.logs, args.rules, args.days, args.zone)


def _backfill_flow(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the live traffic totals from the event store."""
    daily_reports.backfill_flow(
        _read_stored_events(spark, args), Warehouse(spark, args.warehouse)
    )


def _load_sessions(spark: SparkSession, args: Namespace) -> None:
    """Bring a table of inactivity sessions up to date with the stored events of some days."""
    SessionTable(spark, args.state).load(_read_stored_events(spark, args))


def _load_places(spark: SparkSession, args: Namespace) -> None:
    """Bring the history of where each visitor was up to date with the event store."""
    LocationHistory(spark, args.state).catch_up(_open_event_store(spark, args))


def _pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Export some days of events without cookies, full addresses or query strings."""
    pseudonyms.export_pseudonymized(
        _read_stored_events(spark, args), Path(args.secret).read_bytes(), args.output
    )


def _load_reach(spark: SparkSession, args: Namespace) -> None:
    """Summarise the visitors of some days per province, and print the trailing audiences that end on them."""
    summaries = ReachSketchStore(spark, args.state)
    summaries.update(_read_stored_events(spark, args))
    print_rows(summaries.trailing_reach().filter(col("event_date").isin(args.days)))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export days of the warehouse to a relational database."""
    export.export_warehouse(
        Warehouse(spark, args.warehouse),
        _get_database(spark, args),
        args.days,
        args.mode,
    )


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print a table of the event store, the warehouse or a live job."""
    print_rows(Table.open(spark, args.table).read(args.partition))


def _tidy(spark: SparkSession, args: Namespace) -> None:
    """Compact tables that no job is writing, and list the folders that they no longer use."""
    for path in args.tables:
        table = Table.open(spark, path)
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _live_flow(spark: SparkSession, args: Namespace) -> None:
    """Keep the traffic totals in the warehouse or in a relational database current from the log topic."""
    target = (
        export.DatabaseStar(_get_database(spark, args))
        if args.url
        else Warehouse(spark, args.warehouse)
    )
    _run_streaming_job(
        LiveFlow(spark, args.state, _geolocator(spark, args), target, args.days_open),
        args,
    )


def _live_events(spark: SparkSession, args: Namespace) -> None:
    """Append the log topic's events, located, to a table."""
    _run_streaming_job(
        EventGeolocationJob(spark, args.state, _geolocator(spark, args)), args
    )


def _live_unique_events(spark: SparkSession, args: Namespace) -> None:
    """Deliver each event of the log topic and any watched log folders once."""
    EventDeduplicationJob(spark, args.state).run(
        _read_merged_feeds(spark, args), args.interval
    )


def _live_sessions(spark: SparkSession, args: Namespace) -> None:
    """Form inactivity sessions from the log topic."""
    _run_streaming_job(LiveSessions(spark, args.state), args)


def _live_online(spark: SparkSession, args: Namespace) -> None:
    """Count the visitors of the last five minutes."""
    _run_streaming_job(OnlineVisitors(spark, args.state), args)


def _live_new_visitors(spark: SparkSession, args: Namespace) -> None:
    """Count each day's new and returning visitors."""
    _run_streaming_job(
        NewVisitorsJob(spark, args.state, _read_stored_events(spark, args)), args
    )


def _live_top_products(spark: SparkSession, args: Namespace) -> None:
    """Keep the most viewed products per province current."""
    _run_streaming_job(
        LiveTopProductsJob(spark, args.state, _geolocator(spark, args)), args
    )


def _live_view_to_cart(spark: SparkSession, args: Namespace) -> None:
    """Match product views with the cart adds that follow."""
    _run_streaming_job(ViewToCart(spark, args.state), args)


def _live_heavy_hitters(spark: SparkSession, args: Namespace) -> None:
    """Track the addresses, visitors and urls with a large share of traffic."""
    _run_streaming_job(HeavyHittersJob(spark, args.state), args)


def _word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words of merged text feeds in each interval."""
    WordCountJob(spark, args.state, args.seconds).run(
        _read_merged_feeds(spark, args), args.interval
    )


def _tail(spark: SparkSession, args: Namespace) -> None:
    """Print log lines as they arrive, each with its main values or the reason why it would be rejected."""
    ConsoleTailJob(spark, args.state).run(
        _read_merged_feeds(spark, args), args.interval
    )


def _open_event_store(spark: SparkSession, args: Namespace) -> EventStore:
    """A mistyped path must not pass for a store without events, because a report on nothing clears its days."""
    store = EventStore(spark, args.store)
    if not store.events.version:
        raise SystemExit(f"there is no event store at {args.store}")
    return store


def _read_stored_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_event_store(spark, args).read(
        getattr(args, "days", None), getattr(args, "zone", UTC)
    )


def _settings(file: str | None) -> dict:
    return json.loads(Path(file).read_text()) if file else {}


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(spark, args.url, _settings(args.properties))


def _geolocator(spark: SparkSession, args: Namespace) -> Geolocator:
    return Geolocator(read_rule_file(spark, args.rules))


def _read_kafka_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    options = {
        "start": args.start,
        "max_batch": args.max_batch,
        "client": _settings(args.kafka_settings),
    }
    return streams.read_topic(spark, args.kafka, args.topic, **options)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.replay:
        job.run_on_replay(
            [read_table(job.spark, args.replay, "log_topic")], "broker_time"
        )
    else:
        job.run(_read_kafka_topic(job.spark, args), args.interval)
    print_rows(job.result())


def _read_merged_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    feeds = [streams.read_text_stream(spark, folder) for folder in args.watch]
    for address in args.socket:
        host, _, port = address.rpartition(":")
        feeds.append(streams.read_socket(spark, host, int(port)))
    if args.kafka:
        feeds.append(
            _read_kafka_topic(spark, args).select(
                "line", col("broker_time").alias("received_at")
            )
        )
    if not feeds:
        raise SystemExit("give at least one of --kafka, --socket and --watch")
    return union_all(feeds)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="clickloom", description="Web clickstream analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable, paths: Iterable[str], days: bool = False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__.strip("_").replace("_", "-"), help=action.__doc__
        )
        sub.set_defaults(action=action)
        if days:
            sub.add_argument("first_day", help="yyyy-MM-dd")
            sub.add_argument(
                "last_day", nargs="?", help="yyyy-MM-dd, for a range of days"
            )
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=PATH_OPTIONS[path])
        return sub

    def live_command(
        action: Callable, paths: Iterable[str] = (), merges_feeds: bool = False
    ) -> ArgumentParser:
        sub = command(action, ["state", *paths])
        source = (
            sub if merges_feeds else sub.add_mutually_exclusive_group(required=True)
        )
        source.add_argument(
            "--kafka", metavar="SERVERS", help="the brokers, as host:port,..."
        )
        if merges_feeds:
            source.add_argument("--socket", nargs="+", default=[], metavar="HOST:PORT")
            source.add_argument(
                "--watch",
                nargs="+",
                default=[],
                metavar="FOLDER",
                help="folders of text files",
            )
        else:
            source.add_argument(
                "--replay",
                metavar="DATA",
                help="replay this data folder's log_topic instead",
            )
        sub.add_argument("--topic", nargs="+", default=["event_log"])
        sub.add_argument(
            "--kafka-settings",
            help="a JSON file of client settings, such as group.id, login and TLS",
        )
        sub.add_argument(
            "--start",
            choices=streams.STARTING_OFFSETS,
            default="latest",
            help="without a saved position",
        )
        sub.add_argument(
            "--max-batch", type=int, help="the most messages in one micro-batch"
        )
        sub.add_argument(
            "--interval",
            help="such as '2 seconds'; without it the job stops when it has caught up",
        )
        return sub

    commands.add_parser("queries", help="List the named queries.")
    query = command(_query, ["data"])
    query.add_argument("name", choices=sorted(named_queries()), metavar="NAME")
    query.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )

    command(_import_history, ["data", "store", "warehouse"])
    load_logs = command(_load_logs, ["logs", "rules", "store"], days=True)
    load_logs.add_argument(
        "--overwrite",
        action="store_true",
        help="resent events overwrite their stored cells",
    )
    command(_relocate, ["store", "rules", "output"])
    load_reports = command(_load_reports, ["store", "warehouse"], days=True)
    load_reports.add_argument(
        "--only", nargs="+", choices=[fact.name for fact in daily_reports.DAILY_REPORTS]
    )
    for zoned in (
        load_reports,
        command(_nightly, ["logs", "rules", "store", "warehouse"], days=True),
    ):
        zoned.add_argument(
            "--zone",
            type=parse_zone,
            default=UTC,
            help="the time zone of the reports' days",
        )
    command(_load_places, ["store", "state"])
    command(_pseudonymize, ["store", "secret", "output"], days=True)
    command(_backfill_flow, ["store", "warehouse"], days=True)
    command(_load_sessions, ["store", "state"], days=True)
    command(_load_reach, ["store", "state"], days=True)
    to_database = command(_export, ["warehouse"], days=True)
    to_database.add_argument("--url", required=True, help="the JDBC URL")
    to_database.add_argument("--mode", choices=export.LOAD_MODES, default="replace_day")
    show = command(_show, [])
    show.add_argument("table", help="the table's folder")
    show.add_argument("--partition", nargs="+", help="only these days or date ids")
    command(_tidy, []).add_argument("tables", nargs="+", help="the tables' folders")

    flow = live_command(_live_flow, ["rules"])
    target = flow.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help=PATH_OPTIONS["warehouse"])
    target.add_argument(
        "--url", help="the JDBC URL of a database that holds the star schema instead"
    )
    for connecting in (flow, to_database):
        connecting.add_argument(
            "--properties",
            help="a JSON file of connection properties, such as user and password",
        )
    flow.add_argument(
        "--days-open", type=int, help="close each day this many days after its start"
    )
    live_command(_live_events, ["rules"])
    live_command(_live_unique_events, merges_feeds=True)
    live_command(_live_sessions)
    live_command(_live_online)
    live_command(_live_new_visitors, ["store"])
    live_command(_live_top_products, ["rules"])
    live_command(_live_view_to_cart)
    live_command(_live_heavy_hitters)
    live_command(_word_count, merges_feeds=True).add_argument(
        "--seconds", type=int, default=2
    )
    live_command(_tail, merges_feeds=True)
    return parser
