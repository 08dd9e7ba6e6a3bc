"""Query entry points that run the batch jobs against a data folder.

Each query reads the folder's tables, writes a new event store, warehouse or database in the shared scratch folder,
and returns the result read back from there. The data folder itself is never modified.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickloom.days import collect_distinct_days, materialize_with_days
from clickloom.functions.events import is_event, is_page_view
from clickloom.ingest.merge import newest_wins, parameter_count
from clickloom.ingest.parse import parse_events
from clickloom.operators.rollup import RollupSpec
from clickloom.operators.union import union_all
from clickloom.plans import daily_reports, etl, nightly, pseudonyms, restatement
from clickloom.plans.migration import (
    create_event_store_copy,
    create_warehouse_copy,
    read_star_tables,
)
from clickloom.reports import traffic
from clickloom.runtime import materialize, new_scratch_path
from clickloom.schema import ALL, EVENT_KEY, LAUNCH, LOCATION_KEY
from clickloom.sources.logs import restore_log_folders, restore_rule_file
from clickloom.sources.tables import read_events, read_lines, read_table
from clickloom.storage import star
from clickloom.storage.event_store import EventStore
from clickloom.storage.warehouse import Warehouse, resolve_dimension_ids

_DEVICE_FIELDS = ("platform", "browser_name", "product_id", "os_name")
_PROCESS_SECRET = secrets.token_bytes(32)


def daily_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lines as log folders, load all of them into an empty event store, and return its events."""
    log_root, rule_file, days = _restore_inputs(spark, data_dir)
    store = EventStore(spark, new_scratch_path(spark, "store"))
    if days:
        print(etl.load_log_folders(store, log_root, rule_file, days))
    return store.read().select(
        *EVENT_KEY,
        "event_date",
        "ip",
        *LOCATION_KEY,
        "sid",
        *_DEVICE_FIELDS,
        parameter_count().alias("param_count"),
    )


def event_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new log lines into a store of historical events; `origin` marks each as 'stored', 'new' or 'both'."""
    store = create_event_store_copy(spark, data_dir)
    base_version = store.events.version
    etl.load_lines(
        store,
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "ip_rules"),
        newest_wins,
    )
    is_untouched = col("last_load") <= base_version
    is_new = col("first_load") > base_version
    origin = when(is_untouched, "stored").when(is_new, "new").otherwise("both")
    return store.read().select(
        *EVENT_KEY,
        "event_date",
        "ip",
        *LOCATION_KEY,
        "sid",
        "platform",
        "url",
        origin.alias("origin"),
    )


def event_store_day_scan(
    spark: SparkSession, data_dir: str, day: str = "2024-12-31"
) -> DataFrame:
    """Store historical events by day and read one day back as report input, with launch and page-view flags."""
    flags = is_event(LAUNCH).alias("is_launch"), is_page_view().alias("is_page_view")
    events = create_event_store_copy(spark, data_dir).read([day])
    return events.select(
        "uid",
        "sid",
        "access_time",
        "event_name",
        *LOCATION_KEY,
        *_DEVICE_FIELDS,
        *flags,
    )


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user report for historical events, then restate the days affected by late-arriving log lines."""
    events = read_events(spark, data_dir)
    report = restatement.open_user_report_table(
        spark, new_scratch_path(spark, "user-report")
    )
    report.replace(traffic.user_stats(events))
    return restatement.restate_user_report(
        report, events, parse_events(read_lines(spark, data_dir))
    )


def session_aggr_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and read back the daily share of sessions in each duration and depth bucket."""
    return _load_report(spark, data_dir, star.SESSION_SHARES).read_report(
        star.SESSION_SHARES
    )


def stats_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and read back the daily active users, new users, sessions and pages per session."""
    return _load_report(spark, data_dir, star.USER_STATS).read_report(star.USER_STATS)


def stats_device_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and read back the daily users, sessions and bounces per platform and location."""
    return _load_report(spark, data_dir, star.DEVICE_LOCATION_STATS).read_report(
        star.DEVICE_LOCATION_STATS
    )


def daily_top_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every event day in the existing top products table, and return the full table."""
    return _load_report(spark, data_dir, star.TOP_PRODUCTS, star.TOP_PRODUCTS).read(
        star.TOP_PRODUCTS
    )


def daily_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five daily reports, starting from empty fact tables, and return one row per report row and measure."""
    events = read_events(spark, data_dir)
    warehouse = create_warehouse_copy(spark, data_dir, *star.DIMENSIONS)
    return _union_reports(
        warehouse,
        daily_reports.run_daily_reports(
            events, warehouse, collect_distinct_days(events)
        ),
    )


def site_day_nightly_run(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Merge the log folders into the historical events, and return all five reports for each affected local day."""
    store = create_event_store_copy(spark, data_dir)
    warehouse = create_warehouse_copy(spark, data_dir, *star.DIMENSIONS)
    log_root, rule_file, days = _restore_inputs(spark, data_dir)
    if not days:
        return _union_reports(warehouse, traffic.event_counts(store.read([])))
    return _union_reports(
        warehouse,
        nightly.run_nightly(store, warehouse, log_root, rule_file, days, zone),
    )


def pseudonymized_event_export(
    spark: SparkSession, data_dir: str, secret: bytes = _PROCESS_SECRET
) -> DataFrame:
    """Export the events with tokenized cookies. Without a `secret`, tokens are stable only within this process."""
    return pseudonyms.export_pseudonymized(
        read_events(spark, data_dir), secret, new_scratch_path(spark, "export")
    )


def location_flow_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the traffic totals of every event day into the existing fact table, and return the full table."""
    warehouse = create_warehouse_copy(
        spark, data_dir, star.DATE, star.LOCATION, star.LOCATION_FLOW
    )
    daily_reports.backfill_flow(read_events(spark, data_dir), warehouse)
    return warehouse.read(star.LOCATION_FLOW)


def date_dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every event day to the date dimension and return it; `stored_id` is null for new members."""
    days = read_events(spark, data_dir).select("event_date").distinct()
    return _extend_dimension(
        spark,
        data_dir,
        star.DATE,
        days.select(col("event_date").cast("string").alias("calendar")),
    )


def location_dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every city, province and country to the location dimension and return it.

    `stored_id` is null for new members.
    """
    members = RollupSpec(["country"], ["province", "city"]).occupied(
        read_events(spark, data_dir)
    )
    return _extend_dimension(spark, data_dir, star.LOCATION, members)


def platform_dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every platform and 'all' to the platform dimension and return it; `stored_id` is null for new members."""
    members = RollupSpec([], ["platform"]).occupied(read_events(spark, data_dir))
    return _extend_dimension(
        spark, data_dir, star.PLATFORM, members.toDF("platform_name")
    )


def _restore_inputs(spark: SparkSession, data_dir: str) -> tuple[str, str, list]:
    """Restore the archived log folders and rule file, and return their paths and the folder dates."""
    input_dir = new_scratch_path(spark, "inputs")
    restore_rule_file(read_table(spark, data_dir, "ip_rules"), f"{input_dir}/rules")
    days = restore_log_folders(
        read_table(spark, data_dir, "access_log"), f"{input_dir}/logs"
    )
    return f"{input_dir}/logs", f"{input_dir}/rules", days


def _union_reports(warehouse: Warehouse, event_counts: DataFrame) -> DataFrame:
    reports = {"event_counts": event_counts}
    reports |= {
        fact.name: warehouse.read_report(fact) for fact in daily_reports.DAILY_REPORTS
    }
    return union_all(_unpivot_report(name, report) for name, report in reports.items())


def _load_report(
    spark: SparkSession, data_dir: str, fact: star.Fact, *stored_facts: star.Fact
) -> Warehouse:
    events = read_events(spark, data_dir)
    warehouse = create_warehouse_copy(spark, data_dir, *fact.dimensions, *stored_facts)
    # Event days with no report rows only need clearing when the warehouse already contains facts.
    daily_reports.load_reports(
        events,
        warehouse,
        collect_distinct_days(events) if stored_facts else None,
        [fact],
    )
    return warehouse


def _extend_dimension(
    spark: SparkSession, data_dir: str, dimension: star.Dimension, members: DataFrame
) -> DataFrame:
    warehouse = create_warehouse_copy(spark, data_dir, dimension)
    stored = warehouse.table(dimension).read()
    warehouse.grow(dimension, materialize(members))
    extended = (
        warehouse.table(dimension)
        .read()
        .join(stored.select("id", col("id").alias("stored_id")), "id", "left")
    )
    return extended.select(
        *dimension.key, "id", "stored_id", *stored.drop("id", *dimension.key).columns
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report to the long format shared by all five reports. Missing key columns default to 'all'."""
    report = report.withColumnsRenamed({"event_name": "item", "product_id": "item"})
    defaults = dict.fromkeys(("platform", *LOCATION_KEY, "item"), ALL) | {
        "city_infos": None
    }
    labels = {
        column: (col(column) if column in report.columns else lit(default)).cast(
            "string"
        )
        for column, default in defaults.items()
    }
    measures = {
        column: col(column).cast("double")
        for column in report.drop("event_date", *labels).columns
    }
    long_df = report.withColumns(labels | measures).unpivot(
        ["event_date", *labels], list(measures), "measure", "amount"
    )
    return long_df.select(
        lit(name).alias("report"),
        "event_date",
        "platform",
        *LOCATION_KEY,
        "item",
        "measure",
        "amount",
        "city_infos",
    )
