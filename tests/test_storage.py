"""Tests for atomic table writes and stable surrogate keys in the warehouse."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, raise_error, when

from clickloom.plans import queries
from clickloom.runtime import new_scratch_path
from clickloom.sources.tables import read_table
from clickloom.storage import star
from clickloom.storage import table as table_module
from clickloom.storage.files import Folder
from clickloom.storage.table import Table
from clickloom.storage.warehouse import Warehouse
from tests.support import connect_duckdb, make_df, collect_sorted_rows

SCHEMA = "day bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, partition_by="day")
    table.append(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA), batch_id=0)
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Table(spark, f"{tmp_path}/new", SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("day", "bigint"), ("value", "string")], 0)


def test_replace_overwrites_only_written_and_specified_partitions(spark, table):
    original_files = table.read([1]).inputFiles()
    table.replace(make_df(spark, [(2, "new"), (4, "d")], SCHEMA), partitions=[3])
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "new"), (4, "d")]
    assert table.read([1]).inputFiles() == original_files
    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "day=2",
        "day=3",
    ]


def test_self_overwrite_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", concat("value", "value")))
    assert collect_sorted_rows(table.read(), "value") == [("aa",), ("bb",), ("cc",)]
    assert collect_sorted_rows(snapshot_df, "value") == [("a",), ("b",), ("c",)]


def test_failed_write_leaves_data_and_metadata_unchanged(table):
    failing_df = table.read().withColumn(
        "value", when(col("day") == 3, raise_error("made-up failure")).otherwise("x")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, batch_id=1)
    assert (collect_sorted_rows(table.read(), "value"), table.notes) == (
        [("a",), ("b",), ("c",)],
        {"batch_id": 0},
    )


def test_appends_support_incremental_reads_and_compaction_is_visible_to_new_readers(
    spark, tmp_path, table
):
    for value in "xy":
        table.append(make_df(spark, [(1, value)], SCHEMA))
    assert collect_sorted_rows(table.read_added(since_version=2)) == [(1, "y")]
    table.compact()
    reader = Table(spark, f"{tmp_path}/table", SCHEMA, partition_by="day")
    assert (reader.version, len(reader.read([1]).inputFiles())) == (4, 1)
    assert collect_sorted_rows(reader.read([1]), "value") == [("a",), ("x",), ("y",)]


def test_tiered_compaction_bounds_folder_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_PER_TIER", 3)
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="day")
    folder_counts = []
    for i in range(12):
        table.append(make_df(spark, [(1, f"{i:02}")], SCHEMA), rebalance=False)
        table.merge_small_writes()
        folder_counts.append(len(table.partitions["1"]))
    assert max(folder_counts) <= 4 and collect_sorted_rows(table.read(), "value") == [
        (f"{i:02}",) for i in range(12)
    ]
    assert spark.read.parquet(f"{tmp_path}/data").count() <= 3 * 12


@pytest.fixture
def overtake(monkeypatch):
    """Simulate a commit conflict by running a concurrent write just before a table's next version is published."""
    original_publish = Folder.publish_text

    def inject_concurrent_write(table_name, concurrent_write):
        def publish_with_conflict(folder, name, text):
            if folder.path.endswith(table_name):
                monkeypatch.setattr(Folder, "publish_text", original_publish)
                concurrent_write()
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_with_conflict)

    return inject_concurrent_write


@pytest.mark.parametrize(
    "dimension", [star.PLATFORM, star.DATE], ids=lambda dimension: dimension.name
)
def test_concurrent_dimension_loads_assign_one_unique_id_per_member(
    spark, tmp_path, overtake, dimension
):
    def load_days(first_day, last_day):
        rows = [
            (date(2025, 1, day), f"p{day}", 1, 1, 1, 1)
            for day in range(first_day, last_day + 1)
        ]
        report_df = make_df(
            spark, rows, f"event_date date, platform string, {star.USER_STATS.measures}"
        )
        warehouse = Warehouse(spark, str(tmp_path))
        days = [row[0] for row in rows]
        warehouse.replace_days(
            warehouse.attach_ids({star.USER_STATS: report_df}, days), days
        )
        return warehouse

    overtake(dimension.name, lambda: load_days(11, 30))
    warehouse = load_days(1, 20)
    ids, natural_keys = zip(
        *collect_sorted_rows(warehouse.table(dimension).read(), "id", *dimension.key)
    )
    assert len(ids) == len(set(ids)) == len(set(natural_keys)) == 30
    expected = [(f"2025-01-{day:02}", f"p{day}") for day in range(1, 31)]
    assert (
        collect_sorted_rows(
            warehouse.read(star.USER_STATS), "calendar", "platform_name"
        )
        == expected
    )


def test_concurrent_upserts_preserve_all_rows(spark, tmp_path, overtake):
    def upsert(city):
        schema = f"event_date date, country string, province string, city string, {star.LOCATION_FLOW.measures}"
        report_df = make_df(
            spark, [(date(2025, 1, 6), "C", "P", city, 1, 1, 1, 1, 1)], schema
        )
        Warehouse(spark, str(tmp_path)).upsert(
            star.LOCATION_FLOW, report_df, [date(2025, 1, 6)]
        )

    overtake(star.LOCATION_FLOW.name, lambda: upsert("rival"))
    upsert("own")
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read(star.LOCATION_FLOW), "city"
    ) == [("own",), ("rival",)]


def mock_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert new_scratch_path(session, "trial").startswith(
        "hdfs://shared/checkpoints/clickloom-app-1/trial-"
    )


def test_cluster_scratch_path_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "trial")


def test_dimension_load_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.table(star.PLATFORM)
    members_df = make_df(
        spark, [(f"p{i % 40}",) for i in range(100)], "platform_name string"
    )
    warehouse.grow(star.PLATFORM, members_df)
    initial_rows = collect_sorted_rows(table.read())
    warehouse.grow(star.PLATFORM, members_df)
    assert (collect_sorted_rows(table.read()), table.version) == (initial_rows, 1)
    assert len({member_id for member_id, _ in initial_rows}) == len(initial_rows) == 40


@pytest.mark.parametrize(
    ("query", "dimension", "needed"),
    [
        (
            queries.date_dimension_growth,
            star.DATE,
            "SELECT strftime(epoch_ms(access_time), '%Y-%m-%d') FROM event_log",
        ),
        (
            queries.platform_dimension_growth,
            star.PLATFORM,
            "SELECT unnest([if(platform = 'all', '(all)', coalesce(platform, 'unknown')), 'all']) FROM event_log",
        ),
        (
            queries.location_dimension_growth,
            star.LOCATION,
            """SELECT country, if(depth < 1, 'all', if(province = 'all', '(all)', province)),
                      if(depth < 2, 'all', if(city = 'all', '(all)', city)) FROM event_log, range(3) d(depth)""",
        ),
    ],
    ids=["date", "platform", "location"],
)
def test_dimension_load_adds_missing_members_with_ids_above_existing_max(
    spark, awkward_data, query, dimension, needed
):
    existing_df = read_table(spark, awkward_data, dimension.name)
    updated_df = query(spark, awkward_data)
    members = set(connect_duckdb(awkward_data).sql(needed).fetchall()) | set(
        collect_sorted_rows(existing_df, *dimension.key)
    )
    assert collect_sorted_rows(updated_df, *dimension.key) == sorted(members)
    assert collect_sorted_rows(
        updated_df.filter("id = stored_id"), *existing_df.columns
    ) == collect_sorted_rows(existing_df)
    new_ids = collect_sorted_rows(updated_df.filter("stored_id IS NULL"), "id")
    assert len(set(new_ids)) == len(members) - existing_df.count()
    assert min(new_ids) > max(collect_sorted_rows(existing_df, "id"))


def test_date_dimension_derives_calendar_attributes_for_new_dates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.grow(star.DATE, make_df(spark, [("2024-12-29",)], "calendar string"))
    assert collect_sorted_rows(warehouse.table(star.DATE).read().drop("id")) == [
        (2024, 4, 12, 1, 29, "2024-12-29", "day")
    ]
    assert len(warehouse.date_ids([date(2024, 12, 29), date(2024, 12, 30)])) == 1
