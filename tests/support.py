"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlencode

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.definitions import load_sql_definition
from clickloom.functions.calendar import utc_date
from clickloom.sources.tables import SCHEMAS
from clickloom.storage.files import Folder

# Midnight UTC on Monday, 6 January 2025.
MONDAY_MS = 1_736_121_600_000

_row_numbers = count()


def make_event(
    access_time: int = MONDAY_MS, uid: str = "u1", event_name: str = "e_pv", **overrides
) -> dict:
    """Build an event log record. The row key's sequence number increases with each call."""
    defaults = {
        "ip": "10.0.0.1",
        "country": "C",
        "province": "P",
        "city": "X",
        "sid": "s1",
        "platform": "pc",
    }
    key_fields = {"access_time": access_time, "uid": uid, "event_name": event_name}
    return {
        "row_key": f"{access_time}_{next(_row_numbers):08d}",
        **key_fields,
        **defaults,
        **overrides,
    }


def make_log_line(
    access_time: int | str = MONDAY_MS, ip: str = "10.0.0.1", **params
) -> str:
    """Build a raw log line, defaulting to a page view by visitor u1."""
    return f"{ip}|{access_time}|host:80|/b.gif?{urlencode({'en': 'e_pv', 'uid': 'u1', **params})}"


def make_rule_line(start: int | str, end: int | str, location: str = "C|P|X") -> str:
    """Build a line of the IP range file."""
    return f"-|-|{start}|{end}|-|{location}"


def millis_to_datetime(millis: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def write_tables(data_dir: Path, tables: dict[str, list]) -> None:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Build an events DataFrame with the `event_date` column that reports expect."""
    return make_df(spark, events, SCHEMAS["event_log"]).withColumn(
        "event_date", utc_date(col("access_time"))
    )


def collect_sorted_rows(result: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, optionally selecting `columns` from a DataFrame."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").collect()
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the named reference SQL query."""
    expected = connect_duckdb(data_dir).sql(load_sql_definition(query_name))
    spark_type_names = {"varchar": "string", "integer": "int"}
    types = [
        spark_type_names.get(type_name, type_name)
        for type_name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} against {expected.columns} {types}"
    assert_same_rows(result, expected.fetchall())


@contextmanager
def stop_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between writing a table's new files and committing them, and expect the job to raise."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
