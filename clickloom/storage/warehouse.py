"""Load reports into the star schema and read them back by natural key.

Dimensions are committed before the facts that reference them, and each table commit is atomic. A failed job leaves at
worst a few unreferenced dimension members, and rerunning it completes the load. Jobs can run concurrently: on a write
conflict, a job recomputes its surrogate keys or merged facts and retries.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    to_date,
    xxhash64,
    zeroifnull,
)

from clickloom.operators.union import union_all
from clickloom.operators.upsert import upsert
from clickloom.runtime import run_concurrently
from clickloom.schema import ALL
from clickloom.storage.star import DATE, DIMENSIONS, Dimension, Fact
from clickloom.storage.table import Table

_ID_BUCKETS = 16


def build_new_members(
    dimension: Dimension, incoming_df: DataFrame, existing_df: DataFrame, max_id: int
) -> DataFrame:
    """Build dimension rows for incoming members not in `existing_df`, with deterministic ids above `max_id`.

    Members are hashed into buckets with interleaved ids, which keeps ids nearly dense without a single-partition window.
    """
    natural_key = list(dimension.key)
    bucket = pmod(xxhash64(*natural_key), lit(_ID_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    new_keys_df = (
        incoming_df.select(natural_key)
        .distinct()
        .join(existing_df, natural_key, "left_anti")
    )
    return new_keys_df.withColumns(
        {
            "id": max_id + 1 + index_in_bucket * _ID_BUCKETS + bucket,
            **dimension.describe(),
        }
    )


def with_natural_keys(report_df: DataFrame) -> DataFrame:
    """Map report columns to the dimensions' natural keys. Province-level reports get `ALL` as their city."""
    day = col("event_date").cast("string")
    city = col("city") if "city" in report_df.columns else lit(ALL)
    keyed_df = report_df.withColumns({"calendar": day, "created": day, "city": city})
    return keyed_df.withColumnRenamed("platform", "platform_name")


def with_dimension_ids(
    df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key. If a natural key is duplicated, use its lowest id."""
    for dimension, members_df in dimensions.items():
        lookup_df = members_df.groupBy(*dimension.key).agg(
            F.min("id").alias(dimension.id_column)
        )
        df = df.join(lookup_df, list(dimension.key))
    return df


def resolve_dimension_ids(
    facts_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace surrogate keys with their dimension columns, dropping facts that have no matching member."""
    for dimension, members_df in dimensions.items():
        facts_df = facts_df.join(
            members_df.withColumnRenamed("id", dimension.id_column), dimension.id_column
        )
    return facts_df.drop(*(dimension.id_column for dimension in dimensions))


class Warehouse:
    """The star schema under `root`. Fact tables are partitioned by their date id.

    Input reports have `event_date`, `platform` and location names. They are read repeatedly, so materialize them first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._tables: dict[Dimension | Fact, Table] = {}
        # Safe to cache: ids are immutable, and there is at most one entry per calendar day.
        self._date_ids: dict[str, list[int]] = {}

    def table(self, part: Dimension | Fact) -> Table:
        """Return the table that stores a dimension or fact."""
        if part not in self._tables:
            partition_by = DATE.id_column if isinstance(part, Fact) else None
            self._tables[part] = Table(
                self.spark, f"{self._root}/{part.name}", part.schema, partition_by
            )
        return self._tables[part]

    def import_tables(self, tables: Mapping[Dimension | Fact, DataFrame]) -> None:
        """Bootstrap the warehouse from an existing star schema, preserving its surrogate keys.

        Ids referenced by orphaned facts are also reserved, so those facts never join to a new member.
        """
        if existing_tables := [
            part.name for part in tables if self.table(part).version
        ]:
            raise ValueError(f"the warehouse already has {', '.join(existing_tables)}")

        observations = {part: Observation() for part in tables}

        def get_observed_max_id(dimension: Dimension) -> int:
            referencing_facts = [
                fact
                for fact in tables
                if isinstance(fact, Fact) and dimension in fact.dimensions
            ]
            return max(
                observations[part].get[dimension.id_column]
                for part in [dimension, *referencing_facts]
            )

        def import_table(part: Dimension | Fact) -> None:
            is_fact = isinstance(part, Fact)
            id_columns = (
                dict(zip(part.id_columns, part.id_columns))
                if is_fact
                else {part.id_column: "id"}
            )
            max_ids = (
                zeroifnull(F.max(column)).alias(name)
                for name, column in id_columns.items()
            )
            metadata = (
                {} if is_fact else {"highest_id": lambda: get_observed_max_id(part)}
            )
            self.table(part).append(
                tables[part].observe(observations[part], *max_ids),
                rebalance=False,
                **metadata,
            )

        for table_type in (Fact, Dimension):
            run_concurrently(
                self.spark,
                import_table,
                [part for part in tables if isinstance(part, table_type)],
            )

    def grow(self, dimension: Dimension, members_df: DataFrame) -> None:
        """Insert missing dimension members. Existing ids never change, and new ids are above the current maximum."""

        def insert_members(table: Table) -> None:
            observation = Observation()
            new_members_df = build_new_members(
                dimension, members_df, table.read(), _get_max_id(table)
            )
            table.append(
                new_members_df.observe(observation, F.max("id").alias("id")),
                rebalance=False,
                only_if=lambda: observation.get["id"] is not None,
                highest_id=lambda: observation.get["id"],
            )

        self.table(dimension).update(insert_members)

    def attach_ids(
        self,
        reports: Mapping[Fact, DataFrame],
        days: Iterable[date],
        insert_missing=True,
    ) -> dict[Fact, DataFrame]:
        """Convert the reports for `days` to fact rows, updating each dimension once for all reports.

        Disable `insert_missing` if all dimension members are known to exist.
        """
        keyed_reports, days = {
            fact: with_natural_keys(df) for fact, df in reports.items()
        }, sorted(map(str, days))

        def update_dimension(dimension: Dimension) -> None:
            key_dfs = [
                df.select(*dimension.key)
                for fact, df in keyed_reports.items()
                if dimension in fact.dimensions
            ]
            if dimension is DATE:
                self.table(DATE).update(lambda table: self._add_days(table, days))
            elif key_dfs and insert_missing:
                self.grow(dimension, union_all(key_dfs))

        run_concurrently(self.spark, update_dimension, DIMENSIONS)
        date_ids = from_json(
            lit(json.dumps({day: self._date_ids[day][0] for day in days})),
            "map<string, bigint>",
        )

        def build_fact_rows(fact: Fact) -> DataFrame:
            dimensions = {
                dimension: self.table(dimension).read()
                for dimension in fact.dimensions
                if dimension is not DATE
            }
            facts_df = keyed_reports[fact].withColumn(
                DATE.id_column, date_ids[col("calendar")]
            )
            return with_dimension_ids(facts_df, dimensions).select(
                self.table(fact).schema.names
            )

        return {fact: build_fact_rows(fact) for fact in keyed_reports}

    def replace_days(
        self, facts: Mapping[Fact, DataFrame], days: Iterable[date]
    ) -> None:
        """Overwrite the partitions for `days` in each fact table. Days with no new rows are cleared."""
        date_ids = self.date_ids(days)
        run_concurrently(
            self.spark,
            lambda fact: self.table(fact).replace(facts[fact], date_ids),
            facts,
        )

    def upsert(
        self,
        fact: Fact,
        report_df: DataFrame,
        days: list[date],
        insert_missing: bool = True,
    ) -> None:
        """Upsert a report for `days`: update measures of matching rows and insert the rest. Other days are unchanged."""
        updates_df = self.attach_ids({fact: report_df}, days, insert_missing)[fact]
        date_ids = self.date_ids(days)

        def merge_updates(table: Table) -> None:
            table.replace(
                upsert(
                    table.read(date_ids), updates_df, fact.id_columns, keep=["created"]
                ),
                rebalance=False,
            )

        self.table(fact).update(merge_updates)

    def read(self, fact: Fact) -> DataFrame:
        """Read a fact table with natural keys in place of surrogate keys."""
        facts_df = self.table(fact).read()
        dimensions = {
            dimension: self.table(dimension).read().select("id", *dimension.key)
            for dimension in fact.dimensions
        }
        natural_keys = [
            column for dimension in fact.dimensions for column in dimension.key
        ]
        return resolve_dimension_ids(facts_df, dimensions).select(
            *natural_keys, *facts_df.drop(*fact.id_columns).columns
        )

    def read_report(self, fact: Fact) -> DataFrame:
        """Read a fact table with the column names of its source report."""
        facts_df = (
            self.read(fact).drop("created").withColumn("calendar", to_date("calendar"))
        )
        return facts_df.withColumnsRenamed(
            {"calendar": "event_date", "platform_name": "platform"}
        )

    def date_ids(self, days: Iterable[date | str]) -> list[int]:
        """Look up and cache the date dimension ids for `days`."""
        days = list(map(str, days))
        if uncached_days := [day for day in days if day not in self._date_ids]:
            dates_df = (
                self.table(DATE)
                .read()
                .filter(col("calendar").isin(uncached_days))
                .select("calendar", "id")
            )
            rows_by_day = groupby(sorted(dates_df.collect()), lambda row: row.calendar)
            self._date_ids |= {
                day: [row.id for row in rows] for day, rows in rows_by_day
            }
        return [date_id for day in days for date_id in self._date_ids.get(day, [])]

    def _add_days(self, table: Table, days: list[str]) -> None:
        self.date_ids(days)
        if missing_days := [day for day in days if day not in self._date_ids]:
            next_id = _get_max_id(table) + 1
            dates_df = self.spark.range(1, numPartitions=1).select(
                posexplode(lit(missing_days)).alias("id", "calendar")
            )
            new_members_df = dates_df.withColumns(
                {"id": col("id").cast("bigint") + next_id, **DATE.describe()}
            )
            table.append(
                new_members_df,
                rebalance=False,
                highest_id=next_id + len(missing_days) - 1,
            )
            self._date_ids |= {
                day: [next_id + offset] for offset, day in enumerate(missing_days)
            }


def _get_max_id(dimension_table: Table) -> int:
    """Return the highest used or reserved id, scanning the table only if it is missing from the commit metadata."""
    metadata = dimension_table.notes
    if "highest_id" in metadata or not dimension_table.partitions:
        return metadata.get("highest_id", 0)
    return max(
        dimension_table.read().agg(F.max("id")).first()[0] or 0,
        metadata.get("reserved_id", 0),
    )
