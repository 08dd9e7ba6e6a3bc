"""Subtotals and exact distinct counts across multiple rollup levels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from clickloom.functions.events import (
    is_event,
    is_page_view,
    dimension_label,
    coalesce_unknown,
)
from clickloom.schema import ALL, LAUNCH

# Target number of events per distinct-count task. An event counts once for each rollup cell it belongs to.
CELL_EVENTS_PER_TASK = 500_000


class RollupSpec:
    """The grouping sets of a report: fixed key columns plus hierarchies that roll up to 'all'.

    A cell is one group at one rollup level. For example, `RollupSpec(["event_date", "country"], ["province", "city"])`
    has one cell per city, province and country for each day.
    """

    def __init__(self, fixed: Sequence[str], *hierarchies: Sequence[str]):
        self.fixed = list(fixed)
        self.rolled_up = list(chain(*hierarchies))
        self.keys = self.fixed + self.rolled_up
        prefixes = [
            [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
            for hierarchy in hierarchies
        ]
        self.levels = [
            [*fixed, *chain(*combination)] for combination in product(*prefixes)
        ]

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Relabel missing and literal 'all' values so they are not mistaken for subtotals."""
        return rows.withColumns(
            {column: dimension_label(column) for column in self.rolled_up}
        )

    def group(self, rows: DataFrame, *extra_groupings: Sequence[str]) -> GroupedData:
        """Group by every combination of a rollup level and a column list in `extra_groupings`."""
        extra_groupings = extra_groupings or ([],)
        grouping_sets = [
            [*level, *columns] for level in self.levels for columns in extra_groupings
        ]
        return self.labelled(rows).groupingSets(
            grouping_sets, *self.keys, *dict.fromkeys(chain(*extra_groupings))
        )

    def name_subtotals(self, aggregated: DataFrame) -> DataFrame:
        """Fill the nulls that `group` leaves in rolled-up keys with 'all'."""
        return aggregated.withColumns(
            {column: coalesce(column, lit(ALL)) for column in self.rolled_up}
        )

    def aggregate(
        self, rows: DataFrame, *measures: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate `measures` at every rollup level, additionally grouping by the `by` columns."""
        return self.name_subtotals(self.group(rows, by).agg(*measures))

    def expand(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per rollup level. Unlike `group`, this preserves the input partitioning."""

        def key_for_level(column: str) -> Column:
            level_indices = [
                index for index, level in enumerate(self.levels) if column in level
            ]
            return when(col("_level").isin(level_indices), col(column)).otherwise(ALL)

        expanded = self.labelled(rows).withColumn(
            "_level", explode(lit(list(range(len(self.levels)))))
        )
        return expanded.withColumns(
            {column: key_for_level(column) for column in self.rolled_up}
        ).drop("_level")

    def occupied(self, rows: DataFrame) -> DataFrame:
        """Return the distinct keys of all non-empty rollup cells."""
        return self.expand(rows.select(self.keys).distinct()).distinct()


def compute_audience_metrics(
    events: DataFrame, spec: RollupSpec, event_count: int | None = None
) -> DataFrame:
    """Compute exact `visitors`, `sessions`, `bounces`, `launches` and `page_views` per rollup cell."""
    tasks = audience_tasks(events, len(spec.levels), event_count)
    return aggregate_audience_members(
        audience_members(events, spec.keys, spread_by=spec.fixed, tasks=tasks), spec
    )


def audience_tasks(
    events: DataFrame, cells_per_event: int, event_count: int | None = None
) -> int | None:
    """Return the number of distinct-count tasks, or None if `events` is small enough to let Spark choose.

    Spark sizes tasks by shuffle bytes, but a task holds each visitor and session once per cell it belongs to.
    Pass `event_count`, if known, to avoid an extra scan of the events.
    """
    event_count = events.count() if event_count is None else event_count
    tasks = math.ceil(event_count * cells_per_event / CELL_EVENTS_PER_TASK)
    return (
        max(tasks, events.sparkSession.sparkContext.defaultParallelism)
        if tasks > 1
        else None
    )


def audience_members(
    events: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
    **counts: Column,
) -> DataFrame:
    """Aggregate events by `keys` and `member` (a visitor or session), then repartition by `member` and `spread_by`.

    Each row has `events`, `launches` and `page_views` counts; `counts` can override these aggregates.
    Map-side aggregation reduces high-volume members, which end up with at most one row per key combination.
    `tasks` is the number of partitions, as returned by `audience_tasks`.
    """
    aggs = {
        "events": count("*"),
        "launches": count_if(is_event(LAUNCH)),
        "page_views": count_if(is_page_view()),
    }
    members = (
        events.withColumn("sid", coalesce_unknown("sid"))
        .groupingSets([[*keys, "uid"], [*keys, "sid"]], *keys, "uid", "sid")
        .agg(*(expr.alias(name) for name, expr in (aggs | counts).items()))
        .select(
            *keys,
            col("sid").isNotNull().alias("is_session"),
            coalesce("uid", "sid").alias("member"),
            *aggs,
        )
    )
    return (
        members.repartition(tasks, "member", *spread_by)
        if tasks
        else members.repartition("member", *spread_by)
    )


def aggregate_audience_members(members: DataFrame, spec: RollupSpec) -> DataFrame:
    """Aggregate the output of `audience_members` into the totals returned by `compute_audience_metrics`.

    Distinct counts and bounces are non-additive, so each rollup level is counted separately. A member's rows for a
    given cell are already in the same partition, so extra levels add no shuffle volume.
    """
    member_totals = (
        spec.expand(members)
        .groupBy(*spec.keys, "is_session", "member")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("events", "launches", "page_views")
            )
        )
    )
    is_session = col("is_session")
    return member_totals.groupBy(*spec.keys).agg(
        count_if(~is_session).alias("visitors"),
        count_if(is_session).alias("sessions"),
        count_if(is_session & (col("events") == 1)).alias("bounces"),
        F.sum(when(is_session, col("launches"))).alias("launches"),
        F.sum(when(is_session, col("page_views"))).alias("page_views"),
    )
