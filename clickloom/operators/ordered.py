"""Skew-aware window functions for groups of any size.

A standard window sends an entire group to one task, and a single shared visitor id or topic shard can hold a third of
all rows. These hot keys are split into slices of similar size, however their rows are distributed over time. Slices
are processed independently, and only one or two rows per slice are brought together to carry values across slice
boundaries. Other keys use a standard window. The input is read more than once, so materialize it first if it is
expensive to compute. Pass `skew` to reuse a profile of the same rows and keys and skip the counting pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from clickloom.operators.skew import SkewProfile

EVENT_ORDER = ("access_time", "row_key")


def with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of `columns` in each group, null at group boundaries."""
    skew = skew or SkewProfile(events, keys)

    def build_lag_lead(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return {
            "previous": lag(struct(*columns)).over(window),
            "next": lead(struct(*columns)).over(window),
        }

    def apply_sliced_window(skewed_df: DataFrame) -> DataFrame:
        sliced = (
            skew.sliced(skewed_df, order)
            .withColumns(build_lag_lead(*keys, "_slice"))
            .drop("_slice")
        )
        is_boundary = col("previous").isNull() | col("next").isNull()
        boundary_cols = {
            name: coalesce(name, fallback)
            for name, fallback in build_lag_lead(*keys).items()
        }
        return sliced.filter(~is_boundary).unionByName(
            sliced.filter(is_boundary).withColumns(boundary_cols)
        )

    return skew.split(
        events,
        lambda unskewed_df: unskewed_df.withColumns(build_lag_lead(*keys)),
        apply_sliced_window,
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    keys: Sequence[str],
    order: Sequence[str | Column] = EVENT_ORDER,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add `output_col` with the running `agg_func` (F.sum, F.min or F.max) of `value_col` in each group.

    The window frame includes the current row and its ties. `order` is ascending. Tied rows stay in the same slice, so
    end `order` with an id as a tiebreaker if a large number of rows can tie.
    """
    skew = skew or SkewProfile(df, keys)

    def apply_standard_window(unskewed_df: DataFrame) -> DataFrame:
        return unskewed_df.withColumn(
            output_col,
            agg_func(value_col).over(Window.partitionBy(*keys).orderBy(*order)),
        )

    def apply_sliced_window(skewed_df: DataFrame) -> DataFrame:
        sliced = skew.sliced(skewed_df, order)
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            sliced.groupBy(*keys, "_slice")
            .agg(agg_func(value_col).alias(value_col))
            .withColumn(value_col, agg_func(value_col).over(preceding_slices))
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order)
        return (
            sliced.withColumn("_is_row", lit(True))
            .unionByName(prefix_aggregates, allowMissingColumns=True)
            .withColumn(output_col, agg_func(value_col).over(slice_window))
            .filter("_is_row")
            .drop("_slice", "_is_row")
        )

    return skew.split(df, apply_standard_window, apply_sliced_window)
