"""Approximate distinct counts, overlaps and quantiles. Only sketches are shuffled, never visitor IDs.

IDs are hashed before being added to a sketch, because the sketch functions ignore empty strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    xxhash64,
)

from clickloom.functions.events import is_page_view, coalesce_unknown
from clickloom.operators.calendar import last_day
from clickloom.reports.sessions import BY_PLATFORM, session_metrics
from clickloom.reports.traffic import BY_LOCATION
from clickloom.runtime import materialize
from clickloom.schema import PROVINCE_KEY
from clickloom.storage.table import Table

# Standard error is 0.8% for HyperLogLog with 2^14 registers, and 0.6% of the union for a theta sketch with 2^15 entries.
HLL_BITS = 14
THETA_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_location_visitors(events: DataFrame) -> DataFrame:
    """Estimate daily visitors and sessions per city, province and country, alongside exact page view counts.

    Sketches are built once per city, then merged for the higher rollup levels.
    """
    city_sketches = events.groupBy(*BY_LOCATION.keys).agg(
        count_if(is_page_view()).alias("pv"),
        _build_hll_sketch(col("uid")).alias("uv"),
        _build_hll_sketch(coalesce_unknown("sid")).alias("sn"),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketch)).alias(f"{sketch}_estimate")
        for sketch in ("uv", "sn")
    )
    return BY_LOCATION.aggregate(city_sketches, F.sum("pv").alias("pv"), *estimates)


class ReachSketchStore:
    """A table at `path` of HLL visitor sketches per day and province, used to estimate reach over any period."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "country string, province string, event_date date, event_count bigint, visitors binary"
        self.table = Table(spark, path, schema, partition_by="event_date")

    def update(self, events: DataFrame) -> None:
        """Build daily sketches and overwrite the matching date partitions. `events` must contain complete days."""
        aggregations = count("*").alias("event_count"), _build_hll_sketch(
            col("uid")
        ).alias("visitors")
        self.table.replace(
            events.groupBy(*PROVINCE_KEY, "event_date").agg(*aggregations)
        )

    def trailing_reach(self, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Compute trailing-window event counts and estimated visitors for each stored day, without scanning events."""

        def build_window_metrics(days: int) -> Column:
            window = (
                Window.partitionBy(*PROVINCE_KEY)
                .orderBy(unix_date("event_date"))
                .rangeBetween(1 - days, 0)
            )
            return struct(
                lit(days).alias("window_days"),
                F.sum("event_count").over(window).alias("event_count"),
                hll_sketch_estimate(hll_union_agg("visitors").over(window)).alias(
                    "reach_estimate"
                ),
            )

        window_metrics = self.table.read().withColumn(
            "windows", array(*map(build_window_metrics, window_days))
        )
        return window_metrics.select(*PROVINCE_KEY, "event_date", inline("windows"))


def approx_day_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of shared visitors for each pair of days with events."""
    daily_sketches = materialize(
        events.groupBy("event_date").agg(
            theta_sketch_agg(xxhash64("uid"), THETA_BITS).alias("sketch")
        )
    )
    date_pairs = (
        daily_sketches.select(
            col("event_date").alias("first_date"),
            last_day(daily_sketches).alias("last_day"),
        )
        .filter(col("first_date") < col("last_day"))
        .select(
            "first_date",
            explode(sequence(date_add("first_date", 1), "last_day")).alias(
                "second_date"
            ),
        )
    )
    overlap = theta_sketch_estimate(theta_intersection("first_sketch", "second_sketch"))
    return (
        date_pairs.join(
            daily_sketches.toDF("second_date", "second_sketch"), "second_date"
        )
        .join(daily_sketches.toDF("first_date", "first_sketch"), "first_date")
        .select("first_date", "second_date", overlap.alias("shared_estimate"))
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate session duration and depth percentiles per day and platform, using observed values (no interpolation)."""
    metrics = ["visit_seconds", "visit_steps"]
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        session_metrics(events)
        .groupBy(*BY_PLATFORM.keys)
        .agg(
            count("*").alias("session_count"),
            *(
                percentile_approx(metric, quantiles, QUANTILE_ACCURACY).alias(metric)
                for metric in metrics
            ),
        )
        .unpivot([*BY_PLATFORM.keys, "session_count"], metrics, "measure", "estimates")
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "percent_no", "estimate"
            ),
        )
        .select(*BY_PLATFORM.keys, "measure", "percent_no", "session_count", "estimate")
    )


def _build_hll_sketch(id_col: Column) -> Column:
    return hll_sketch_agg(xxhash64(id_col), HLL_BITS)
