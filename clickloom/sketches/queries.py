"""Approximate queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.runtime import new_scratch_path
from clickloom.sketches import estimates
from clickloom.sources.tables import read_events


def approx_location_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily visitors and sessions per city, province and country."""
    return estimates.estimate_location_visitors(read_events(spark, data_dir))


def approx_period_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per province and estimate trailing 1-, 7- and 28-day reach from the sketches alone."""
    sketch_store = estimates.ReachSketchStore(spark, new_scratch_path(spark, "reach"))
    sketch_store.update(read_events(spark, data_dir))
    return sketch_store.trailing_reach()


def approx_day_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared visitors for each pair of days."""
    return estimates.approx_day_overlap(read_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration and depth, per day and platform."""
    return estimates.estimate_session_quantiles(read_events(spark, data_dir))
