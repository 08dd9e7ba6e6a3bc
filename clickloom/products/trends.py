"""Trending product detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, desc, lit, unix_date

from clickloom.operators.calendar import first_day
from clickloom.operators.ranking import top_per_group
from clickloom.reports.products import extract_product_views


def trending_products(
    events: DataFrame, k: int = 10, baseline_days: int = 7
) -> DataFrame:
    """Return each day's top `k` products by increase in views over the average of the preceding `baseline_days`.

    `gain` is that increase multiplied by `baseline_days`, so it is an integer. Days without a full baseline window are
    excluded.
    """
    window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    trending = (
        extract_product_views(events)
        .groupBy("event_date", "product_id")
        .agg(count("*").alias("view_count"))
        .withColumn(
            "previous_views", coalesce(F.sum("view_count").over(window), lit(0))
        )
        .withColumn("gain", baseline_days * col("view_count") - col("previous_views"))
        .filter(
            (col("gain") > 0)
            & (col("event_date") >= date_add(first_day(events), baseline_days))
        )
    )
    top_products = top_per_group(
        trending, ["event_date"], [desc("gain"), "product_id"], k
    )
    return top_products.select(
        "event_date", "product_id", "rank_no", "view_count", "previous_views", "gain"
    )
