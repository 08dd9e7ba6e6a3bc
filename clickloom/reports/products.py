"""Product view reports by region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
)

from clickloom.functions.events import is_event, dimension_label, product_number
from clickloom.operators.ranking import top_per_group
from clickloom.schema import ALL, PRODUCT_VIEW, PROVINCE_KEY

DAY_AND_PROVINCE = ("event_date", *PROVINCE_KEY)


def extract_product_views(events: DataFrame) -> DataFrame:
    """Return product view events with `product_id` parsed as a number, dropping invalid IDs."""
    views = events.filter(is_event(PRODUCT_VIEW)).withColumn(
        "product_id", product_number()
    )
    return views.filter(col("product_id").isNotNull())


def count_city_product_views(events: DataFrame) -> DataFrame:
    """Compute `view_count` per day, city and product."""
    keys = (
        "event_date",
        "country",
        dimension_label("province"),
        dimension_label("city"),
        "product_id",
    )
    return (
        extract_product_views(events).groupBy(*keys).agg(count("*").alias("view_count"))
    )


def aggregate_province_product_views(city_views: DataFrame) -> DataFrame:
    """Roll up `count_city_product_views` output by province, listing the distinct cities in `city_infos`."""
    return city_views.groupBy(*DAY_AND_PROVINCE, "product_id").agg(
        F.sum("view_count").alias("view_count"),
        array_join(sort_array(collect_list("city")), ",").alias("city_infos"),
    )


def regional_product_views(events: DataFrame) -> DataFrame:
    """Count daily views per product and city, with province subtotals under the city label 'all'."""
    city_views = count_city_product_views(events)
    province_views = aggregate_province_product_views(city_views).withColumn(
        "city", lit(ALL)
    )
    return city_views.withColumn("city_infos", col("city")).unionByName(province_views)


def area_top_products(events: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most viewed products per day and province, breaking ties by lowest product ID."""
    province_views = aggregate_province_product_views(count_city_product_views(events))
    top_products = top_per_group(
        province_views, DAY_AND_PROVINCE, [desc("view_count"), "product_id"], k
    )
    return top_products.drop("rank_no").withColumnRenamed(
        "view_count", "browser_product_count"
    )
