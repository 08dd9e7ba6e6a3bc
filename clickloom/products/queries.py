"""Query entry points that run product analytics against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.products import affinity, trends
from clickloom.sources.tables import read_events


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five other products most often viewed in the same visit."""
    return affinity.find_products_viewed_together(read_events(spark, data_dir))


def similar_product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs whose visitor sets have a high Jaccard similarity."""
    return affinity.find_similar_product_audiences(read_events(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs and triples frequently viewed in the same visit, as bundle candidates."""
    return affinity.find_frequent_product_sets(read_events(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by increase in views over the previous seven-day average."""
    return trends.trending_products(read_events(spark, data_dir))
