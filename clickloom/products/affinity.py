"""Market basket analysis of product views by visit or visitor. All counts are exact and include crawler traffic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    length,
    product,
    size,
)

from clickloom.journeys.visits import visit_events
from clickloom.operators import baskets
from clickloom.operators.lookup import Lookup
from clickloom.reports.products import extract_product_views
from clickloom.runtime import materialize


def build_visit_baskets(events: DataFrame) -> DataFrame:
    """Return the distinct products (`item`) viewed in each visit (`basket`)."""
    visit_key = concat_ws(":", length("uid"), "uid", "sid")
    return materialize(
        extract_product_views(visit_events(events))
        .select(visit_key, "product_id")
        .toDF("basket", "item")
        .distinct()
    )


def build_visitor_baskets(events: DataFrame) -> DataFrame:
    """Return the distinct products (`item`) viewed by each visitor (`basket`)."""
    return materialize(
        extract_product_views(events)
        .select("uid", "product_id")
        .toDF("basket", "item")
        .distinct()
    )


def find_products_viewed_together(
    events: DataFrame, k: int = 5, min_visits: int = 2
) -> DataFrame:
    """Return the top `k` co-viewed products for each product, ranked by shared visits.

    `confidence` is the fraction of the product's visits that also viewed the other product.
    """
    items = build_visit_baskets(events)
    return (
        baskets.find_top_cooccurring_items(items, k, min_visits)
        .join(baskets.count_baskets_per_item(items), "item")
        .select(
            col("item").alias("product_id"),
            col("other").alias("other_product_id"),
            "rank_no",
            col("shared").alias("shared_visits"),
            (col("shared") / col("baskets")).alias("confidence"),
        )
    )


def find_similar_product_audiences(
    events: DataFrame, min_similarity: float = 0.5, min_visitors: int = 3
) -> DataFrame:
    """Return the product pairs whose visitor sets have a Jaccard similarity of at least `min_similarity`."""
    pairs = baskets.find_similar_items(
        build_visitor_baskets(events), min_similarity, min_visitors
    )
    return pairs.toDF(
        "product_id", "other_product_id", "shared_visitors", "overlap_share"
    )


def find_frequent_product_sets(
    events: DataFrame, support_divisor: int = 1000, min_visits: int = 3
) -> DataFrame:
    """Return product pairs and triples viewed together in at least 1 / `support_divisor` of visits with product views.

    `lift` is the ratio of observed support to the support expected if the products were viewed independently.
    """
    items = build_visit_baskets(events)
    visit_count = items.select("basket").distinct().count()
    min_support = max(min_visits, math.ceil(visit_count / support_divisor))
    frequent_items = Lookup(
        baskets.count_baskets_per_item(items).filter(col("baskets") >= min_support)
    )
    exploded_itemsets = frequent_items.join(
        baskets.find_frequent_itemsets(items, frequent_items, min_support).withColumn(
            "item", explode("items")
        ),
        ["item"],
    )
    return (
        exploded_itemsets.groupBy("items", "shared")
        .agg(product(col("baskets") / visit_count).alias("expected_share"))
        .select(
            array_join(col("items").cast("array<string>"), ",").alias("product_set"),
            size("items").alias("set_size"),
            col("shared").alias("basket_count"),
            (col("shared") / visit_count / col("expected_share")).alias("lift"),
        )
    )
