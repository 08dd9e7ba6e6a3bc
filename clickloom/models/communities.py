"""Detect communities of products that visitors browse together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, xxhash64

from clickloom.operators.baskets import count_baskets_per_item
from clickloom.operators.communities import louvain
from clickloom.operators.lookup import Lookup
from clickloom.products.affinity import build_visit_baskets
from clickloom.runtime import materialize


def product_communities(events: DataFrame) -> DataFrame:
    """Assign every product viewed in a visit to a community, identified by its most visited product.

    The bipartite graph links each visit to the products it viewed. This counts every view without generating product
    pairs, so a crawler's weight is only linear in its views. A product only ever viewed alone is a singleton community.
    """
    items = build_visit_baskets(events)
    multi_item_visits = items.groupBy("basket").count().filter(col("count") > 1)
    # Product ids are never negative, so visits use negative vertex ids to avoid collisions.
    edges = (
        Lookup(multi_item_visits)
        .join(items, ["basket"])
        .select(xxhash64("basket").bitwiseOR(-(2**63)), "item", lit(1))
    )
    assignments = louvain(edges.toDF("source", "target", "weight")).toDF(
        "item", "community"
    )
    products = materialize(
        count_baskets_per_item(items)
        .join(assignments, "item", "left")
        .withColumn("community", coalesce("community", "item"))
    )
    communities = products.groupBy("community").agg(
        min_by("item", struct(-col("baskets"), "item")).alias("community_id"),
        count("*").alias("community_size"),
    )
    return (
        Lookup(communities)
        .join(products, ["community"])
        .select(
            col("item").alias("product_id"),
            "community_id",
            "community_size",
            col("baskets").alias("visits"),
        )
    )
