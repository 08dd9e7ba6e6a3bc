"""Product recommendations by matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008)."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickloom.operators.inner_products import find_top_inner_products
from clickloom.operators.lookup import Lookup
from clickloom.operators.ranking import with_surrogate_ids
from clickloom.products.affinity import build_visitor_baskets
from clickloom.runtime import materialize

VIEWS_PER_BLOCK = 1_000_000


def recommend_products(
    history: DataFrame,
    k: int = 10,
    rank: int = 32,
    confidence: float = 10.0,
    regularization: float = 1.0,
) -> DataFrame:
    """Recommend the top `k` unseen products for each visitor, from those viewed by other visitors.

    ALS is fitted on all viewed products, without generating pairs. The top-k search is exact, so a visitor gets
    fewer than `k` recommendations only if there are too few unseen products.
    """
    baskets = build_visitor_baskets(history)
    users = Lookup(
        with_surrogate_ids(baskets.groupBy("basket").count(), "basket", "user_no"),
        views=F.sum("count"),
    )
    if not users.row_count:
        return baskets.select(
            col("basket").alias("uid"),
            lit(1).alias("rank_no"),
            col("item").alias("product_id"),
        )
    items = Lookup(
        with_surrogate_ids(baskets.select("item").distinct(), "item", "item_no")
    )
    views = materialize(
        items.join(users.join(baskets, ["basket"]), ["item"]).select(
            "user_no", "item_no"
        )
    )

    als = ALS(
        rank=rank, regParam=regularization, implicitPrefs=True, alpha=confidence, seed=0
    )
    num_blocks = users.measured["views"] // VIEWS_PER_BLOCK + 2
    als.setParams(
        userCol="user_no",
        itemCol="item_no",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
    )
    model = als.fit(views.withColumn("rating", lit(1.0)))
    top_k = materialize(
        find_top_inner_products(model.userFactors, model.itemFactors, views, k)
    )
    recommendations = items.join(top_k, ["item_no"]).join(users.table, "user_no")
    return recommendations.select(
        col("basket").alias("uid"), "rank_no", col("item").alias("product_id")
    )
