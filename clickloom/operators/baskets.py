"""Exact co-occurrence counts for integer items in baskets of any size.

Pair expansion for large baskets is avoided where possible, and otherwise distributed across all tasks in tiles.
`items` is always a materialized DataFrame of distinct (`basket`, `item`) rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.operators.lookup import Lookup
from clickloom.operators.ranking import top_per_group
from clickloom.runtime import materialize, get_shuffle_partitions

LARGE_BASKET_THRESHOLD = 512
# Maximum number of oversized groups to probe during pattern mining, largest first; the rest are expanded in tiles.
MAX_OVERSIZED_GROUPS = 10_000
# Approximate number of baskets per chunk when probing an item's baskets.
PROBE_BASKETS = 2048
# Prevents floating-point error from rounding an integer bound up to the next integer.
_ROUNDING_TOLERANCE = 1e-6
_TRIPLE_COLUMNS = ("first", "second", "third")


def count_baskets_per_item(items: DataFrame) -> DataFrame:
    """Return the number of `baskets` that contain each item."""
    return items.groupBy("item").agg(count("*").alias("baskets"))


def find_top_cooccurring_items(
    items: DataFrame,
    k: int,
    min_shared: int = 2,
    long_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the top `k` `other` items for each `item`, ranked by the number of `shared` baskets.

    Pairs must share at least `min_shared` baskets, and ties go to the lower item id. Baskets of up to `long_basket`
    items are expanded into pairs, at a bounded cost per row. Larger baskets count equally, but are only probed for
    candidates: the pairs found in small baskets, and the top pairs within the large baskets alone.
    """
    large_baskets = Lookup(
        items.groupBy("basket").count().filter(col("count") > long_basket)
    )
    pairs = _count_pairs(
        _deduplicate_baskets(large_baskets.join(items, ["basket"], "left_anti"))
    )
    if large_baskets.row_count:
        large_basket_items = materialize(
            large_baskets.join(items, ["basket"], "left_semi")
        )
        candidates = _find_large_basket_candidates(
            large_basket_items, k, min_shared, long_basket
        ).select(
            least("item", "other").alias("item"),
            greatest("item", "other").alias("other"),
            lit(0).alias("shared"),
        )
        pairs = materialize(_sum_shared_counts(pairs.unionByName(candidates)))
        pairs = _sum_shared_counts(
            pairs.unionByName(count_shared_baskets(pairs, large_basket_items))
        )
    return _rank_cooccurring_items(pairs, k, min_shared)


def build_pair_tiles(
    items: DataFrame, block_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Split each basket's pairs into tiles, matching the `items` in one `block` with the `others` in an `other_block`.

    Items are hashed into enough blocks that the largest basket has about `block_size` items per block. Tiles are
    repartitioned before they are exploded, because Spark sizes tasks by input bytes. All tiles for a pair of blocks
    land in the same partition, so one task can compute the final counts for their pairs.
    """
    num_partitions = get_shuffle_partitions(items.sparkSession)
    max_basket_size = (
        items.groupBy("basket").count().agg(F.max("count")).first()[0] or 1
    )
    num_blocks = max(
        math.ceil(max_basket_size / block_size), math.isqrt(32 * num_partitions)
    )
    block = col("block")
    other_block = col("other_block")
    blocks = items.groupBy(
        "basket", pmod(xxhash64("item"), num_blocks).alias("block")
    ).agg(collect_list("item"))
    left = blocks.toDF("basket", "block", "items").withColumn(
        "other_block", explode(sequence(lit(0), block))
    )
    right = blocks.toDF("basket", "other_block", "others")
    right = right.withColumn(
        "block", explode(sequence(other_block, lit(num_blocks - 1)))
    )
    return left.join(right, ["basket", "block", "other_block"]).repartition(
        num_partitions, "block", "other_block"
    )


def count_shared_baskets(
    pairs: DataFrame, items: DataFrame, basket_counts: Lookup | None = None
) -> DataFrame:
    """Count the `shared` baskets of distinct (`item`, `other`) pairs by probing the less frequent item's baskets.

    Pairs with no shared baskets are dropped. Pass `basket_counts` to reuse the result of `count_baskets_per_item`.
    """
    basket_counts = basket_counts or Lookup(count_baskets_per_item(items))
    pairs_with_counts = _with_basket_counts(
        pairs.select("item", "other"), basket_counts
    )
    item_is_rarer = col("baskets") <= col("other_baskets")
    probe_pairs = pairs_with_counts.select(
        "item",
        "other",
        when(item_is_rarer, col("item")).otherwise(col("other")).alias("rarer"),
        when(item_is_rarer, col("other")).otherwise(col("item")).alias("commoner"),
        explode(
            sequence(lit(0), floor(least("baskets", "other_baskets") / PROBE_BASKETS))
        ).alias("part"),
    )
    salt = pmod(xxhash64("basket"), floor(col("baskets") / PROBE_BASKETS) + 1)
    salted_items = basket_counts.join(items.select("basket", "item"), ["item"]).select(
        "basket", "item", salt
    )
    return (
        probe_pairs.repartition(
            get_shuffle_partitions(items.sparkSession), "rarer", "part"
        )
        .hint("merge")
        .join(salted_items.toDF("basket", "rarer", "part"), ["rarer", "part"])
        .join(
            items.select("basket", col("item").alias("commoner")),
            ["basket", "commoner"],
            "left_semi",
        )
        .groupBy("item", "other")
        .agg(count("*").alias("shared"))
    )


def find_similar_items(
    items: DataFrame, min_similarity: float, min_baskets: int
) -> DataFrame:
    """Return all pairs `item` < `other` whose Jaccard similarity (`overlap`) is at least `min_similarity`.

    Similarity is the number of `shared` baskets divided by the number of baskets containing either item.

    Uses a prefix-filter join (Chaudhuri, Ganti and Kaushik, 2006). With each item's baskets sorted by ascending size,
    two sufficiently similar items must share a basket in their prefixes, so the very large baskets that would cause
    a quadratic blowup never generate candidates.
    """
    basket_counts = Lookup(
        count_baskets_per_item(items).filter(col("baskets") >= min_baskets)
    )
    items = basket_counts.join(items, ["item"])
    items = materialize(
        Lookup(items.groupBy("basket").agg(count("*").alias("basket_size"))).join(
            items, ["basket"]
        )
    )

    # The less frequent item in a pair must share a larger fraction of its baskets, so its prefix can be shorter.
    baskets = col("baskets")
    other_baskets = col("other_baskets")
    min_shared_fraction = min_similarity / (1 + min_similarity)
    min_other_baskets = greatest(min_similarity * baskets, lit(min_baskets))
    index_prefixes = Lookup(_build_prefixes(items, min_shared_fraction * 2 * baskets))
    probe_prefixes = _build_prefixes(
        items, min_shared_fraction * (baskets + min_other_baskets)
    )

    column_mapping = {"item": "other"} | {
        column: f"other_{column}" for column in ("baskets", "cut", "beyond_cut")
    }
    prefix_matches = (
        index_prefixes.join(probe_prefixes, ["basket"], rename=column_mapping)
        .filter(
            (array(other_baskets, "other") < array(baskets, "item"))
            & (other_baskets / baskets >= min_similarity)
        )
        .groupBy(*column_mapping, *column_mapping.values())
        .count()
    )
    suffix_size = when(col("cut") <= col("other_cut"), col("beyond_cut")).otherwise(
        col("other_beyond_cut")
    )
    candidates = prefix_matches.filter(
        _jaccard_similarity(least(col("count") + suffix_size, other_baskets))
        >= min_similarity
    )
    return (
        _with_basket_counts(
            count_shared_baskets(candidates, items, basket_counts), basket_counts
        )
        .select(
            least("item", "other"),
            greatest("item", "other"),
            "shared",
            _jaccard_similarity(col("shared")),
        )
        .toDF("item", "other", "shared", "overlap")
        .filter(col("overlap") >= min_similarity)
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], support: int, size_threshold: int
) -> Lookup:
    """Return the largest groups with more than `size_threshold` rows, limited to fewer than `support` / 2 groups.

    Any pattern found in `support` groups is then also common in the remaining groups, so these only need to be probed.
    """
    large_groups = df.groupBy(*keys).count().filter(col("count") > size_threshold)
    max_groups = min((support - 1) // 2, MAX_OVERSIZED_GROUPS)
    return Lookup(
        large_groups.orderBy(desc("count"), *keys).limit(max_groups).drop("count")
    )


def find_frequent_itemsets(
    items: DataFrame,
    frequent_items: Lookup,
    support: int,
    long_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the sets of two or three `items` found in at least `support` baskets, with the basket count as `shared`.

    Uses Apriori (Agrawal and Srikant, 1994). Baskets are filtered to `frequent_items`, of which there are at most
    rows / `support`. The largest baskets are probed only for pairs that are nearly frequent in the rest, and a triple
    is counted only if all three of its pairs are frequent.
    """
    items = frequent_items.join(items, ["item"], "left_semi")
    large_baskets = Lookup(
        items.groupBy("basket").count().filter(col("count") > long_basket)
    )
    small_baskets = materialize(
        _deduplicate_baskets(large_baskets.join(items, ["basket"], "left_anti"))
    )
    pair_counts = _count_pairs(small_baskets)
    if large_baskets.row_count:
        large_basket_items = materialize(
            large_baskets.join(items, ["basket"], "left_semi")
        )
        oversized = find_oversized_groups(
            large_basket_items, ["basket"], support, long_basket
        )
        tiled_counts = _count_tiled_pairs(
            oversized.join(large_basket_items, ["basket"], "left_anti"), long_basket
        )
        candidates = _sum_shared_counts(pair_counts.unionByName(tiled_counts)).filter(
            col("shared") >= support - oversized.row_count
        )
        candidates = materialize(candidates)
        probe_items = oversized.join(large_basket_items, ["basket"], "left_semi")
        pair_counts = _sum_shared_counts(
            candidates.unionByName(count_shared_baskets(candidates, probe_items))
        )
    frequent_pairs = Lookup(pair_counts.filter(col("shared") >= support))
    adjacency = Lookup(
        frequent_pairs.table.groupBy("item").agg(
            collect_list("other").alias("partners")
        )
    )
    expanded = small_baskets
    for column in _TRIPLE_COLUMNS[:2]:
        expanded = adjacency.join(
            expanded.withColumn(column, explode("items")),
            [column],
            rename={"item": column},
        )
        expanded = expanded.withColumn(
            "items", array_intersect("partners", "items")
        ).drop("partners")
    triples = expanded.select(
        "first", "second", explode("items").alias("third"), "copies"
    )
    if large_baskets.row_count:
        triples = triples.unionByName(
            _generate_large_basket_triples(large_basket_items, frequent_pairs)
        )
    triple_counts = triples.groupBy(array(*_TRIPLE_COLUMNS).alias("items")).agg(
        F.sum("copies").alias("shared")
    )
    itemsets = triple_counts.unionByName(
        frequent_pairs.table.select(array("item", "other").alias("items"), "shared")
    )
    return itemsets.filter(col("shared") >= support)


def _generate_large_basket_triples(items: DataFrame, pairs: Lookup) -> DataFrame:
    """Generate each basket's triples from frequent `pairs`, row by row so that no task holds an entire basket."""
    itemsets = items.select("basket", col("item").alias("first"))
    for length, (last_col, next_col) in enumerate(pairwise(_TRIPLE_COLUMNS), 1):
        repartitioned = itemsets.repartition(
            get_shuffle_partitions(items.sparkSession),
            "basket",
            *_TRIPLE_COLUMNS[:length],
        )
        itemsets = pairs.join(
            repartitioned, [last_col], rename={"item": last_col, "other": next_col}
        ).drop("shared")
        itemsets = pairs.join(
            itemsets,
            ["first", next_col],
            "left_semi",
            rename={"item": "first", "other": next_col},
        )
        itemsets = itemsets.join(
            items.withColumnRenamed("item", next_col), ["basket", next_col], "left_semi"
        )
    return itemsets.select(*_TRIPLE_COLUMNS, lit(1).alias("copies"))


def _rank_cooccurring_items(pairs: DataFrame, k: int, min_shared: int) -> DataFrame:
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    frequent_pairs = pairs.filter(col("shared") >= min_shared)
    symmetric_pairs = frequent_pairs.select(
        inline(array(struct("item", "other"), reversed_pair)), "shared"
    )
    return top_per_group(symmetric_pairs, ["item"], [desc("shared"), "other"], k)


def _count_tiled_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Count the `shared` baskets of all pairs `item` < `other` without shuffling the exploded pairs."""
    pairs = (
        build_pair_tiles(items, block_size)
        .withColumn("one", explode("items"))
        .withColumn("two", explode("others"))
    )
    unique_pairs = pairs.filter(
        (col("block") != col("other_block")) | (col("one") < col("two"))
    )
    pair_counts = unique_pairs.groupBy("block", "other_block", "one", "two").count()
    return pair_counts.select(
        least("one", "two"), greatest("one", "two"), "count"
    ).toDF("item", "other", "shared")


def _deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Return each distinct basket of two or more items as a sorted `items` array, with its count in `copies`.

    Callers must bound the basket size.
    """
    baskets = items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return (
        baskets.filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("position") + 2, size("items"))
    exploded = baskets.select("*", posexplode("items").alias("position", "item"))
    return _sum_shared_counts(
        exploded.select(
            "item", explode(later_items).alias("other"), col("copies").alias("shared")
        )
    )


def _find_large_basket_candidates(
    items: DataFrame, k: int, min_shared: int, long_basket: int
) -> DataFrame:
    """Return candidate (`item`, `other`) pairs that include each item's top `k` within these baskets alone.

    Items that occur in exactly the same baskets form an equivalence class: only its lowest `k` + 1 ids can rank in
    any item's top `k`, and all members share the neighbours of the lowest id. A few very large baskets produce few
    classes, so each is pruned to a few items. The remaining pairs are counted in tiles, and only the top pairs are
    shuffled.
    """
    fingerprint = struct(
        *(
            bit_xor(xxhash64(lit(seed), "basket")).alias(f"half_{seed}")
            for seed in (0, 1)
        )
    )
    item_classes = materialize(
        items.groupBy("item")
        .agg(fingerprint.alias("class"), count("*").alias("baskets"))
        .filter(col("baskets") >= min_shared)
    )
    lowest_per_class = Lookup(top_per_group(item_classes, ["class"], ["item"], k + 1))
    pruned_items = materialize(lowest_per_class.join(items, ["item"], "left_semi"))
    representatives = lowest_per_class.table.filter(col("rank_no") == 1).select(
        "class", "item"
    )
    top_pairs = _rank_cooccurring_items(
        _count_tiled_pairs(pruned_items, long_basket), k, min_shared
    )
    class_neighbours = representatives.join(top_pairs, "item").select("class", "other")
    candidates = Lookup(class_neighbours.union(representatives))
    return candidates.join(item_classes, ["class"]).filter(col("item") != col("other"))


def _build_prefixes(items: DataFrame, min_shared: Column) -> DataFrame:
    """Return each item's prefix: enough of its smallest baskets to include one of any `min_shared` of its baskets.

    The prefix is extended by 10% of the item's baskets, plus ties. The extra 10% lets the prefix match count alone
    prune most pairs of popular items. `cut` is the size of the largest basket in the prefix, and `beyond_cut` is the
    number of the item's baskets outside it.
    """
    baskets = col("baskets")
    prefix_length = least(
        baskets,
        baskets - ceil(min_shared - _ROUNDING_TOLERANCE) + 1 + floor(baskets / 10),
    )
    cutoffs = (
        items.groupBy("item", "baskets", "basket_size")
        .count()
        .withColumn(
            "covered",
            F.sum("count").over(Window.partitionBy("item").orderBy("basket_size")),
        )
        .filter(col("covered") >= prefix_length)
        .groupBy("item")
        .agg(
            F.min("basket_size").alias("cut"),
            F.max(baskets - col("covered")).alias("beyond_cut"),
        )
    )
    return (
        Lookup(cutoffs)
        .join(items, ["item"])
        .filter(col("basket_size") <= col("cut"))
        .drop("basket_size")
    )


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _with_basket_counts(pairs: DataFrame, counts: Lookup) -> DataFrame:
    return counts.join(
        counts.join(pairs, ["item"]),
        ["other"],
        rename={"item": "other", "baskets": "other_baskets"},
    )


def _jaccard_similarity(shared_count: Column) -> Column:
    return shared_count / (col("baskets") + col("other_baskets") - shared_count)
