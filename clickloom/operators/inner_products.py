"""Exact maximum inner product search with norm-based pruning (Teflioudi, Gemulla and Mykytiuk, 2015).

A rating never exceeds the product of the two vectors' norms. Items are partitioned into tiles by descending norm, and
the first tile is searched for every user. The lowest rating in the user's top k becomes a threshold: another tile is
searched only if its largest norm could beat it, and the scan stops as soon as the norms are too small. If all items
have the same norm, every pair is scored, still one tile and one bucket of users at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
)

from clickloom.operators.ranking import top_per_group
from clickloom.runtime import materialize, materialize_and_measure

ITEMS_PER_TILE = 32_768
USERS_PER_BUCKET = 16_384
# Norms are scaled up by this factor so that rounding error can't prune an item that ties with the threshold.
_TOLERANCE_FACTOR = 1 + 1e-6


def find_top_inner_products(
    users: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    tile_size: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the top `k` items per user as `user_no`, `item_no`, `rating` and `rank_no`. Ties go to the lower item id.

    Users and items have a non-negative int `id` and float `features`. The (`user_no`, `item_no`) pairs in `excluded`
    are skipped. A user whose features are all 0 gets some of the items with the largest norms.
    """
    norm = sqrt(
        aggregate("features", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    users = materialize(
        users.select(
            col("id").alias("user_no"),
            "features",
            (norm * _TOLERANCE_FACTOR).alias("length"),
        )
    )
    items, metrics = materialize_and_measure(
        items.select(col("id").alias("item_no"), "features", norm.alias("length")),
        rows=count("*"),
    )
    items_by_norm = items.repartitionByRange(
        math.ceil(metrics["rows"] / tile_size) or 1, desc("length"), "item_no"
    )
    tiles = materialize(items_by_norm.withColumn("tile", spark_partition_id()))
    excluded_with_tile = excluded.join(tiles.select("item_no", "tile"), "item_no")
    exclusions = materialize(
        excluded_with_tile.groupBy("user_no", "tile").agg(
            collect_list("item_no").alias("barred")
        )
    )

    initial_hits = materialize(
        _search(
            users.withColumns({"tile": lit(0), "floor": lit(-math.inf)}),
            tiles,
            exclusions,
            k,
        )
    )
    thresholds = initial_hits.select(
        "user_no", coalesce(get("ratings", k - 1), lit(-math.inf)).alias("floor")
    )
    other_tiles = (
        tiles.filter(col("tile") > 0)
        .groupBy("tile")
        .agg(F.max("length").alias("longest"))
    )
    can_improve = (col("length") * col("longest")).cast("float") > col("floor")
    other_hits = _search(
        users.join(thresholds, "user_no").join(broadcast(other_tiles), can_improve),
        tiles,
        exclusions,
        k,
    )
    candidates = initial_hits.unionByName(other_hits).select(
        "user_no", inline(arrays_zip("item_nos", "ratings"))
    )
    return top_per_group(
        candidates.toDF("user_no", "item_no", "rating"),
        ["user_no"],
        [desc("rating"), "item_no"],
        k,
    )


def _search(
    queries: DataFrame, tiles: DataFrame, barred: DataFrame, k: int
) -> DataFrame:
    """Return up to `k` `item_nos` for each (user, `tile`) query, with `ratings` at or above its `floor` threshold."""
    bucket_counts = queries.groupBy("tile").agg(
        ceil(count("*") / USERS_PER_BUCKET).cast("int").alias("lanes")
    )
    bucket_counts, metrics = materialize_and_measure(
        bucket_counts, lanes=F.sum("lanes")
    )
    enriched_queries = queries.join(
        barred.hint("shuffle_hash"), ["user_no", "tile"], "left"
    ).join(broadcast(bucket_counts), "tile")
    bucketed_queries = enriched_queries.withColumn(
        "lane", pmod(F.hash("user_no"), col("lanes"))
    )
    bucket_ids = explode(sequence(lit(0), col("lanes") - 1))
    replicated_tiles = tiles.join(broadcast(bucket_counts), "tile").withColumn(
        "lane", bucket_ids
    )
    # Both sides derive from `tiles`, so rename the keys to avoid ambiguous column references.
    left, right = (
        df.withColumnRenamed("tile", key)
        .repartition(metrics["lanes"] or 1, key, "lane")
        .groupBy(key, "lane")
        for df, key in (
            (bucketed_queries.drop("lanes"), "asked_tile"),
            (replicated_tiles.drop("lanes"), "own_tile"),
        )
    )
    return left.cogroup(right).applyInArrow(
        _make_tile_search(k), "user_no int, item_nos array<int>, ratings array<float>"
    )


def _make_tile_search(k: int, block_size: int = 256, batch_size: int = 1024):
    """Build the function that searches one tile for one bucket of users.

    It is self-contained and serialized by value, so executors don't need this package installed.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["features"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )

    def flip_negative_bits(bits: np.ndarray) -> np.ndarray:
        """Map float bit patterns to integers with the same sort order. The mapping is its own inverse."""
        return bits ^ ((bits >> 31) & 0x7FFFFFFF)

    def find_top_k(
        users: pa.Table,
        item_ids: np.ndarray,
        item_vectors: np.ndarray,
        item_norms: np.ndarray,
    ) -> pa.Table:
        user_vectors = to_matrix(users)
        user_norms = users["length"].to_numpy()
        thresholds = users["floor"].to_numpy().astype(np.float32)
        excluded_rows = pc.list_parent_indices(
            users["barred"].combine_chunks()
        ).to_numpy()
        excluded_cols = pc.index_in(
            pc.list_flatten(users["barred"]), pa.array(item_ids)
        ).to_numpy()
        # Each entry packs the rating into its high bits and the inverted item id into its low bits.
        # Item id -1 marks an empty slot.
        top_k = np.repeat(
            flip_negative_bits(thresholds.view(np.int32)).astype(np.int64)[:, None]
            << 32,
            k,
            axis=1,
        )
        active = np.arange(len(users))
        for start in range(0, len(item_ids), block_size):
            active = active[
                (user_norms[active] * item_norms[start]).astype(np.float32)
                > thresholds[active]
            ]
            if not len(active):
                break
            ratings = (
                user_vectors[active] @ item_vectors[start : start + block_size].T
            ).astype(np.float32)
            in_block = np.flatnonzero(
                (excluded_cols >= start) & (excluded_cols < start + block_size)
            )
            in_block = in_block[np.isin(excluded_rows[in_block], active)]
            ratings[
                np.searchsorted(active, excluded_rows[in_block]),
                excluded_cols[in_block] - start,
            ] = -np.inf
            meets_threshold = ratings.max(axis=1) >= thresholds[active]
            entries = (
                flip_negative_bits(ratings[meets_threshold].view(np.int32)).astype(
                    np.int64
                )
                << 32
            )
            entries |= ~item_ids[start : start + block_size].view(np.uint32)
            rows = active[meets_threshold]
            top_k[rows] = np.partition(np.hstack([top_k[rows], entries]), -k, axis=1)[
                :, -k:
            ]
            thresholds[rows] = flip_negative_bits(
                (top_k[rows, 0] >> 32).astype(np.int32)
            ).view(np.float32)
        top_k = np.sort(top_k, axis=1)[:, ::-1]
        ratings, item_nos = flip_negative_bits((top_k >> 32).astype(np.int32)).view(
            np.float32
        ), ~top_k.astype(np.int32)
        is_valid = (item_nos >= 0) & (ratings > -np.inf)
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values[is_valid])
            for values in (item_nos, ratings)
        )
        return pa.table(
            [users["user_no"], *list_arrays], ["user_no", "item_nos", "ratings"]
        )

    def search_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        if not len(users) or not len(items) or k < 1:
            return pa.table({})
        items = items.sort_by([("length", "descending"), ("item_no", "ascending")])
        tile = items["item_no"].to_numpy(), to_matrix(items), items["length"].to_numpy()
        return pa.concat_tables(
            find_top_k(users.slice(start, batch_size), *tile)
            for start in range(0, len(users), batch_size)
        )

    return search_tile
