"""Exact similarity joins on shingle sets: verify candidate pairs and find links between groups of sets.

Each set is a row with a `node`, its `shingles` and their `parities`. `variant` distinguishes sets of the same node.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from clickloom.operators.lookup import Lookup
from clickloom.runtime import materialize

_PARITY_WORDS = 8


def parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set in which each bit marks a hash bucket with an odd element count (Sandes et al., 2020).

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_buckets = 64 * _PARITY_WORDS
    bit_indices = np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + (
        hashes % n_buckets
    ).view(np.int64)
    bits = np.packbits(np.bincount(bit_indices, minlength=len(sizes) * n_buckets) & 1)
    return pa.FixedSizeListArray.from_arrays(bits.view(np.int64), _PARITY_WORDS)


def verify_candidate_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (`source`, `target`) pairs whose full sets have a Jaccard similarity of at least `threshold`."""
    joined_df = pairs_df
    for side in ("source", "target"):
        joined_df = joined_df.join(
            sets_df.select(
                col("node").alias(side), col("shingles").alias(f"{side}_set")
            ),
            side,
        )
    overlap = F.size(array_intersect("source_set", "target_set"))
    return joined_df.filter(
        _meets_jaccard_threshold(
            overlap, F.size("source_set") + F.size("target_set"), threshold
        )
    ).select(pairs_df.columns)


def filter_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in more than one `group`, adding the row count per key as `uses`."""
    key_stats_df = df.groupBy(key).agg(
        count("*").alias("uses"), (F.min("group") < F.max("group")).alias("several")
    )
    return Lookup(key_stats_df.filter("several").drop("several")).join(df, [key])


def links_between_groups(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough links to connect any two groups with similar sets. Each `group` must be internally connected.

    Similar sets share a prefix shingle. For each such shingle, sets from other groups are first compared with a
    representative of the largest group, and most merge into that group. Only the rest are compared further, using
    bounds that do not need the shingles. Members of the largest group are never compared with each other.
    """
    index_df = materialize(_build_prefix_index(sets_df, threshold))
    representative = F.max(
        struct(col("reach") / col("size"), "node", "size", "reach", "parities", "group")
    )
    group_stats_df = index_df.groupBy("shingle", "group").agg(
        struct(count("*"), representative.alias("other")).alias("best")
    )
    representative_lookup = Lookup(
        group_stats_df.groupBy("shingle").agg(F.max("best")["other"].alias("other"))
    )
    index_df = representative_lookup.join(index_df, ["shingle"])
    link_cols = col("node").alias("source"), col("other.node").alias("target")
    initial_pairs_df = (
        index_df.filter(_is_candidate_pair(threshold))
        .select(*link_cols, col("other.group").alias("joined"))
        .distinct()
    )
    initial_links_df = materialize(
        verify_candidate_pairs(initial_pairs_df, sets_df, threshold)
    )

    new_group_lookup = Lookup(
        initial_links_df.groupBy(col("source").alias("node")).agg(
            F.min("joined").alias("joined")
        )
    )
    regrouped_df = new_group_lookup.join(index_df, ["node"], "left").withColumn(
        "group", coalesce("joined", "group")
    )
    in_largest_group = col("group") == col("other.group")
    entry_cols = ["node", "group", "size", "reach", "parities"]
    # The smaller set in a pair must share a larger fraction of its shingles, so a shorter prefix is sufficient.
    short_prefix_df = regrouped_df.filter(
        _meets_jaccard_threshold(col("reach"), 2 * col("size"), threshold)
    )
    smaller_set_lookup = Lookup(
        short_prefix_df.select(
            "shingle",
            in_largest_group.alias("leads"),
            struct(*entry_cols).alias("other"),
        )
    )
    probe_key = explode(
        when(in_largest_group, lit([False])).otherwise(lit([False, True]))
    ).alias("leads")
    join_condition = (col("other.size") <= col("size")) & _is_candidate_pair(threshold)
    pairs_df = smaller_set_lookup.join(
        regrouped_df.select("shingle", probe_key, *entry_cols),
        ["shingle", "leads"],
        condition=join_condition,
    )
    return verify_candidate_pairs(
        pairs_df.select(*link_cols).distinct(), sets_df, threshold
    ).unionByName(initial_links_df.drop("joined"))


def _build_prefix_index(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a prefix index with a row per `shingle` that could be a set's first overlap with a similar set.

    Uses prefix filtering (Xiao et al., 2008). Only shingles that occur in multiple groups can be shared. With those
    sorted by ascending frequency, the overlap of two sets is bounded by each set's `reach`: the number of shingles it
    has remaining at their first common shingle.
    """
    size, reach = col("size"), col("reach")
    shingles_df = sets_df.select(
        "node", "variant", "group", explode("shingles").alias("shingle")
    )
    frequency_desc_window = Window.partitionBy("node", "variant").orderBy(
        desc("uses"), desc("shingle")
    )
    ranked_df = filter_cross_group_keys(shingles_df, "shingle").withColumn(
        "reach", row_number().over(frequency_desc_window)
    )
    signatures_df = sets_df.select(
        "node", "variant", F.size("shingles").alias("size"), "parities"
    )
    return (
        ranked_df.join(signatures_df, ["node", "variant"])
        .filter(_meets_jaccard_threshold(reach, size + reach, threshold))
        .drop("uses")
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check that a prefix row and its `other` row are in different groups and pass the positional and bitmap filters."""
    total_size = col("size") + col("other.size")
    bitmap = col("parities")
    other_bitmap = col("other.parities")
    hamming_distance = sum(
        bit_count(bitmap[i].bitwiseXOR(other_bitmap[i])) for i in range(_PARITY_WORDS)
    )
    max_overlap = least(
        "reach", "other.reach", shiftright(total_size - hamming_distance, 1)
    )
    return (col("group") != col("other.group")) & _meets_jaccard_threshold(
        max_overlap, total_size, threshold
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with `overlap` common elements and sizes summing to `total_size` meet the threshold."""
    return (
        overlap.cast("long") * (threshold.denominator + threshold.numerator)
        >= total_size.cast("long") * threshold.numerator
    )
