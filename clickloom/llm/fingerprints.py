"""Bottom-k sketches: the k smallest hashes of a text's word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is an ascending array of signed 64-bit integers. A sketch with fewer than k hashes holds the full set, so
results derived from such sketches are exact. Otherwise the relative error of a count is about 1 / sqrt(k).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickloom.llm.frames import words

_HASH_RANGE = 2.0**64
_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds, merges and compares sketches of `k` hashes over shingles of `shingle_words` lowercased words."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2 and shingle_words at least 1")

    def fingerprint(
        self, docs: DataFrame, text: str = "text", output: str = "sketch"
    ) -> DataFrame:
        """Add or replace the `output` column with the sketch of each full text. Requires no shuffle.

        Identical texts, including duplicate rows, have identical sketches. A text shorter than one shingle is treated
        as a single shingle. Null text or text without words yields an empty sketch. Empty input yields empty output.
        """
        return docs.withColumn(output, self.sketch(col(text)))

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text column."""

        def hash_shingles(word_hashes: Column) -> Column:
            num_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
            return transform(
                F.slice(word_hashes, 1, num_shingles),
                lambda _, index: xxhash64(
                    F.slice(word_hashes, index + 1, self.shingle_words)
                ),
            )

        return self._least(
            _evaluate_once(
                transform(words(lower(text)), lambda word: xxhash64(word)),
                hash_shingles,
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """Return the sketch of the union of the underlying shingle sets, treating null as the empty set.

        Merging the sketches of text chunks that overlap by `shingle_words` - 1 words gives exactly the full text's sketch.
        """
        return self._least(flatten(array_compact(array(*sketches))))

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches within each group. For k up to 1,000, each task shuffles at most k hashes per group."""
        hashes = df.select(
            struct(*keys).alias("group"), explode_outer(sketch).alias("hash")
        ).distinct()
        rank = row_number().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("rank", rank).filter(col("rank") <= self.k)
        merged = bottom_k.groupBy("group").agg(
            sort_array(collect_list("hash")).alias("merged")
        )
        return merged.select("group.*", col("merged").alias(sketch))

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        normalized_max_hash = array_max(sketch) / _HASH_RANGE + 0.5
        return when(size(sketch) < self.k, size(sketch)).otherwise(
            try_divide(lit(self.k - 1), normalized_max_hash)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        left, right = self._comparable(left, right), self._comparable(right, left)
        jaccard = try_divide(
            size(array_intersect(left, right)), size(array_union(left, right))
        )
        return coalesce(jaccard, lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in `query` that are also in `reference`; 1 if `query` is empty.

        Returns null if `reference` is so much larger that no hash of `query` falls within the range its sketch covers.
        """
        fraction = try_divide(
            size(array_intersect(query, reference)),
            size(self._comparable(query, reference)),
        )
        return when(size(query) == 0, 1.0).otherwise(fraction)

    def _comparable(self, sketch: Column, other: Column) -> Column:
        """Filter `sketch` to the hash range covered by `other`, where membership in its set is known."""
        threshold = coalesce(get(other, self.k - 1), lit(_MAX_HASH))
        return F.filter(sketch, lambda value: value <= threshold)

    def _least(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once even if a lambda references it for every element."""
    return get(transform(array(value), fn), 0)
