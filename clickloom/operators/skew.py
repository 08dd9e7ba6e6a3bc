"""Data skew detection and salting. Only hot keys incur the cost of being split across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clickloom.runtime import get_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# Hot keys are split into shards of about 1 / SHARDS_PER_TASK of the average number of rows per task.
SHARDS_PER_TASK = 4
# A bucket is hot when it exceeds this multiple of the average bucket size.
HOT_KEY_FACTOR = 16
MAX_BUCKETS = 2**16
# Range slices vary in size, so use several per shard, capped at roughly `MAX_SLICES` in total.
SLICES_PER_SHARD = 8
MAX_SLICES = 2**13


class SkewProfile:
    """Detect hot keys in `rows` by counting the rows in each hash bucket of `keys`.

    The number of buckets is independent of the data, so the count shuffles very little and the result is small enough
    to inline in an expression.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        num_shards = SHARDS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        num_buckets = min(HOT_KEY_FACTOR * num_shards, MAX_BUCKETS)
        # Cast so that equal keys of different numeric types hash to the same bucket.
        typed_keys = [
            col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys
        ]
        self._keys = keys
        self._bucket = pmod(xxhash64(lit(0), *typed_keys), lit(num_buckets))
        self._sizes = dict(rows.groupBy(self._bucket).count().collect())
        total_rows = sum(self._sizes.values())
        self._heavy = {
            bucket: math.ceil(num_shards * size / total_rows)
            for bucket, size in self._sizes.items()
            if size * num_buckets > HOT_KEY_FACTOR * total_rows
        }

    def is_heavy(self) -> Column:
        """Return whether a row's key hashes to a hot bucket."""
        return self._bucket.isin(list(self._heavy))

    def shards(self) -> Column:
        """Return the number of shards for a row's key: 1 unless the key is hot."""
        if not self._heavy:
            return lit(1)
        counts = map_from_arrays(
            lit(list(self._heavy)).cast("array<bigint>"),
            lit(list(self._heavy.values())),
        )
        return when(self.is_heavy(), counts[self._bucket]).otherwise(1)

    def split(self, rows: DataFrame, light: Transform, heavy: Transform) -> DataFrame:
        """Apply the costlier `heavy` transform to hot keys and the equivalent `light` to the rest, then union them."""
        if not self._heavy:
            return light(rows)
        if len(self._heavy) == len(self._sizes):
            return heavy(rows)
        return light(rows.filter(~self.is_heavy())).unionByName(
            heavy(rows.filter(self.is_heavy()))
        )

    def part(self, *, heavy: bool) -> SkewProfile:
        """Return the skew profile for one side of `split` without recounting its rows."""
        profile = copy(self)
        profile._sizes = {
            bucket: size
            for bucket, size in self._sizes.items()
            if (bucket in self._heavy) == heavy
        }
        profile._heavy = self._heavy if heavy else {}
        return profile

    def sliced(self, heavy: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
        """Add a `_slice` range index to hot-key rows, non-decreasing in `order_by` order within each key.

        Range boundaries are sampled by hash and embedded in the plan as a literal, so they are consistent across tasks
        and retries. Each row is assigned to its slice by binary search.
        """
        sort_key = struct(*self._keys, *order_by)
        num_slices = min(SLICES_PER_SHARD * sum(self._heavy.values()), MAX_SLICES)
        rows_per_slice = math.ceil(
            sum(self._sizes[bucket] for bucket in self._heavy) / num_slices
        )
        sampled = heavy.select(sort_key.alias("cut")).filter(
            pmod(xxhash64("cut"), lit(rows_per_slice)) == 0
        )
        (boundaries_json,) = sampled.agg(to_json(collect_set("cut"))).first()
        boundaries = sort_array(
            from_json(lit(boundaries_json), ArrayType(sampled.schema["cut"].dataType))
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        steps = [2**power for power in range(num_slices.bit_length(), -1, -1)]
        return heavy.withColumn(
            "_slice", aggregate(lit(steps), lit(0), binary_search_step)
        )


def add_salt(rows: DataFrame, num_shards: Column) -> DataFrame:
    """Add a `_salt` in [0, `num_shards`), derived from a row hash so it is deterministic across task retries."""
    hashable = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    return rows.withColumn(
        "_salt", when(num_shards > 1, pmod(F.hash(*hashable), num_shards)).otherwise(0)
    )


def replicate_for_salts(rows: DataFrame, num_shards: Column) -> DataFrame:
    """Replicate each row for every `_salt` in [0, `num_shards`), for joining with the output of `add_salt`."""
    return rows.withColumn("_salt", explode(sequence(lit(0), num_shards - 1)))
