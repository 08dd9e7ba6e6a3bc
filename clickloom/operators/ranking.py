"""Top-k selection and surrogate id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number

from clickloom.runtime import get_shuffle_partitions


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group by `order`, with a 1-based `rank_no`.

    Spark applies the limit in every map task before the shuffle, so a very large group shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def with_surrogate_ids(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add deterministic, nearly dense integer ids to rows with distinct keys.

    Rows are numbered within hash buckets, and the buckets' sequences are interleaved.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(key), num_buckets)
    return df.withColumn(
        output_col,
        (row_number().over(Window.partitionBy(bucket).orderBy(key)) - 1) * num_buckets
        + bucket,
    )
