"""Upserts on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Insert rows with new keys and update matching rows with the non-null values from `updates`.

    Values are overwritten, never summed. Columns in `keep` retain their existing non-null values. `origin` is 'stored'
    for keys only in `target`, 'new' for keys only in `updates`, and 'both' otherwise. Keys must be unique on each side.
    """
    value_columns = [column for column in target.columns if column not in keys]
    old, new = col("old"), col("new")
    joined = target.select(*keys, struct(*value_columns).alias("old")).join(
        updates.select(*keys, struct(*value_columns).alias("new")), list(keys), "full"
    )
    return joined.select(
        *keys,
        *(
            coalesce(*((old[c], new[c]) if c in keep else (new[c], old[c]))).alias(c)
            for c in value_columns
        ),
        when(new.isNull(), "stored")
        .when(old.isNull(), "new")
        .otherwise("both")
        .alias("origin"),
    )
