"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, struct

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def null_safe_key(*values: Column | str) -> Column:
    """Build a composite join key in which nulls compare equal."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def set_aside(rows: DataFrame, /, **inputs: Column) -> DataFrame:
    """Select an operator's `inputs` and pack the original columns into a `row` struct to avoid name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in inputs.items()),
    )


def restore_columns(rows: DataFrame, /, **outputs: Column) -> DataFrame:
    """Unpack the columns packed by `set_aside` and append `outputs`, replacing same-named columns in place."""
    row = col("row")
    restored = [
        outputs.pop(name.lower(), row[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *restored, *(column.alias(name) for name, column in outputs.items())
    )


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as top-level columns, replacing any columns with the same names."""
    packed = set_aside(rows, result=struct_column)
    return restore_columns(
        packed,
        **{
            name: col("result")[name] for name in packed.schema["result"].dataType.names
        },
    )


def with_offsets(
    rows: DataFrame,
    group_keys: Sequence[str],
    bucket_keys: Sequence[str],
    order: str,
    size: Column,
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` within each group, ordered by `bucket_keys` and then `order`.

    Sums are computed per bucket and combined using bucket totals, so no single task has to process a whole group.
    """

    def exclusive_prefix_sum(value: Column, window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    keys = [*group_keys, *bucket_keys]
    totals = rows.groupBy(*keys).agg(F.sum(size).alias("total"))
    bucket_offsets = totals.select(
        *keys,
        exclusive_prefix_sum(
            col("total"), Window.partitionBy(*group_keys).orderBy(*bucket_keys)
        ).alias("offset"),
    )
    offset_in_bucket = exclusive_prefix_sum(
        size, Window.partitionBy(*keys).orderBy(order)
    )
    return rows.join(bucket_offsets, keys).withColumn(
        "offset", col("offset") + offset_in_bucket
    )
