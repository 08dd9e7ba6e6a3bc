"""Lookup table joins: a broadcast join if the table is within the size limit, otherwise a salted join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from clickloom.operators.skew import SkewProfile, replicate_for_salts, add_salt
from clickloom.runtime import materialize_and_measure

BROADCAST_LIMIT_CONFIG_KEY = "spark.clickloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# A stream's key skew can't be profiled in advance, so every key is salted into this many shards.
STREAM_SHARDS = 16
_FIELD_BYTES = 16


class Lookup:
    """A lookup table with few rows per key, materialized and measured once, for joins against heavily skewed data.

    Additional aggregates passed as keyword arguments are computed in the same pass and stored in `measured`.
    """

    def __init__(self, table: DataFrame, /, **aggregates: Column):
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in table.schema
        )
        self.table, self.measured = materialize_and_measure(
            table, rows=count("*"), size=F.sum(row_bytes), **aggregates
        )
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.row_count = self.measured["rows"]
        self.is_small = (self.measured["size"] or 0) <= broadcast_limit

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        rename: dict[str, str] | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table on `keys` and `condition`, after applying `rename` to the table's columns."""
        table = self.table.withColumnsRenamed(rename or {})
        if self.is_small:
            return _join(df, broadcast(table), keys, how, condition)
        shards = (
            lit(STREAM_SHARDS) if df.isStreaming else SkewProfile(df, keys).shards()
        )
        return _join(
            add_salt(df, shards),
            replicate_for_salts(table, shards),
            [*keys, "_salt"],
            how,
            condition,
        ).drop("_salt")


def _join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    table_keys = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        col(key) == col(table_key) for key, table_key in table_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(table.withColumnsRenamed(table_keys), join_conditions, how).drop(
        *table_keys.values()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the memory used by one value in a broadcast table, erring on the high side."""
    if isinstance(data_type, StringType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    else:
        return lit(_FIELD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _FIELD_BYTES
