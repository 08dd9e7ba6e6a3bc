"""Unions of batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more batch or streaming DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
