"""Boilerplate removal: drop lines repeated across many pages of a site, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.frames import WHITE_SPACE, null_safe_key, restore_columns, set_aside
from clickloom.operators.lookup import Lookup
from clickloom.runtime import materialize


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    page_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio`, and at least `min_pages`, of a host's pages.

    All rows are retained, and `n_lines` and `n_dropped` are added, replacing any columns with those names. `min_pages`
    protects small hosts, where every line has a high ratio. A line exactly at `max_ratio` is kept.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. A line counts once per page, and blank lines
    are always kept. Every row counts as a page, including duplicates and rows without text. Pages with a null host
    are grouped as one host. Null text stays null, and text containing only boilerplate becomes empty. The cost per
    page is linear in its length. `page_id` only distributes duplicates across tasks, so it may be null or non-unique.
    """
    keyed_pages = set_aside(
        pages,
        host=null_safe_key(host),
        page=null_safe_key(page_id, xxhash64(host, text)),
        text=col(text),
    )
    lines = split("text", "\n")
    # Only hashes are shuffled for counting and matching. The text is read again only to remove the lines.
    hashed = materialize(
        keyed_pages.select("host", "page", transform(lines, _line_hash).alias("lines"))
    )
    host_counts = Lookup(hashed.groupBy("host").agg(count("*").alias("host_pages")))
    distinct_page_lines = hashed.select(
        "host", explode(array_distinct(array_compact("lines"))).alias("line")
    )
    repeated_lines = (
        distinct_page_lines.groupBy("host", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    boilerplate = host_counts.join(repeated_lines, ["host"]).filter(
        col("count") / col("host_pages") > max_ratio
    )

    indexed_lines = hashed.select(
        "host", "page", posexplode("lines").alias("place", "line")
    )
    matched_lines = Lookup(boilerplate.select("host", "line")).join(
        indexed_lines, ["host", "line"], "left_semi"
    )
    dropped_indices = Lookup(
        matched_lines.groupBy("page").agg(collect_set("place").alias("dropped"))
    )
    annotated_pages = dropped_indices.join(keyed_pages, ["page"], "left").withColumn(
        "lines", lines
    )

    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return restore_columns(
        annotated_pages,
        **{
            text.lower(): when(col("dropped").isNull(), col("text")).otherwise(
                cleaned_text
            )
        },
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))
