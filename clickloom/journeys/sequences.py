"""Sequential pattern mining: frequent page sequences within visits, with gaps allowed."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickloom.functions.events import event_order_key
from clickloom.journeys.visits import page_views, visit_events
from clickloom.operators.baskets import LARGE_BASKET_THRESHOLD, find_oversized_groups
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import EVENT_ORDER, with_running_aggregate
from clickloom.runtime import materialize, get_shuffle_partitions
from clickloom.schema import VISIT_KEY

BLOCK_PAGES = 128
_PAIR_COLUMNS = ("first_page", "second_page")


def frequent_page_sequences(
    events: DataFrame,
    support_divisor: int = 500,
    min_visits: int = 3,
    long_visit: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the sequences of two or three pages that occur in at least 1 / `support_divisor` of all visits.

    Each visit is reduced to its first and last view of each frequent page, and frequent patterns are extended by
    prepending one page. Among visits with more than `long_visit` frequent pages, the largest are excluded from
    candidate generation and only probed for candidates from other visits. The rest are paired with a blocked join.
    """
    views = page_views(visit_events(events)).select(*VISIT_KEY, "page", *EVENT_ORDER)
    spans = materialize(
        views.groupBy(*VISIT_KEY, "page").agg(
            F.min(event_order_key()).alias("first"),
            F.max(event_order_key()).alias("last"),
        )
    )
    min_support = max(
        min_visits,
        math.ceil(spans.select(*VISIT_KEY).distinct().count() / support_divisor),
    )
    frequent_pages = Lookup(_filter_by_support(spans, min_support, "page"))
    spans, views = (
        frequent_pages.join(df, ["page"], "left_semi") for df in (spans, views)
    )
    probed_visits = find_oversized_groups(spans, VISIT_KEY, min_support, long_visit)
    block_counts = spans.groupBy(*VISIT_KEY).agg(
        ceil(count("*") / min(long_visit, BLOCK_PAGES)).alias("blocks")
    )
    prepend_page = partial(
        _prepend_page,
        spans=spans,
        probed=probed_visits,
        cut=Lookup(block_counts.filter(col("blocks") > 1)),
    )

    last_views = spans.select(
        *VISIT_KEY, col("page").alias("second_page"), col("last").alias("start")
    )
    pairs = Lookup(
        _filter_by_support(
            prepend_page(last_views),
            min_support - probed_visits.row_count,
            *_PAIR_COLUMNS,
        )
    )
    pair_matches = prepend_page(last_views, pairs)
    if probed_visits.row_count:
        pair_matches = materialize(pair_matches)
        pairs = Lookup(_filter_by_support(pair_matches, min_support, *_PAIR_COLUMNS))
        pair_matches = pairs.join(pair_matches, _PAIR_COLUMNS, "left_semi")

    triple_matches = prepend_page(_pairs_to_suffixes(pair_matches, views), pairs)
    candidates = pairs.join(
        triple_matches,
        ["first_page", "third_page"],
        "left_semi",
        rename={"second_page": "third_page"},
    )
    return _filter_by_support(
        candidates, min_support, *_PAIR_COLUMNS, "third_page"
    ).unionByName(pairs.table, allowMissingColumns=True)


def page_pairs(matches: DataFrame, first_views: DataFrame, cut: Lookup) -> DataFrame:
    """Pair each `second_page` with every `first_page` of the same visit.

    For visits in `cut`, pages are hashed into `blocks` buckets and each pair of blocks is joined separately.
    Block pairs are repartitioned explicitly because Spark sizes tasks by a join's input bytes, not its output.
    """
    if not cut.row_count:
        return matches.join(first_views, list(VISIT_KEY))
    join_keys = [*VISIT_KEY, "first_block", "second_block"]
    num_blocks = coalesce("blocks", lit(1))

    def replicate_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucketed = cut.join(df, VISIT_KEY, "left").withColumn(
            f"{side}_block", pmod(xxhash64(f"{side}_page"), num_blocks)
        )
        replicated = bucketed.withColumn(
            f"{other_side}_block", explode(sequence(lit(0), num_blocks - 1))
        ).drop("blocks")
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    return (
        replicate_blocks(matches, "second", "first")
        .join(replicate_blocks(first_views, "first", "second"), join_keys)
        .drop(*join_keys[-2:])
    )


def _filter_by_support(
    matches: DataFrame, min_support: int, *page_columns: str
) -> DataFrame:
    return (
        matches.groupBy(*page_columns)
        .agg(count("*").alias("visits"))
        .filter(col("visits") >= min_support)
    )


def _prepend_page(
    matches: DataFrame,
    pairs: Lookup | None = None,
    *,
    spans: DataFrame,
    probed: Lookup,
    cut: Lookup,
) -> DataFrame:
    """Extend patterns that begin with `second_page` by each `first_page` viewed in the visit before their `start`.

    Without `pairs`, every page is a candidate and the `probed` visits are skipped. With `pairs`, only those two-page
    prefixes are considered, and the long visits in `cut` are probed for them instead of generating all pairs.
    """
    first_views = spans.select(*VISIT_KEY, col("page").alias("first_page"), "first")
    if not pairs:
        extended = page_pairs(
            *(probed.join(df, VISIT_KEY, "left_anti") for df in (matches, first_views)),
            cut,
        )
    else:
        extended = pairs.join(
            cut.join(matches, VISIT_KEY, "left_anti").join(
                first_views, list(VISIT_KEY)
            ),
            _PAIR_COLUMNS,
            "left_semi",
        )
    if pairs and cut.row_count:
        long_matches = cut.join(matches, VISIT_KEY, "left_semi")
        repartitioned = long_matches.repartition(
            get_shuffle_partitions(matches.sparkSession), *long_matches.columns
        )
        candidates = pairs.join(repartitioned, ["second_page"]).drop("visits")
        extended = extended.unionByName(
            candidates.join(first_views, [*VISIT_KEY, "first_page"])
        )
    return extended.filter(col("first") < col("start"))


def _pairs_to_suffixes(pair_matches: DataFrame, views: DataFrame) -> DataFrame:
    """Convert matched pairs to (`second_page`, `third_page`) suffixes with their latest possible `start`.

    `start` is the last view of the pair's first page before the last view of its second page.
    """
    suffix_ends = pair_matches.select(
        *VISIT_KEY,
        col("first_page").alias("page"),
        col("second_page").alias("third_page"),
        "start.*",
    )
    timeline = materialize(
        views.withColumn("view", event_order_key()).unionByName(
            suffix_ends, allowMissingColumns=True
        )
    )
    suffixes = with_running_aggregate(
        timeline,
        "start",
        F.max,
        "view",
        keys=[*VISIT_KEY, "page"],
        order=[*EVENT_ORDER, "view"],
    )
    return suffixes.filter(col("third_page").isNotNull()).withColumnRenamed(
        "page", "second_page"
    )
