"""Path analysis over complete visit routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    left,
    length,
    lit,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
)

from clickloom.functions.events import event_order_key, is_event
from clickloom.journeys.visits import page_views, visit_events
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_neighbours, with_running_aggregate
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD, VISIT_KEY

ROUTE_SEPARATOR = " > "
LONG_ROUTE_BYTES = 100_000


def top_visit_paths(
    events: DataFrame, k: int = 100, long_route_bytes: int = LONG_ROUTE_BYTES
) -> DataFrame:
    """Return the `k` most common complete routes of two or more pages, collapsing consecutive duplicate pages.

    A crawler's route can exceed a single task's memory, so route sizes are computed first. A route larger than
    `long_route_bytes` is built in full only if its size and prefix show that it could rank in the top `k`.
    """
    views = with_neighbours(page_views(visit_events(events)), VISIT_KEY, ["page"])
    is_repeat = col("previous.page").eqNullSafe(col("page"))
    steps = views.filter(~is_repeat).select(
        *VISIT_KEY, event_order_key("page").alias("step")
    )
    cart_adds = visit_events(events).filter(is_event(CART_ADD)).select(*VISIT_KEY)
    rows = materialize(steps.unionByName(cart_adds, allowMissingColumns=True))

    route_bytes = F.sum(octet_length("step.page") + len(ROUTE_SEPARATOR)).alias("bytes")
    long_visits = Lookup(
        rows.groupBy(*VISIT_KEY)
        .agg(route_bytes)
        .filter(col("bytes") > long_route_bytes)
    )
    rank_order = [desc("visits"), "route"]
    top_routes = (
        _count_routes(long_visits.join(rows, VISIT_KEY, "left_anti"))
        .orderBy(*rank_order)
        .limit(k)
    )
    if long_visits.row_count:
        top_routes = materialize(top_routes)
        candidates = _top_k_candidates(
            long_visits.join(rows, VISIT_KEY), top_routes, k, long_route_bytes
        )
        top_routes = (
            top_routes.unionByName(
                _count_routes(candidates.join(rows, VISIT_KEY, "left_semi"))
            )
            .orderBy(*rank_order)
            .limit(k)
        )
    # An unpartitioned window is safe here because the input has at most `k` rows.
    return top_routes.select(
        "route",
        row_number().over(Window.orderBy(*rank_order)).alias("rank_no"),
        "visits",
        "cart_visits",
    )


def _top_k_candidates(
    rows: DataFrame, short_routes: DataFrame, k: int, prefix_length: int
) -> Lookup:
    """Return the long visits whose route could rank in the top `k`.

    Visits are grouped by route size and prefix. The visit count of a route in a group is bounded below by 1 and above
    by the group's total. The prefix is longer than any short route, so it is enough to break ties with short routes.
    """
    steps = rows.filter(col("step").isNotNull()).withColumn(
        "size", length("step.page") + len(ROUTE_SEPARATOR)
    )
    steps_with_offsets = with_running_aggregate(
        materialize(steps), "end", F.sum, "size", keys=VISIT_KEY, order=["step"]
    )
    route_text = array_join(sort_array(collect_list("step"))["page"], ROUTE_SEPARATOR)
    prefix_steps = steps_with_offsets.filter(
        col("end") - col("size") <= prefix_length + len(ROUTE_SEPARATOR)
    )
    prefixes = materialize(
        prefix_steps.groupBy(*VISIT_KEY, "bytes").agg(
            left(route_text, lit(prefix_length)).alias("route")
        )
    )
    groups = prefixes.groupBy("bytes", "route").agg(count("*").alias("visits"))

    sort_key = struct((-col("visits")).alias("fewer"), "route")
    lower_bounds = (
        short_routes.select("route", "visits")
        .union(groups.select("route", lit(1)))
        .orderBy(sort_key)
        .limit(k)
    )
    route_count, cutoff = lower_bounds.agg(count("*"), F.max(sort_key)).first()
    if route_count == k:
        visits = col("visits")
        groups = groups.filter(
            (visits > -cutoff.fewer)
            | (visits == -cutoff.fewer) & (col("route") <= cutoff.route)
        )
    return Lookup(
        Lookup(groups)
        .join(prefixes, ["bytes", "route"], "left_semi")
        .select(*VISIT_KEY)
    )


def _count_routes(rows: DataFrame) -> DataFrame:
    """Count visits and cart visits per route. Expects one row per step, plus a row with a null `step` per cart add."""
    return (
        rows.groupBy(*VISIT_KEY)
        .agg(
            sort_array(collect_list("step")).alias("steps"),
            bool_or(col("step").isNull()).alias("added"),
        )
        .filter(size("steps") >= 2)
        .groupBy(array_join("steps.page", ROUTE_SEPARATOR).alias("route"))
        .agg(count("*").alias("visits"), count_if("added").alias("cart_visits"))
    )
