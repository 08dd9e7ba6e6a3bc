"""Multi-touch attribution of cart adds to external referrers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from clickloom.functions.calendar import DAY_MS
from clickloom.journeys.sources import cart_attribution
from clickloom.journeys.visits import external_referrer_host
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_running_aggregate
from clickloom.runtime import materialize, materialize_and_measure

TOUCH_HALF_LIFE_MS = 3 * DAY_MS
# Pseudocount of average-strength touches used to smooth each referrer's estimated strength.
PRIOR_TOUCHES = 20


def multi_touch_attribution(events: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each external referrer's `touches` and attributed cart adds, with last-touch adds for comparison.

    A journey is all of a visitor's touches since their previous journey, with no lookback limit, up to a touch followed
    by cart adds. In the additive model of Zhang, Wei and Ren (2014) each touch contributes its referrer's `strength`,
    with time decay. Expectation-maximisation alternates between splitting each journey's adds by those contributions
    and setting a referrer's strength to its credit per touch, including non-converting touches. It converges when an
    iteration reassigns less than `tolerance` of the total credit. Credits sum to the cart adds with an earlier touch.
    """
    touches = materialize(
        events.select(
            "uid",
            "access_time",
            "row_key",
            external_referrer_host().alias("touch_host"),
        ).dropna()
    )
    cart_adds = materialize(
        cart_attribution(events, window_ms=math.inf)
        .dropna()
        .groupBy(
            "uid",
            (col("access_time") - col("delay_ms")).alias("access_time"),
            "touch_host",
        )
        .agg(count("*").alias("adds"))
    )
    referrers, totals = materialize_and_measure(
        touches.unionByName(cart_adds, allowMissingColumns=True)
        .groupBy("touch_host")
        .agg(
            count_if(col("adds").isNull()).alias("touches"),
            zeroifnull(F.sum("adds")).alias("last_touch_adds"),
        ),
        touches=F.sum("touches"),
        adds=F.sum("last_touch_adds"),
    )
    total_adds = totals["adds"] or 1
    mean_strength = total_adds / (totals["touches"] or 1)
    journeys = materialize(_converting_journeys(touches, cart_adds))

    contribution = col("exposure") * col("strength")
    credit = (
        col("adds")
        * contribution
        / F.sum(contribution).over(Window.partitionBy("uid", "journey_end"))
    )
    strength = (col("credited_adds") + PRIOR_TOUCHES * mean_strength) / (
        col("touches") + PRIOR_TOUCHES
    )
    estimates = Lookup(referrers.withColumn("strength", lit(mean_strength)))
    credit_delta = math.inf
    while credit_delta > tolerance * total_adds:
        journey_credits = estimates.join(journeys, ["touch_host"]).select(
            "touch_host", credit.alias("credit")
        )
        referrer_credits = journey_credits.groupBy("touch_host").agg(
            count("*").alias("converting_journeys"),
            F.sum("credit").alias("credited_adds"),
        )
        previous = estimates.table.select(
            *referrers.columns, col("strength").alias("former")
        )
        change = F.abs(col("strength") - col("former")) * (
            col("touches") + PRIOR_TOUCHES
        )
        updated = (
            previous.join(referrer_credits, "touch_host", "left")
            .fillna(0)
            .withColumn("strength", strength)
        )
        estimates = Lookup(updated, moved=zeroifnull(F.sum(change)))
        credit_delta = estimates.measured["moved"]
    return estimates.table.drop("former").withColumn(
        "credit_share", col("credited_adds") / total_adds
    )


def _converting_journeys(touches: DataFrame, cart_adds: DataFrame) -> DataFrame:
    """Return the journey's `adds` and the time-decayed touch count (`exposure`) per converting journey and referrer."""
    journey_ends = cart_adds.select(
        "uid",
        "access_time",
        struct(col("access_time").alias("journey_end"), "adds").alias("ending"),
    )
    # In reverse time order, a journey end sorts before touches with the same timestamp because its row key is null.
    timeline = touches.unionByName(journey_ends, allowMissingColumns=True)
    reverse_order = [-col("access_time"), "row_key"]
    age_ms = col("journey.journey_end") - col("access_time")
    return (
        with_running_aggregate(
            timeline, "journey", F.min, "ending", keys=["uid"], order=reverse_order
        )
        .filter(col("touch_host").isNotNull() & age_ms.isNotNull())
        .groupBy("uid", "journey.journey_end", "journey.adds", "touch_host")
        .agg(F.sum(F.pow(0.5, age_ms / TOUCH_HALF_LIFE_MS)).alias("exposure"))
    )
