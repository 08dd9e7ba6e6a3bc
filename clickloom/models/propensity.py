"""Propensity models for cart adds and returning visitors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    regexp_extract,
    when,
    zeroifnull,
)

from clickloom.functions.calendar import time_bucket, utc_date
from clickloom.functions.events import is_event
from clickloom.journeys.visits import summarize_visits, traffic_source
from clickloom.models.training import WEEK, predict_probability
from clickloom.operators.union import union_all
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD, PRODUCT_VIEW, VISIT_KEY

# Half-lives, in days, of the return model's time-decayed activity features.
ACTIVITY_HALF_LIVES = (2, 7, 21)


def cart_propensity(events: DataFrame, test_start: date) -> DataFrame:
    """Predict `cart_score`, the cart add probability at visit start, for visits starting on or after `test_start`.

    Features cover the traffic source, the landing event and section, and the visitor's activity in earlier minutes.
    The model is trained only on events before `test_start`.
    """
    section = regexp_extract("url", r"//[^/]*/([^/?#]*)", 1)
    landing = concat_ws(" ", "event_name", section).alias("landing")
    visits = materialize(
        summarize_visits(events, "event_date", "event_name", "referrer", "url")
        .select("*", traffic_source(), landing, time_bucket().alias("slice"))
        .drop("referrer", "url")
        .join(_prior_activity_totals(events), ["uid", "slice"])
    )
    is_train = col("event_date") < test_start
    added_before_cutoff = coalesce(
        utc_date(col("first_add_time")) < test_start, lit(False)
    )
    adds = col("earlier_adds")
    views = col("earlier_product_views")
    active_minutes = col("earlier_slices")
    scored = predict_probability(
        visits.filter(is_train).withColumn("added_to_cart", added_before_cutoff),
        visits.filter(~is_train),
        "added_to_cart",
        numbers=[
            log((adds + 0.5) / (views + 5)),
            log((adds + 0.5) / (active_minutes + 4)),
            log((views + 3) / (active_minutes + 2)),
            1 / (active_minutes + 1),
            is_event(CART_ADD),
        ],
        categories=["traffic_source", "landing"],
    )
    return scored.select(*VISIT_KEY, "added_to_cart", col("chance").alias("cart_score"))


def return_prediction(
    events: DataFrame, test_start: date, training_weeks: int = 2
) -> DataFrame:
    """Predict `return_score`, the probability that a visitor seen before `test_start` returns in the test week.

    The model is trained on snapshots taken at the start of each of the preceding `training_weeks` weeks.
    """
    daily = materialize(events.groupBy("uid", "event_date").count())
    history = daily.filter(col("event_date") < test_start)
    train_df = union_all(
        _visitor_features_as_of(history, test_start - i * WEEK)
        for i in range(1, training_weeks + 1)
    )
    activity_cols = [
        "days_since_last",
        "days_since_first",
        "active_days",
        *(f"activity_{days}" for days in ACTIVITY_HALF_LIVES),
    ]
    features = [
        *map(log1p, activity_cols),
        log(col("events") / col("active_days")),
        col("active_days") == 1,
    ]
    scored = predict_probability(
        materialize(train_df),
        _visitor_features_as_of(daily, test_start),
        "came_back",
        features,
    )
    return scored.select(
        "uid", "days_since_last", "came_back", col("chance").alias("return_score")
    )


def _prior_activity_totals(events: DataFrame) -> DataFrame:
    """Compute running totals per visitor and active one-minute bucket, excluding the current bucket."""
    window = (
        Window.partitionBy("uid")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = {
        "adds": count_if(is_event(CART_ADD)),
        "product_views": count_if(is_event(PRODUCT_VIEW)),
        "slices": lit(1),
    }
    return (
        events.groupBy("uid", time_bucket().alias("slice"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "uid",
            "slice",
            *(
                zeroifnull(F.sum(name).over(window)).alias(f"earlier_{name}")
                for name in counts
            ),
        )
    )


def _visitor_features_as_of(daily_counts: DataFrame, as_of_date: date) -> DataFrame:
    """Build visitor features from before `as_of_date`, and the `came_back` label from the week starting on it."""
    age = datediff(lit(as_of_date), "event_date")
    past_age = when(age > 0, age)
    return (
        daily_counts.filter(age > -WEEK.days)
        .groupBy("uid")
        .agg(
            F.min(past_age).alias("days_since_last"),
            F.max(past_age).alias("days_since_first"),
            F.count(past_age).alias("active_days"),
            F.sum(when(age > 0, col("count"))).alias("events"),
            *(
                F.sum(F.pow(0.5, past_age / days)).alias(f"activity_{days}")
                for days in ACTIVITY_HALF_LIVES
            ),
            bool_or(age <= 0).alias("came_back"),
        )
        .filter(col("active_days") > 0)
    )
