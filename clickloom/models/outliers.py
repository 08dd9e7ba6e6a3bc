"""Visitor outlier detection, for finding disguised crawlers and ids shared by many devices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    xxhash64,
)

from clickloom.functions.calendar import MINUTE_MS, time_bucket
from clickloom.functions.events import is_event
from clickloom.journeys.visits import viewed_page
from clickloom.runtime import materialize
from clickloom.schema import CART_ADD, SEARCH

# Fraction of visitors, closest to the mean, that are treated as inliers.
INLIER_FRACTION = 0.975
# Inliers are reselected until the relative decrease in their covariance determinant falls below this value.
TOLERANCE = 0.005
# Added to every variance so that a near-constant feature can't dominate the score.
VARIANCE_FLOOR = 0.02


def unusual_visitor_scores(
    events: DataFrame, contamination: float = 0.005
) -> DataFrame:
    """Compute each visitor's `score`: the Mahalanobis distance of their features from the inlier distribution.

    The mean and covariance are iteratively refitted without the most distant visitors to prevent outlier masking.
    `contamination` is the approximate fraction flagged `is_unusual`. `main_trait` names the feature with the largest
    absolute z-score.
    """
    features = _feature_expressions()
    log_features = {
        f"x{i}": log1p(feature) for i, feature in enumerate(features.values())
    }
    features_df = materialize(
        _aggregate_visitor_behaviour(events).withColumns(log_features)
    )
    mean, covariance = _mean_and_covariance(features_df, len(features))
    prev_determinant = np.inf
    while np.linalg.det(covariance) < (1 - TOLERANCE) * prev_determinant:
        prev_determinant = np.linalg.det(covariance)
        scored = features_df.withColumn(
            "score", _mahalanobis_distance(mean, covariance)
        )
        inliers = scored.filter(
            col("score") <= _score_quantile(scored, INLIER_FRACTION)
        )
        mean, covariance = _mean_and_covariance(inliers, len(features))

    scored = features_df.withColumn("score", _mahalanobis_distance(mean, covariance))
    stddevs = np.sqrt(np.diag(covariance)).tolist()
    z_scores = [
        struct(
            (F.abs(col(f"x{i}") - mean[i]) / stddevs[i]).alias("size"),
            lit(name).alias("trait"),
        )
        for i, name in enumerate(features)
    ]
    return scored.select(
        "uid",
        "score",
        (col("score") > _score_quantile(scored, 1 - contamination)).alias("is_unusual"),
        greatest(*z_scores)["trait"].alias("main_trait"),
        "event_count",
        "peak_per_minute",
        "session_count",
        "address_count",
    )


def _aggregate_visitor_behaviour(events: DataFrame) -> DataFrame:
    by_minute = events.groupBy("uid", time_bucket(width=MINUTE_MS)).count()
    rates = by_minute.groupBy("uid").agg(
        count("*").alias("active_minutes"), F.max("count").alias("peak_per_minute")
    )
    counts = events.groupBy("uid").agg(
        count("*").alias("event_count"),
        count_if(is_event(SEARCH, CART_ADD)).alias("deliberate_events"),
        count_distinct("event_date").alias("active_days"),
        count_distinct("sid").alias("session_count"),
        count_distinct("ip").alias("address_count"),
        count_distinct(xxhash64("user_agent")).alias("agent_count"),
        count_distinct(xxhash64(viewed_page())).alias("page_count"),
    )
    return counts.join(rates, "uid")


def _feature_expressions() -> dict[str, Column]:
    event_count = col("event_count")
    active_days = col("active_days")
    return {
        "active days": active_days,
        "events per day": event_count / active_days,
        "events per minute": event_count / col("active_minutes"),
        "peak per minute": col("peak_per_minute"),
        "pages per day": col("page_count") / active_days,
        "sessions per day": col("session_count") / active_days,
        "addresses per day": col("address_count") / active_days,
        "user agents": col("agent_count"),
        "events per search or cart add": event_count / (col("deliberate_events") + 1),
    }


def _mean_and_covariance(
    features_df: DataFrame, num_features: int
) -> tuple[list[float], np.ndarray]:
    """Compute the mean vector and covariance matrix of the columns `x0`, `x1`, ... in a single aggregation."""
    rows, columns = np.triu_indices(num_features)
    mean_exprs = [f"avg(x{i})" for i in range(num_features)]
    product_exprs = [f"avg(x{row} * x{column})" for row, column in zip(rows, columns)]
    averages = np.array(
        [
            average or 0.0
            for average in features_df.selectExpr(*mean_exprs, *product_exprs).first()
        ]
    )
    mean = averages[:num_features]
    second_moments = np.zeros((num_features, num_features))
    second_moments[rows, columns] = second_moments[columns, rows] = averages[
        num_features:
    ]
    return mean.tolist(), second_moments - np.outer(
        mean, mean
    ) + VARIANCE_FLOOR * np.eye(num_features)


def _mahalanobis_distance(mean: list[float], covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance as the Euclidean norm of the centred and whitened feature vector."""
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    coordinates = [
        " + ".join(
            f"{weight}D * (x{i} - {mean[i]}D)" for i, weight in enumerate(row) if weight
        )
        for row in np.tril(whitening).tolist()
    ]
    return sqrt(expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in coordinates)))


def _score_quantile(scored: DataFrame, quantile: float) -> float:
    return scored.agg(percentile_approx("score", quantile)).first()[0] or 0.0
