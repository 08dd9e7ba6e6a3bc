"""Week-ahead hourly traffic forecasting."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    zeroifnull,
)

from clickloom.models.training import WEEK
from clickloom.monitoring.load import count_hourly_page_views
from clickloom.runtime import materialize
from clickloom.schema import PROVINCE_KEY

# Half-life of the exponential decay that weights the history.
HALF_LIFE_DAYS = 56
# The trend is extrapolated at most this many days past the last day with traffic.
TREND_HORIZON_DAYS = 14
# Prior strength: at this many page views, a province's hourly profile has the same weight as the site-wide profile.
SEASONALITY_PRIOR_VIEWS = 20_000


def traffic_forecast(events: DataFrame, test_start: date) -> DataFrame:
    """Return `forecast` and actual page views per known province and hour for the week starting at `test_start`.

    Uses the full history with exponential time decay. Site-wide daily totals are modelled with a trend and weekly
    seasonality, then allocated by each province's traffic share and hourly profile. Profiles of small provinces are
    shrunk towards the site-wide profile. The result is blended with the province's mean, using a backtested weight.
    """
    hourly = materialize(count_hourly_page_views(events))
    age = datediff(lit(test_start), "event_date")
    history = hourly.filter(age > 0)
    by_hour = history.groupBy(age, "hour_no").sum("page_views").collect()
    min_age, max_age = (
        agg_fn((row[0] for row in by_hour), default=1) for agg_fn in (min, max)
    )
    hourly_views = np.zeros((max_age, 24))
    for days_ago, hour, views in by_hour:
        hourly_views[max_age - days_ago, hour] = views
    (day_totals, site_profile), weight = seasonal_site_forecast(
        hourly_views
    ), seasonal_forecast_weight(hourly_views)

    grid = (
        history.select(*PROVINCE_KEY)
        .distinct()
        .withColumn("hour_no", explode(lit(list(range(24)))))
    )
    decayed_views = col("page_views") * F.pow(0.5, (age - min_age) / HALF_LIFE_DAYS)
    site_views = sum(
        views * 0.5 ** ((days_ago - min_age) / HALF_LIFE_DAYS)
        for days_ago, _, views in by_hour
    )
    window = Window.partitionBy(*PROVINCE_KEY)
    province_views = F.sum("views").over(window)
    baseline = F.sum("all_views").over(window) / hourly_views.size
    prior = SEASONALITY_PRIOR_VIEWS * get(lit(site_profile.tolist()), "hour_no")
    share = (
        (col("views") + prior)
        / (province_views + SEASONALITY_PRIOR_VIEWS)
        * province_views
        / (site_views or 1)
    )
    blend = weight * col("share") * col("day_total") + (1 - weight) * col("flat")
    forecasts = (
        grid.unionByName(history, allowMissingColumns=True)
        .groupBy(*PROVINCE_KEY, "hour_no")
        .agg(
            zeroifnull(F.sum(decayed_views)).alias("views"),
            F.sum("page_views").alias("all_views"),
        )
        .withColumns({"share": share, "flat": baseline})
        .select("*", posexplode(lit(day_totals.tolist())).alias("day_no", "day_total"))
        .withColumns(
            {"event_date": date_add(lit(test_start), "day_no"), "forecast": blend}
        )
    )
    join_keys = [*PROVINCE_KEY, "event_date", "hour_no"]
    actual = hourly.filter(
        col("event_date").between(test_start, test_start + WEEK - timedelta(days=1))
    )
    return forecasts.join(actual, join_keys, "left").select(
        *join_keys, zeroifnull("page_views").alias("page_views"), "forecast"
    )


def seasonal_site_forecast(hourly_views: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forecast the next seven daily totals and each hour's share from a day-by-hour matrix, oldest day first."""
    days = np.flatnonzero(hourly_views.sum(axis=1))
    if not days.size:
        return np.zeros(WEEK.days), np.full(24, 1 / 24)
    totals = hourly_views[days].sum(axis=1)
    # Downweight days with very low traffic, such as outages, because they are poor estimates of the level.
    weights = 0.5 ** ((days[-1] - days) / HALF_LIFE_DAYS) * np.minimum(
        2 * totals / np.median(totals), 1
    )
    mean_day = np.average(days, weights=weights)
    level = np.average(np.log(totals), weights=weights)

    def build_design_matrix(day_numbers: np.ndarray) -> np.ndarray:
        weeks = (
            np.minimum(day_numbers, days[-1] + TREND_HORIZON_DAYS) - mean_day
        ) / WEEK.days
        return np.column_stack([weeks, np.eye(WEEK.days)[day_numbers % WEEK.days]])

    # The ridge penalty keeps trend and weekday effects near zero when the history is too short to estimate them.
    design = build_design_matrix(days)
    ridge = np.diag([1.0] + [0.1] * WEEK.days)
    coef = np.linalg.solve(
        weights * design.T @ design + ridge,
        weights * design.T @ (np.log(totals) - level),
    )
    # Average square roots so that a single spike doesn't distort the hourly profile.
    profile = (weights @ np.sqrt(hourly_views[days])) ** 2
    return (
        np.exp(
            level + build_design_matrix(len(hourly_views) + np.arange(WEEK.days)) @ coef
        ),
        profile / profile.sum(),
    )


def seasonal_forecast_weight(hourly_views: np.ndarray) -> float:
    """Estimate the weight of `seasonal_site_forecast` when blended with the historical mean.

    A rolling-origin backtest forecasts each week from the preceding days and finds its optimal weight. These weights
    are averaged with time decay, together with a prior of 0.5 that counts as one week.
    """
    blend_weights, decay_weights = [0.5], [1.0]
    for start in range(len(hourly_views) - WEEK.days, WEEK.days - 1, -WEEK.days):
        train = hourly_views[:start]
        holdout = hourly_views[start : start + WEEK.days]
        if (
            holdout.any()
            and (
                deviation := np.outer(*seasonal_site_forecast(train)) - train.mean()
            ).any()
        ):
            blend_weights.append(
                np.clip(
                    (deviation * (holdout - train.mean())).sum() / (deviation**2).sum(),
                    0,
                    1,
                )
            )
            decay_weights.append(
                0.5 ** ((len(decay_weights) - 1) * WEEK.days / HALF_LIFE_DAYS)
            )
    return float(np.average(blend_weights, weights=decay_weights))
