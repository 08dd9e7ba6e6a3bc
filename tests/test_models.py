"""Evaluate models on the final holdout week or on synthetic data with known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, desc, explode, lit, when

from clickloom.functions.calendar import DAY_MS, HOUR_MS
from clickloom.models import (
    attribution,
    forecast,
    outliers,
    propensity,
    queries,
    recommendations,
    segments,
)
from clickloom.models.training import get_test_start_date
from clickloom.monitoring.load import count_hourly_page_views
from clickloom.products.affinity import find_products_viewed_together
from clickloom.reports.products import extract_product_views
from clickloom.sources.tables import read_events
from tests.support import MONDAY_MS, make_event, make_events_df, collect_sorted_rows


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cart_scores_meet_holdout_auc_and_calibration_thresholds(spark, large_data):
    visits = to_pandas(queries.cart_propensity(spark, large_data))
    assert visits.cart_score.between(0, 1).all()
    assert roc_auc(visits.added_to_cart, visits.cart_score) >= 0.65
    assert visits.cart_score.mean() == pytest.approx(
        visits.added_to_cart.mean(), abs=0.05
    )


def test_return_scores_meet_holdout_auc_and_calibration_thresholds(spark, large_data):
    visitors = to_pandas(queries.return_prediction(spark, large_data))
    assert (
        visitors.return_score.between(0, 1).all()
        and visitors.days_since_last.min() == 1
    )
    assert roc_auc(visitors.came_back, visitors.return_score) >= 0.75
    assert visitors.return_score.mean() == pytest.approx(
        visitors.came_back.mean(), abs=0.08
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (propensity.cart_propensity, "added_to_cart"),
        (propensity.return_prediction, "came_back"),
        (forecast.traffic_forecast, "page_views"),
    ],
)
def test_future_events_change_outcomes_without_leaking_into_predictions(
    spark, small_data, model, outcome
):
    events_df = read_events(spark, small_data)
    test_start = get_test_start_date(events_df)
    last_time, last_date = events_df.agg(
        F.max("access_time"), F.max("event_date")
    ).first()
    future_df = events_df.withColumns(
        {"access_time": lit(last_time + 1), "event_date": lit(last_date)}
    )
    extended_df = events_df.unionByName(
        future_df.withColumn("event_name", explode(lit(["e_ad", "e_pv"])))
    )
    before_df = model(events_df, test_start)
    after_df = model(extended_df, test_start)
    assert collect_sorted_rows(before_df, outcome) != collect_sorted_rows(
        after_df, outcome
    )
    for old_row, new_row in zip(
        collect_sorted_rows(before_df.drop(outcome)),
        collect_sorted_rows(after_df.drop(outcome)),
        strict=True,
    ):
        assert (*new_row[:-1], pytest.approx(new_row[-1], abs=1e-6)) == old_row


@pytest.mark.parametrize(
    ("gap_days", "stray_days"), [(0, 0), (56, 0), (0, 2)], ids=["given", "old", "stray"]
)
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(
    spark, large_data, gap_days, stray_days
):
    events_df = read_events(spark, large_data)
    event_date = col("event_date")
    test_start = get_test_start_date(events_df)
    trailing_event_df = events_df.limit(1).withColumn(
        "shift", datediff(lit(test_start + timedelta(6 + stray_days)), event_date)
    )
    events_df = events_df.withColumn(
        "shift", when(event_date < test_start, -gap_days).otherwise(0)
    ).unionByName(trailing_event_df)
    shifted_time = col("access_time") + col("shift").cast("bigint") * DAY_MS
    events_df = events_df.withColumns(
        {"access_time": shifted_time, "event_date": date_add(event_date, "shift")}
    )
    test_start = get_test_start_date(events_df)
    first_date = events_df.agg(F.min("event_date")).first()[0]
    history = to_pandas(
        count_hourly_page_views(events_df.where(event_date < test_start))
    )
    hourly = to_pandas(forecast.traffic_forecast(events_df, test_start))
    hourly = hourly.set_index(["country", "province", "event_date", "hour_no"])
    means = history.groupby(["country", "province"]).page_views.sum() / (
        (test_start - first_date).days * 24
    )
    shifted_history = history.assign(
        event_date=history.event_date + pd.Timedelta(days=7)
    ).set_index(hourly.index.names)
    assert len(hourly) == 168 * len(means) and (hourly.forecast >= 0).all()

    def squared_error(predictions):
        return ((hourly.page_views - predictions) ** 2).sum()

    last_week = shifted_history.page_views.reindex(hourly.index, fill_value=0)
    assert squared_error(hourly.forecast) < min(
        squared_error(last_week), squared_error(means)
    )


def test_recommendations_exclude_viewed_products_and_outperform_popularity_baseline(
    spark, large_data
):
    events_df = read_events(spark, large_data)
    test_start = get_test_start_date(events_df)
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    recommended = defaultdict(set)
    for uid, day, product in collect_sorted_rows(
        extract_product_views(events_df), "uid", "event_date", "product_id"
    ):
        (train_views if day < test_start else test_views)[uid].add(product)
    for uid, _, product in collect_sorted_rows(
        queries.product_recommendations(spark, large_data)
    ):
        recommended[uid].add(product)
    assert recommended.keys() == train_views.keys()
    assert all(len(recommended[uid] - train_views[uid]) == 10 for uid in train_views)

    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    ranked_products = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    baseline = {
        uid: [
            product
            for product in ranked_products[: len(viewed) + 10]
            if product not in viewed
        ][:10]
        for uid, viewed in train_views.items()
    }
    hits, baseline_hits = (
        sum(not test_views[uid].isdisjoint(predictions[uid]) for uid in train_views)
        for predictions in (recommended, baseline)
    )
    assert hits > baseline_hits


def test_recommendation_list_is_short_only_when_catalogue_is_exhausted(spark):
    views = [("a", "1"), ("a", "2"), ("a", "3"), ("b", "1"), ("c", "1"), ("c", "3")]
    history_df = make_events_df(
        spark,
        [
            make_event(uid=uid, event_name="e_bp", product_id=product)
            for uid, product in views
        ],
    )
    assert collect_sorted_rows(recommendations.recommend_products(history_df)) == [
        ("b", 1, 3),
        ("b", 2, 2),
        ("c", 1, 2),
    ]


def test_five_segments_explain_most_of_the_variance(spark, large_data):
    visitors = to_pandas(queries.visitor_segments(spark, large_data))
    features = np.log1p(visitors[list(segments.BEHAVIOR_FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(visitors.segment_no).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), visitors.segment_no]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_identical_visitors_share_a_segment_and_no_segment_is_empty(spark, kinds):
    events = [
        make_event(uid=f"{kind}-{copy_index}")
        for kind in range(kinds)
        for copy_index in range(2)
        for _ in range(kind + 1)
    ]
    assignments = set(
        collect_sorted_rows(
            segments.segment_visitors(make_events_df(spark, events)),
            "plain_views",
            "segment_no",
        )
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))


def test_crawler_and_shared_uid_get_highest_outlier_scores(spark):
    rng = random.Random(8)
    events = [
        make_event(
            MONDAY_MS + rng.randrange(HOUR_MS),
            f"person{i}",
            rng.choice(("e_pv", "e_s")),
            url=f"/{rng.randrange(9)}",
        )
        for i in range(500)
        for _ in range(rng.randrange(1, 15))
    ]
    events += [
        make_event(MONDAY_MS + 400 * step, "crawler", url=f"/{step}")
        for step in range(200)
    ]
    events += [
        make_event(
            MONDAY_MS + 90_000 * step, "shared", sid=f"s{step}", ip=f"10.0.0.{step}"
        )
        for step in range(30)
    ]
    scores_df = outliers.unusual_visitor_scores(make_events_df(spark, events))
    top_scores_df = scores_df.orderBy(desc("score")).limit(2)
    assert collect_sorted_rows(top_scores_df, "uid", "is_unusual") == [
        ("crawler", True),
        ("shared", True),
    ]
    assert scores_df.count() == 502


def test_attribution_favours_predictive_referrer_over_last_touch(spark):
    events = []
    for i in range(200):
        uid = f"u{i}"
        events.append(
            make_event(MONDAY_MS + HOUR_MS, uid, referrer="https://everywhere.test/")
        )
        if i < 40:
            events += [
                make_event(MONDAY_MS, uid, referrer="https://persuasive.test/"),
                make_event(MONDAY_MS + 2 * HOUR_MS, uid, "e_ad"),
            ]
    credits_df = attribution.multi_touch_attribution(make_events_df(spark, events))
    common_referrer, predictive_referrer = sorted(credits_df.collect())
    assert (common_referrer.last_touch_adds, predictive_referrer.last_touch_adds) == (
        40,
        0,
    )
    assert (
        common_referrer.credited_adds + predictive_referrer.credited_adds
        == pytest.approx(40)
    )
    assert predictive_referrer.credit_share > 0.8


def test_cart_adds_with_prior_touch_are_fully_attributed_regardless_of_touch_age(spark):
    touches = [
        make_event(MONDAY_MS + days * DAY_MS, referrer=f"https://day{days}.test/")
        for days in (0, 30, 500)
    ]
    cart_adds = [
        make_event(MONDAY_MS + days * DAY_MS, event_name="e_ad")
        for days in (-1, 40, 400)
    ]
    credits_df = attribution.multi_touch_attribution(
        make_events_df(spark, touches + cart_adds)
    )
    older_credit, newer_credit, post_conversion_credit = (
        credit
        for _, credit in collect_sorted_rows(credits_df, "touch_host", "credited_adds")
    )
    assert (
        post_conversion_credit == 0 < older_credit < newer_credit
        and older_credit + newer_credit == pytest.approx(2)
    )


def test_coviewed_products_share_a_community_well_above_chance(spark, large_data):
    products_df = queries.product_communities(spark, large_data)
    community_by_product = dict(
        collect_sorted_rows(products_df, "product_id", "community_id")
    )
    sizes = Counter(community_by_product.values())
    assert (
        dict(collect_sorted_rows(products_df, "community_id", "community_size"))
        == sizes
    )
    pairs = collect_sorted_rows(
        find_products_viewed_together(read_events(spark, large_data)),
        "product_id",
        "other_product_id",
    )
    same_community_rate = sum(
        community_by_product[product] == community_by_product[other]
        for product, other in pairs
    ) / len(pairs)
    chance_rate = sum(
        (size / len(community_by_product)) ** 2 for size in sizes.values()
    )
    assert same_community_rate > 0.5 > 10 * chance_rate
