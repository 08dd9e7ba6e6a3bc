"""Tests for pruned maximum inner product search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from clickloom.models.recommendations import recommend_products
from clickloom.operators import inner_products
from tests.support import make_event, make_events_df, make_df, collect_sorted_rows


def run_search(spark, users, items, excluded, k, items_per_tile):
    factor_dfs = (
        make_df(
            spark, list(enumerate(factors.tolist())), "id int, features array<float>"
        )
        for factors in (users, items)
    )
    excluded_df = make_df(
        spark, np.argwhere(excluded).tolist(), "user_no int, item_no int"
    )
    return collect_sorted_rows(
        inner_products.find_top_inner_products(
            *factor_dfs, excluded_df, k, items_per_tile
        ),
        "user_no",
        "rank_no",
        "item_no",
    )


def brute_force_search(users, items, excluded, k):
    rankings = np.argsort(-(users @ items.T), axis=1, kind="stable")
    top_k_per_user = (
        ranking[~is_excluded[ranking]][:k]
        for ranking, is_excluded in zip(rankings, excluded)
    )
    return [
        (user, rank, item)
        for user, top_items in enumerate(top_k_per_user)
        for rank, item in enumerate(top_items.tolist(), 1)
    ]


def test_top_k_is_exact_with_ties_negative_scores_and_nearly_all_items_excluded(spark):
    rng = np.random.default_rng(1)
    users, items = (
        rng.choice([-2.0, -1.0, 1.0, 3.0], (size, 4)) for size in (1100, 900)
    )
    excluded = rng.random((1100, 900)) < 0.01
    excluded[:20], excluded[20] = rng.random((20, 900)) < 0.995, True
    assert run_search(spark, users, items, excluded, 5, 300) == brute_force_search(
        users, items, excluded, 5
    )


def test_prunes_tiles_with_low_norm_items(spark, monkeypatch):
    rng = np.random.default_rng(2)
    users = rng.normal(size=(50, 8)).astype(np.float32).astype(float)
    items = (
        (rng.normal(size=(2000, 8)) / np.arange(1, 2001)[:, None])
        .astype(np.float32)
        .astype(float)
    )
    excluded = np.eye(50, 2000, dtype=bool)
    original_search = inner_products._search
    request_counts = []
    monkeypatch.setattr(
        inner_products,
        "_search",
        lambda *args: request_counts.append(args[0].count()) or original_search(*args),
    )
    assert run_search(spark, users, items, excluded, 3, 200) == brute_force_search(
        users, items, excluded, 3
    )
    assert request_counts == [50, 0]


def test_recommendations_do_not_score_every_pair(spark, monkeypatch):
    for method in ("recommendForUserSubset", "recommendForAllUsers"):
        monkeypatch.setattr(
            ALSModel,
            method,
            lambda *_: pytest.fail("every visitor is rated against every product"),
        )
    views = [("a", "1"), ("a", "2"), ("b", "1")]
    history = make_events_df(
        spark,
        [
            make_event(uid=uid, event_name="e_bp", product_id=product)
            for uid, product in views
        ],
    )
    assert collect_sorted_rows(recommend_products(history)) == [("b", 1, 2)]
