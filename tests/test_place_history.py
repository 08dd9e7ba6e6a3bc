"""Test that location history needs few event scans and gives consistent stays for typical and skewed visitors."""

from __future__ import annotations

from itertools import groupby

import pytest

from clickloom.audience import places
from clickloom.operators.skew import SkewProfile
from clickloom.storage.event_store import EventStore
from tests.support import MONDAY_MS, make_event, make_events_df, collect_sorted_rows

TYPICAL_VISITOR_LOCATIONS = {f"u{i}": "XXY" for i in range(200)}
SHARED_UID_LOCATIONS = {"shared": "XXXYY" * 60}


@pytest.fixture
def history(spark, tmp_path):
    return places.LocationHistory(spark, f"{tmp_path}/places")


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that builds an event store from each visitor's city sequence, one entry per millisecond."""

    def make_store(cities_by_uid: dict, copies: int = 1) -> EventStore:
        events = [
            make_event(MONDAY_MS + i, uid, city=city)
            for uid, cities in cities_by_uid.items()
            for i, city in enumerate(cities)
        ]
        store = EventStore(spark, f"{tmp_path}/store")
        store.import_history(make_events_df(spark, events * copies))
        return store

    return make_store


def test_skew_is_profiled_once_and_only_skewed_visitors_are_materialized(
    history, store_of, monkeypatch
):
    profiled_keys = []
    materialized_dfs = []
    original_init = SkewProfile.__init__
    original_materialize = places.materialize

    def spy_init(profile, df, keys):
        profiled_keys.append(keys)
        original_init(profile, df, keys)

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(SkewProfile, "__init__", spy_init)
    monkeypatch.setattr(places, "materialize", spy_materialize)
    history.catch_up(store_of(TYPICAL_VISITOR_LOCATIONS | SHARED_UID_LOCATIONS))
    assert profiled_keys == [["uid"]]
    assert {row.uid for df in materialized_dfs for row in df.collect()} == {"shared"}


def test_typical_visitor_stays_are_computed_from_store_in_one_shuffle(
    history, store_of, monkeypatch
):
    store = store_of(TYPICAL_VISITOR_LOCATIONS)
    written_dfs = []
    monkeypatch.setattr(history.stays, "append", lambda df, **_: written_dfs.append(df))
    history.catch_up(store)
    (stays_df,) = written_dfs
    assert set(stays_df.inputFiles()) == set(store.read().inputFiles())
    assert (
        stays_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "routes",
    [
        TYPICAL_VISITOR_LOCATIONS
        | SHARED_UID_LOCATIONS
        | {None: "XYY", "": [None, None, "", "all", None]},
        {},
    ],
)
def test_stays_match_reference_for_nulls_duplicates_and_empty_store(
    history, store_of, routes
):
    expected = []
    for uid, cities in routes.items():
        end = MONDAY_MS
        for stay_no, (city, run) in enumerate(groupby(cities), 1):
            start, end = end, end + len(list(run))
            expected.append(
                (
                    uid,
                    stay_no,
                    city,
                    start,
                    end if end < MONDAY_MS + len(cities) else None,
                    2 * (end - start),
                )
            )
    history.catch_up(store_of(routes, copies=2))
    columns = ("uid", "stay_no", "city", "valid_from", "valid_to", "event_count")
    assert collect_sorted_rows(history.read(), *columns) == collect_sorted_rows(
        expected
    )
