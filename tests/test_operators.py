"""Test that sliced, sharded and pruned operators match naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lag, lead, lit

from clickloom.definitions import load_sql_definition
from clickloom.journeys.pages import page_rank
from clickloom.journeys import routes
from clickloom.journeys.routes import top_visit_paths
from clickloom.journeys.sequences import frequent_page_sequences, page_pairs
from clickloom.operators import baskets, graph
from clickloom.operators.communities import louvain
from clickloom.operators.lookup import Lookup
from clickloom.operators.ordered import with_neighbours, with_running_aggregate
from clickloom.operators.sessions import sessionize
from clickloom.operators.upsert import upsert
from clickloom.sources.tables import read_events
from tests.support import (
    MONDAY_MS,
    assert_matches_reference_sql,
    assert_same_rows,
    max_partition_fraction,
    connect_duckdb,
    make_event,
    make_events_df,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture(params=["spark", "spark_without_broadcast"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def timeline(spark):
    rng = random.Random(5)
    times = [
        minute * 60_000 + offset_ms
        for minute in (-2, 0, 1, 2, 9)
        for offset_ms in (-1, 0, 1, 777)
    ]
    rows = [
        (
            rng.choice(("a", "b", str(key % 30))),
            rng.choice(times),
            f"{key:03}",
            rng.choice((None, 1, 5, -3)),
        )
        for key in range(300)
    ]
    return make_df(
        spark, rows, "uid string, access_time bigint, row_key string, value bigint"
    )


@pytest.fixture
def shopping():
    """Return many small baskets, a few large ones, and two containing nearly every item."""
    rng = random.Random(11)
    sizes = [2, 3, 4] * 40 + [12] * 6 + [70, 78]
    return [set(rng.sample(range(80 if size > 4 else 30), size)) for size in sizes]


def make_basket_items_df(spark, basket_items):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    return make_df(spark, rows, "basket string, item bigint")


def test_neighbours_match_lag_and_lead_across_slices(timeline):
    window = Window.partitionBy("uid").orderBy("access_time", "row_key")
    expected_df = timeline.select(
        "row_key", lag("row_key").over(window), lead("row_key").over(window)
    )
    actual_df = with_neighbours(timeline, ["uid"], ["row_key"]).select(
        "row_key", "previous.row_key", "next.row_key"
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("combine", "keys", "order"),
    [
        (F.sum, ["uid"], ["access_time"]),
        (F.sum, [], ["value", "row_key"]),
        (F.min, ["uid"], ["access_time", "row_key"]),
        (F.max, ["uid"], ["access_time"]),
    ],
)
def test_running_aggregates_match_window_functions_across_slices(
    timeline, combine, keys, order
):
    expected_df = timeline.withColumn(
        "running", combine("value").over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert_same_rows(
        with_running_aggregate(timeline, "running", combine, "value", keys, order),
        expected_df,
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    offsets = [119_999, 239_999, 239_999, 360_000]
    sessions_df = sessionize(
        make_events_df(spark, [make_event(MONDAY_MS + offset) for offset in offsets])
    )
    assert collect_sorted_rows(sessions_df, "session_no", "session_start") == [
        (1, MONDAY_MS + 119_999)
    ] * 3 + [(2, MONDAY_MS + 360_000)]


def test_upsert_overwrites_matched_rows_and_preserves_keep_columns(spark):
    schema = "key int, figure int, created string"
    stored_df = make_df(spark, [(1, 9, "old"), (2, 9, "old")], schema)
    updates_df = make_df(spark, [(2, 1, "new"), (3, 1, "new")], schema)
    assert collect_sorted_rows(
        upsert(stored_df, updates_df, ["key"], keep=["created"])
    ) == [
        (1, 9, "old", "stored"),
        (2, 1, "old", "both"),
        (3, 1, "new", "new"),
    ]


@pytest.mark.parametrize("min_shared", [1, 2])
def test_cooccurrence_counts_include_unexpanded_large_baskets(
    either_session, shopping, min_shared
):
    cooccurrences = defaultdict(list)
    for (item, other), count in Counter(
        pair for items in shopping for pair in permutations(items, 2)
    ).items():
        if count >= min_shared:
            cooccurrences[item].append((-count, other))
    expected = [
        (item, other, -negated_count, rank)
        for item, candidates in cooccurrences.items()
        for rank, (negated_count, other) in enumerate(sorted(candidates)[:3], start=1)
    ]
    assert_same_rows(
        baskets.find_top_cooccurring_items(
            make_basket_items_df(either_session, shopping), 3, min_shared, long_basket=5
        ),
        expected,
    )


@pytest.mark.parametrize("min_overlap", [0.2, 0.5, 0.8])
def test_prefix_filtering_matches_brute_force_jaccard(spark, shopping, min_overlap):
    baskets_by_item = {
        item: {basket_id for basket_id, items in enumerate(shopping) if item in items}
        for item in range(80)
    }
    expected = [
        (
            item,
            other,
            len(item_baskets & other_baskets),
            len(item_baskets & other_baskets) / len(item_baskets | other_baskets),
        )
        for (item, item_baskets), (other, other_baskets) in combinations(
            baskets_by_item.items(), 2
        )
        if min(len(item_baskets), len(other_baskets)) >= 3
        and len(item_baskets & other_baskets) / len(item_baskets | other_baskets)
        >= min_overlap
    ]
    assert expected
    assert_same_rows(
        baskets.find_similar_items(
            make_basket_items_df(spark, shopping), min_overlap, min_baskets=3
        ),
        expected,
    )


def test_frequent_itemset_support_includes_probed_large_baskets(spark, shopping):
    counts = Counter(
        itemset
        for items in shopping
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), support) for itemset, support in counts.items() if support >= 4
    ]
    items_df = make_basket_items_df(spark, shopping)
    frequent_items = Lookup(
        baskets.count_baskets_per_item(items_df).filter("baskets >= 4")
    )
    assert {len(itemset) for itemset, _ in expected} == {2, 3}
    assert_same_rows(
        baskets.find_frequent_itemsets(
            items_df, frequent_items, support=4, long_basket=5
        ),
        expected,
    )


def test_frequent_sequence_support_includes_probed_long_visits(spark, awkward_data):
    sequences_df = frequent_page_sequences(
        read_events(spark, awkward_data), long_visit=3
    )
    assert_matches_reference_sql(sequences_df, "frequent_page_sequences", awkward_data)


@pytest.mark.parametrize("k", [2, 1000])
def test_top_visit_paths_include_qualifying_long_routes(spark, awkward_data, k):
    events_df = read_events(spark, awkward_data)
    assert_same_rows(
        top_visit_paths(events_df, k, long_route_bytes=49),
        top_visit_paths(events_df, k),
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(400), range(1000, 1050), range(2000, 2002)]
    edges = (
        [(node, node + 1) for node in range(399)]
        + [(1000, node) for node in groups[1]]
        + [(2001, 2000)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        graph.connected_components(make_df(spark, edges, "source int, target int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def test_page_rank_is_within_tolerance_with_dangling_nodes_and_closed_cycle(spark):
    rng = random.Random(2)
    num_nodes = 200
    adjacency = {
        node: {0, rng.randrange(num_nodes)} - {node} for node in range(150)
    } | {150: {151}, 151: {150}}
    edges = [
        (node, target, 1 / len(targets))
        for node, targets in adjacency.items()
        for target in targets
    ]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[target, source] = weight
    exact_ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix, np.ones(num_nodes)
    )

    nodes_df = make_df(spark, [(node,) for node in range(num_nodes)], "node int")
    edges_df = make_df(spark, edges, "source int, target int, weight double")
    scores = [
        score
        for _, score in collect_sorted_rows(
            graph.page_rank(nodes_df, edges_df, tolerance=0.005)
        )
    ]
    assert sum(scores) == pytest.approx(1)
    assert scores == pytest.approx(exact_ranks / exact_ranks.sum(), rel=0.005)


def test_page_rank_matches_exact_solution_for_observed_transitions(spark, awkward_data):
    connection = connect_duckdb(awkward_data)
    viewed_pages = connection.sql(
        f"SELECT DISTINCT page FROM ({load_sql_definition('visit_page_views')})"
    ).fetchall()
    page_indices = {page: i for i, (page,) in enumerate(viewed_pages)}
    transition_matrix = np.zeros((len(page_indices), len(page_indices)))
    for from_page, to_page, _, probability in connection.sql(
        load_sql_definition("page_transitions")
    ).fetchall():
        transition_matrix[page_indices[to_page], page_indices[from_page]] = probability
    exact_ranks = np.linalg.solve(
        np.eye(len(page_indices)) - 0.85 * transition_matrix, np.ones(len(page_indices))
    )
    scores = dict(collect_sorted_rows(page_rank(read_events(spark, awkward_data))))
    assert scores == pytest.approx(
        dict(zip(page_indices, exact_ranks / exact_ranks.sum())), rel=0.01
    )


def test_louvain_separates_loosely_linked_cliques(spark):
    cliques = [list(range(start, start + 8)) for start in (0, 10, 20, 30)]
    bridges = [(0, 10, 1), (11, 20, 1), (21, 30, 1)]
    edges = [
        (*pair, 3) for clique in cliques for pair in combinations(clique, 2)
    ] + bridges
    nodes_by_community = defaultdict(list)
    for node, community in collect_sorted_rows(
        louvain(make_df(spark, edges, "source bigint, target bigint, weight bigint"))
    ):
        nodes_by_community[community].append(node)
    assert sorted(nodes_by_community.values()) == cliques


def test_crawler_basket_cooccurrences_are_exact_without_partition_skew(spark):
    rng = random.Random(2)
    basket_items = [rng.sample(range(2000), 1200) for _ in range(24)]
    incidence_matrix = np.array(
        [np.isin(np.arange(2000), items) for items in basket_items], float
    )
    cooccurrences = (incidence_matrix.T @ incidence_matrix).astype(int)
    np.fill_diagonal(cooccurrences, 0)
    top_items = np.argsort(-cooccurrences, axis=1, kind="stable")[:, :5]
    expected = [
        (item, other, cooccurrences[item, other], rank + 1)
        for (item, rank), other in np.ndenumerate(top_items)
    ]
    items_df = make_basket_items_df(spark, basket_items)
    assert_same_rows(baskets.find_top_cooccurring_items(items_df, 5), expected)
    pairs_df = (
        baskets.build_pair_tiles(items_df)
        .select(explode("items"), "others")
        .select(explode("others"))
    )
    assert max_partition_fraction(pairs_df) < 1 / 3


def test_long_visit_page_pairs_are_exact_without_partition_skew(spark):
    pages_df = spark.range(4800).selectExpr(
        "'u' AS uid", "id % 4 AS sid", "id DIV 4 AS page"
    )
    block_counts = Lookup(
        pages_df.select("uid", "sid", lit(10).alias("blocks")).distinct()
    )
    pairs_df = page_pairs(
        *(
            pages_df.withColumnRenamed("page", name)
            for name in ("second_page", "first_page")
        ),
        block_counts,
    )
    assert tuple(
        pairs_df.selectExpr("count(*)", "sum(first_page * second_page)").first()
    ) == (4 * 1200**2, 4 * 719_400**2)
    assert max_partition_fraction(pairs_df) < 1 / 3


def test_finds_sequences_shared_by_three_of_four_long_visits(spark):
    # Two visits are ascending and two descending, but one of the latter keeps pages 7, 8 and 9 in ascending order.
    ascending = list(range(1200))
    descending = list(range(1199, -1, -1))
    swapped = [{7: 9, 9: 7}.get(page, page) for page in descending]
    visits = enumerate([ascending, ascending, descending, swapped])
    events = [
        make_event(MONDAY_MS + step, sid=str(sid), url=str(page))
        for sid, path in visits
        for step, page in enumerate(path)
    ]
    expected = [
        ("7", "8", None, 3),
        ("7", "8", "9", 3),
        ("7", "9", None, 3),
        ("8", "9", None, 3),
    ]
    assert (
        collect_sorted_rows(frequent_page_sequences(make_events_df(spark, events)))
        == expected
    )


def test_long_route_losing_tiebreak_is_pruned_before_concatenation(spark, monkeypatch):
    paths = {
        "short": ["b", "c"],
        "winner": ["a", *"yz" * 20],
        "loser": ["b", *"cd" * 20],
    }
    events = [
        make_event(MONDAY_MS + step, sid=sid, url=url)
        for sid, path in paths.items()
        for step, url in enumerate(path)
    ]
    counted_sids = []
    original_count_routes = routes._count_routes
    monkeypatch.setattr(
        routes,
        "_count_routes",
        lambda df: counted_sids.extend(collect_sorted_rows(df, "sid"))
        or original_count_routes(df),
    )
    top_paths_df = top_visit_paths(
        make_events_df(spark, events), k=2, long_route_bytes=30
    )
    assert (
        collect_sorted_rows(top_paths_df, "route")
        == [(" > ".join(paths["winner"]),), ("b > c",)]
        and ("loser",) not in counted_sids
    )
