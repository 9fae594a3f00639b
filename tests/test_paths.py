"""Tests for single-source, landmark and pairwise shortest paths and costs."""

import math
from itertools import product

import pytest

from graphtables import Graph
from graphtables.operators import landmarks, pairs, paths, reach, reports, walks
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_graph,
    track_shuffle_rows,
    table,
)

STOPS_SCHEMA = "path_id bigint, stop_no int, vertex_id bigint"


def test_cost_report_contains_costs_and_formatted_lines(roads):
    report_df = reports.cost_report(paths.shortest_costs(roads, 1), roads.vertices, 1)
    assert collect_by_id(report_df, "cost") == {1: 0, 2: 4, 3: 2, 4: 9, 5: 5, 6: 20}
    assert collect_by_id(report_df, "line")[4] == "Minimum cost to get from A to D is 9"


def test_path_report_formats_paths(roads):
    lines = collect_by_id(
        reports.path_report(paths.shortest_paths(roads, 1), roads.vertices, 1), "line"
    )
    assert lines[1] == "Minimum cost to get from A to A is [A] with cost 0"
    assert lines[6] == "Minimum cost to get from A to F is [A, C, E, D, F] with cost 20"


def test_path_report_preserves_special_labels_and_unreachable_vertices(spark, roads):
    labels_df = table(spark, [(5, "%s, [x]"), (4, "")], "id bigint, label string")
    report = collect_by_id(
        reports.path_report(paths.shortest_paths(roads, 3), labels_df, 3),
        "path",
        "line",
    )
    assert report[1] == ([], "Minimum cost to get from null to null is unreachable")
    assert (
        report[4][1]
        == "Minimum cost to get from null to  is [null, %s, [x], ] with cost 7"
    )


def test_breaks_ties_by_hop_count_then_lexicographic_order(spark):
    # Vertex 6's lowest-ID predecessor is 4, but the path via 2 and 5 is lexicographically smaller.
    edges = [
        (1, 2),
        (1, 3),
        (2, 5),
        (3, 4),
        (4, 6),
        (5, 6),
        (2, 7),
        (1, 7, 2),
        (7, 1, 0),
    ]
    actual = collect_by_id(
        paths.shortest_paths(make_graph(spark, range(1, 8), edges)), "path"
    )
    assert (actual[6], actual[7]) == ([1, 2, 5, 6], [1, 7])


def test_long_chain_is_fully_traversed_without_int32_overflow(spark):
    weight = 2**31 - 1
    chain = make_graph(spark, range(40), [(i, i + 1, weight) for i in range(39)])
    assert collect_by_id(paths.shortest_costs(chain), "cost") == {
        i: i * weight for i in range(40)
    }


def make_float_weighted_graph(spark, edges):
    vertices_df = table(spark, "abc", "id string")
    return Graph(
        vertices_df, table(spark, edges, "src string, dst string, length double")
    )


def test_supports_string_ids_and_fractional_weights(spark):
    graph = make_float_weighted_graph(spark, [("a", "b", 0.5), ("b", "c", 0.25)])
    costs_df = paths.shortest_costs(graph, "a", weight="length")
    assert collect_by_id(costs_df, "cost") == {"a": 0, "b": 0.5, "c": 0.75}


@pytest.mark.parametrize("weight", [-1.0, math.nan, None])
def test_rejects_invalid_weight_despite_valid_parallel_edge(spark, weight):
    graph = make_float_weighted_graph(spark, [("a", "b", 1.0), ("a", "b", weight)])
    with pytest.raises(ValueError, match="negative length"):
        paths.shortest_costs(graph, "a", "length")
    assert paths.drop_invalid_weight_edges(graph, "length").edges.count() == 1


def test_rejects_unknown_source(roads):
    with pytest.raises(ValueError, match="not a vertex"):
        paths.shortest_costs(roads, 99)


def test_paths_through_salted_hub_match_dijkstra(spark, as_on_a_cluster):
    ids, edges = brute_force.make_messy_graph(seed=1)
    actual = collect_by_id(
        paths.shortest_paths(make_graph(spark, ids, edges)), "cost", "hops", "path"
    )
    assert actual == dict.fromkeys(ids, (None, None, [])) | brute_force.best_paths(
        ids, edges, 0
    )


def test_late_cheaper_path_updates_mostly_converged_graph(spark, as_on_a_cluster):
    # Vertices are first reached in one step via high-cost edges, then relaxed along a long,
    # low-cost chain.
    ids = list(range(100))
    edges = [(0, i, 500) for i in ids] + [(i, 0, 300) for i in ids]
    edges += [(i, i + 1, 1) for i in range(15)] + [
        (15, 0, 1),
        (15, 200, 1),
        (12, 50, 1),
    ]
    ids.append(200)
    outbound_costs = brute_force.costs(ids, edges, 0)
    return_costs = brute_force.costs(
        ids, [(dst, src, weight) for src, dst, weight in edges], 0
    )
    actual = collect_by_id(
        paths.round_trip_costs(make_graph(spark, ids, edges)), "cost_out", "cost_back"
    )
    assert actual == {
        vertex: (outbound_costs[vertex], return_costs.get(vertex)) for vertex in ids
    }


def test_betweenness_matches_path_enumeration(spark, as_on_a_cluster):
    ids, edges = brute_force.make_messy_graph(seed=2)
    landmarks_df = table(spark, [(4,), (9,), (9,), (17,), (999,)], "id bigint")
    graph = make_graph(spark, ids, edges)
    actual = collect_by_id(
        landmarks.landmark_betweenness(graph, landmarks_df), "betweenness"
    )
    assert actual == pytest.approx(brute_force.betweenness(ids, edges, [4, 9, 17]))
    assert max(actual.values()) > 0


@pytest.mark.parametrize("hub_above", [6, 1000], ids=["with_hubs", "without"])
def test_reach_within_budget_matches_dijkstra(spark, as_on_a_cluster, hub_above):
    ids, edges = brute_force.make_messy_graph(seed=3)
    result_df = reach.reach_within_budget(
        make_graph(spark, ids, edges), 6, hub_above=hub_above
    )
    actual = collect_by_id(result_df, "reached", "total_cost")
    for source in ids:
        costs_in_budget = [
            cost for cost in brute_force.costs(ids, edges, source).values() if cost <= 6
        ]
        assert actual[source] == (len(costs_in_budget) - 1, sum(costs_in_budget))


def test_reach_avoids_quadratic_shuffle_around_hubs(spark):
    num_spokes, ids = 1000, range(40 * 1001)
    edges = [(i, i - i % 1001, 2) for i in ids] + [(i - i % 1001, i, 3) for i in ids]
    with track_shuffle_rows(spark) as shuffled_rows:
        result_df = reach.reach_within_budget(make_graph(spark, ids, edges), 5)
        actual = collect_by_id(result_df, "reached", "total_cost")
    assert actual == {
        i: (num_spokes, 2 + 5 * (num_spokes - 1) if i % 1001 else 3 * num_spokes)
        for i in ids
    }
    assert 0 < shuffled_rows() < 30 * len(edges)


def test_pairs_with_shared_source_avoid_per_pair_searches(spark):
    # Only one of the two sources gets a full search as a hub; the other is a regular source.
    spokes = range(2, 3002)
    edges = [(hub, spoke, 9 + spoke % 7 + hub) for hub in (0, 1) for spoke in spokes]
    edges += [(spoke, spoke + 1, 0) for spoke in spokes[::2]]
    ids = {0, 1, *spokes}
    pairs_df = table(spark, product((0, 1), spokes), "src bigint, dst bigint")
    with track_shuffle_rows(spark) as shuffled_rows:
        actual = pairs.compute_pair_costs(
            make_graph(spark, ids, edges), pairs_df, hubs=1
        ).collect()
    exact_costs = {hub: brute_force.costs(ids, edges, hub) for hub in (0, 1)}
    assert_same_rows(
        actual,
        [
            (hub, spoke, exact_costs[hub][spoke])
            for hub in exact_costs
            for spoke in spokes
        ],
    )
    assert 0 < shuffled_rows() < 50 * len(edges)


def test_search_prunes_long_dead_end_despite_loose_bound(spark):
    edges = [(0, i, 1) for i in range(1, 300)] + [(i, i + 1, 1) for i in range(2, 299)]
    edges += [(2, 0, 3), (0, 300, 10**6)]
    pairs_df = table(spark, [(2, 300)], "src bigint, dst bigint")
    with track_shuffle_rows(spark) as shuffled_rows:
        actual = pairs.compute_pair_costs(
            make_graph(spark, range(301), edges), pairs_df, hubs=1
        ).collect()
    assert_same_rows(actual, [(2, 300, 10**6 + 3)])
    assert 0 < shuffled_rows() < 30 * len(edges)


def test_exact_costs_for_all_pairs_match_dijkstra(spark, as_on_a_cluster):
    ids, edges = brute_force.make_messy_graph(seed=4)
    query_pairs = [*product(ids, ids), (1, 2), (1, 999), (None, 1)]
    pairs_df = table(spark, query_pairs, "src bigint, dst bigint")
    exact_costs = {source: brute_force.costs(ids, edges, source) for source in ids}
    expected = [
        (src, dst, exact_costs.get(src, {}).get(dst)) for src, dst in pairs_df.collect()
    ]
    assert_same_rows(
        pairs.compute_pair_costs(make_graph(spark, ids, edges), pairs_df, hubs=3),
        expected,
    )


def test_estimates_equal_minimum_cost_via_landmark(spark):
    ids, edges = brute_force.make_messy_graph(seed=5)
    pairs_df = table(spark, product(ids, ids), "src bigint, dst bigint")
    landmarks_df = table(spark, [(0,), (7,), (999,)], "id bigint")
    exact_costs = {source: brute_force.costs(ids, edges, source) for source in ids}
    expected = []
    for src, dst in product(ids, ids):
        via_landmarks = [
            via for via in (0, 7) if via in exact_costs[src] and dst in exact_costs[via]
        ]
        candidate_costs = [
            exact_costs[src][via] + exact_costs[via][dst] for via in via_landmarks
        ]
        expected.append(
            (src, dst, 0 if src == dst else min(candidate_costs, default=None))
        )
    actual_df = pairs.estimate_pair_costs(
        make_graph(spark, ids, edges), pairs_df, landmarks_df
    )
    assert_same_rows(actual_df, expected)


def test_walk_costs_handle_gaps_duplicates_and_segment_boundaries(spark, roads):
    max_stop_no = 2**31 - 1
    stops = [
        *[(1, max_stop_no, 4), (1, -5, 1), (1, 65535, 3), (1, 65535, 3), (1, 65536, 5)],
        *[(2, 1, 1), (2, 2, 2), (2, 70000, None), (2, 70001, 4)],
        (3, 1, None),
    ]
    assert_same_rows(
        walks.walk_costs(roads, table(spark, stops, STOPS_SCHEMA)),
        [
            (1, 1, 4, 3, 0, None, 9),
            (2, 1, 4, 3, 2, 2, None),
            (3, None, None, 0, 0, None, 0),
        ],
    )


def test_label_stops_preserves_order_and_null_labels(spark, roads):
    stops_df = table(
        spark, [(1, 10, 1), (1, 2, 99), (1, 1, 1), (1, 9, None)], STOPS_SCHEMA
    )
    assert_same_rows(
        reports.label_stops(stops_df, roads.vertices), [(1, ["A", None, None, "A"])]
    )
