"""Tests for cost-bounded reachability on graphs with chained hubs of varying degree."""

import random
from itertools import permutations

from graphtables.operators.reach import reach_within_budget
from tests import brute_force
from tests.support import collect_by_id, make_graph, track_shuffle_rows


def test_reachability_through_chained_hubs_matches_dijkstra(spark):
    rng, ids = random.Random(7), range(300)
    sampling_weights = [1 / (1 + vertex) for vertex in ids]
    edges = [
        (*rng.choices(ids, sampling_weights, k=2), rng.randrange(6)) for _ in range(900)
    ]
    result = reach_within_budget(make_graph(spark, ids, edges), 5, hub_above=2)
    for source, actual in collect_by_id(result, "reached", "total_cost").items():
        costs_in_budget = [
            cost for cost in brute_force.costs(ids, edges, source).values() if cost <= 5
        ]
        assert actual == (len(costs_in_budget) - 1, sum(costs_in_budget))


def test_shuffle_scales_linearly_with_spokes_that_are_small_hubs(spark):
    shuffle_counts = []
    for num_spokes in (840, 1680):
        ids = range(num_spokes + 1)
        edges = [
            (*endpoints, 1)
            for spoke in ids[1:]
            for endpoints in ((0, spoke), (spoke, 0))
        ]
        for start_id in ids[1::7]:
            edges += [
                (*endpoints, 9)
                for endpoints in permutations(range(start_id, start_id + 7), 2)
            ]
        with track_shuffle_rows(spark) as shuffled_rows:
            actual = collect_by_id(
                reach_within_budget(make_graph(spark, ids, edges), 10), "total_cost"
            )
        assert actual == dict.fromkeys(ids, 2 * num_spokes - 1) | {0: num_spokes}
        shuffle_counts.append(shuffled_rows())
    assert shuffle_counts[1] < 2.2 * shuffle_counts[0]
