"""Algorithms converge to correct results in few iterations on high-diameter graphs."""

import random
from itertools import pairwise, product

import pytest

from graphtables import Graph
from graphtables.jobs.resumable import compute_costs
from graphtables.operators import doubling, shortcuts
from graphtables.operators.components import strongly_connected_components
from graphtables.operators.connections import find_pair_shortest_paths
from graphtables.operators.paths import (
    outage_costs,
    round_trip_costs,
    shortest_costs,
    shortest_paths,
)
from graphtables.operators.propagation import find_max_value_origins, propagate_max
from graphtables.operators.relaxation import Relaxation
from graphtables.operators.reports import label_paths
from graphtables.plans.packed import BlockState
from graphtables.streaming.relaxing import MaxPropagationStream, ShortestCostStream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_graph,
    table,
    write_tables,
)


@pytest.fixture
def steps(monkeypatch):
    """Record each relaxation, shortcut-building or pointer-doubling pass over the graph."""
    calls = []

    def track_calls(target, name):
        original = getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(name) or original(*args)
        )

    track_calls(Relaxation, "step")
    track_calls(BlockState, "step")
    track_calls(shortcuts, "_take_out_thin")
    track_calls(doubling, "_sole_stretches")
    return calls


@pytest.fixture
def impatient(monkeypatch):
    monkeypatch.setattr("graphtables.operators.relaxation.PATIENCE", 0)


def test_long_chain_matches_dijkstra_in_under_100_steps(spark, steps):
    rng, ids = random.Random(1), range(5000)
    edges = [
        (*pair[::direction], rng.randrange(9))
        for pair in pairwise(ids)
        for direction in (1, -1)
    ]
    actual = collect_by_id(
        shortest_costs(make_graph(spark, ids, edges), source=17), "cost"
    )
    assert actual == brute_force.costs(ids, edges, 17)
    assert len(steps) < 100


def test_max_propagates_around_long_cycle_in_under_100_steps(spark, steps):
    # A chain with increasing values enters the cycle, and one with decreasing values leaves it.
    values = [
        *range(1000),
        *(n * 7919 % 5000 for n in range(5000)),
        *range(5500, 4500, -1),
    ]
    edges_df = table(spark, [*pairwise(range(7000)), (5999, 1000)], "src int, dst int")
    graph = Graph(table(spark, enumerate(values), "id int, value int"), edges_df)
    expected = [*range(1000), *[4999] * 5000, *[5500] * 1000]
    assert collect_by_id(propagate_max(graph).vertices, "value") == dict(
        enumerate(expected)
    )
    assert len(steps) < 100


def make_long_path_graph(seed, size):
    """Build a long chain with leaves, skip edges, one-way segments, zero weights and a hub."""
    rng, ids = random.Random(seed), range(size)
    edges = [(max(vertex - rng.choice([1, 1, 1, 2]), 0), vertex) for vertex in ids]
    edges += [(dst, src) for src, dst in edges if rng.random() < 0.99]
    edges += [(vertex, vertex + 2) for vertex in rng.sample(ids[:-2], size // 5)]
    hub_edges = [(0, vertex, 3 * vertex) for vertex in rng.sample(ids, size // 10)]
    return ids, [(*edge, rng.randrange(3)) for edge in edges] + hub_edges


def test_shortcuts_preserve_shortest_paths_in_irregular_graph(
    spark, as_on_a_cluster, impatient, steps
):
    ids, edges = make_long_path_graph(seed=2, size=600)
    actual = collect_by_id(
        shortest_paths(make_graph(spark, ids, edges)), "cost", "hops", "path"
    )
    assert actual == brute_force.best_paths(ids, edges, 0)
    assert len(steps) < actual[599][1] / 4


def test_shortcuts_preserve_round_trip_costs(spark, impatient):
    ids, edges = make_long_path_graph(seed=3, size=200)
    outbound_costs = brute_force.costs(ids, edges, 0)
    return_costs = brute_force.costs(
        ids, [(dst, src, weight) for src, dst, weight in edges], 0
    )
    actual = collect_by_id(
        round_trip_costs(make_graph(spark, ids, edges)), "cost_out", "cost_back"
    )
    assert actual == {
        vertex: (outbound_costs[vertex], return_costs.get(vertex)) for vertex in ids
    }


def test_shortcuts_do_not_merge_strongly_connected_components(spark, impatient):
    edges = [*pairwise(range(40)), (19, 0), (39, 20)]
    actual = collect_by_id(
        strongly_connected_components(make_graph(spark, range(40), edges)),
        "component",
        "closed",
    )
    assert actual == {
        vertex: (0, False) if vertex < 20 else (20, True) for vertex in range(40)
    }


def test_shortcuts_preserve_hop_counts(spark, impatient):
    ids = [f"v{n}" for n in range(60)]
    vertices_df = table(
        spark, [(vertex, int(vertex == "v0")) for vertex in ids], "id string, value int"
    )
    cycle_graph = Graph(
        vertices_df, table(spark, pairwise([*ids, "v0"]), "src string, dst string")
    )
    assert collect_by_id(find_max_value_origins(cycle_graph), "hops") == {
        vertex: n for n, vertex in enumerate(ids)
    }


def test_tied_grid_paths_are_resolved_level_by_level(spark, steps):
    cells = list(product(range(7), range(7)))
    cell_ids = dict(
        zip(cells, random.Random(4).sample(range(len(cells)), len(cells)), strict=True)
    )
    moves = [
        ((x, y), next_cell) for x, y in cells for next_cell in ((x + 1, y), (x, y + 1))
    ]
    edges = [
        (cell_ids[cell], cell_ids[next_cell], 1)
        for cell, next_cell in moves
        if next_cell in cell_ids
    ]
    actual_df = shortest_paths(
        make_graph(spark, cell_ids.values(), edges), cell_ids[0, 0]
    )
    expected = brute_force.best_paths(cell_ids.values(), edges, cell_ids[0, 0])
    assert collect_by_id(actual_df, "cost", "hops", "path") == expected
    assert steps[-1] == "step"


def test_propagated_labels_match_label_paths(spark):
    ids, edges = brute_force.make_messy_graph(seed=6)
    labels_df = table(
        spark, [(vertex, f"#{vertex}") for vertex in ids[1::2]], "id long, label string"
    )
    actual_df = shortest_paths(make_graph(spark, ids, edges), labels=labels_df)
    expected_df = label_paths(actual_df.drop("labels"), labels_df)
    assert collect_by_id(actual_df, "labels") == collect_by_id(expected_df, "labels")


def test_floating_point_rounding_does_not_drop_paths(spark):
    # The longer path to 3 is cheaper in the last digit; adding the next edge rounds that away.
    edges = [(0, 3, 0.1 + 0.2), (0, 1, 0.3), (1, 2, 0.0), (2, 3, 0.0), (3, 4, 1.0)]
    graph = Graph(
        spark.range(5), table(spark, edges, "src bigint, dst bigint, weight double")
    )
    actual = collect_by_id(shortest_paths(graph), "cost", "hops", "path")
    assert actual == brute_force.best_paths(range(5), edges, 0)


def test_shortcuts_do_not_pass_through_failed_vertex(spark, impatient, steps):
    # A bidirectional cycle with a directed chain that starts at the failed vertex.
    ids = range(400)
    cycle_edges = [*pairwise(range(300)), (299, 0)]
    edges = [
        (*pair[::direction], 1 + pair[0] % 3)
        for pair in cycle_edges
        for direction in (1, -1)
    ]
    edges += [(*pair, 2) for pair in pairwise([40, *range(300, 400)])]
    before = brute_force.costs(ids, edges, 0)
    after = brute_force.costs(set(ids) - {40}, edges, 0)
    actual = collect_by_id(
        outage_costs(make_graph(spark, ids, edges), 40), "cost_before", "cost_after"
    )
    assert actual == {
        vertex: (before[vertex], after.get(vertex)) for vertex in ids if vertex != 40
    }
    assert len(steps) < 70


def test_resumed_search_counts_prior_steps_toward_shortcut_threshold(
    spark, tmp_path, monkeypatch, steps
):
    monkeypatch.setattr("graphtables.operators.relaxation.PATIENCE", 6)
    edges = [(*pair, 2**31 - 1) for pair in pairwise(range(400))]
    vertices = [(vertex, None) for vertex in range(400)]
    input_dir = write_tables(
        tmp_path / "in", valued_vertices=vertices, weighted_edges=edges
    )
    assert compute_costs(spark, input_dir, str(tmp_path / "out"), stop_after=6) is None
    costs_df = compute_costs(spark, input_dir, str(tmp_path / "out")).read("costs")
    assert collect_by_id(costs_df, "cost") == {
        vertex: vertex * (2**31 - 1) for vertex in range(400)
    }
    assert steps[:7] == ["step"] * 6 + ["_take_out_thin"] and len(steps) < 70


def test_long_pair_paths_use_bounded_steps_and_state_size(
    spark, impatient, steps, monkeypatch
):
    converged_states = []
    original_settle = Relaxation.settle

    def settle_spy(*args):
        converged_states.append(original_settle(*args))
        return converged_states[-1]

    monkeypatch.setattr(Relaxation, "settle", settle_spy)
    # A bidirectional chain of random IDs with an equal-cost bypass around every tenth vertex
    # and a hub at one end.
    ids = random.Random(5).sample(range(2206), 2206)
    chain = ids[:2000]
    bypasses = ids[2000:2200]
    spokes = ids[2200:]
    edge_pairs = [*pairwise(chain), *((chain[0], spoke) for spoke in spokes)]
    edge_pairs += [
        (bypass, chain[10 * n + offset])
        for n, bypass in enumerate(bypasses)
        for offset in (3, 5)
    ]
    edges = [(*pair[::direction], 1) for pair in edge_pairs for direction in (1, -1)]
    endpoints = [(chain[20], chain[-1]), (spokes[0], chain[1500])]
    query_pairs = [pair[::direction] for pair in endpoints for direction in (1, -1)]
    graph = make_graph(spark, ids, edges)
    pairs_df = table(spark, query_pairs, "src long, dst long")
    expected = [
        (src, dst, *brute_force.best_paths(ids, edges, src)[dst][::2])
        for src, dst in query_pairs
    ]
    assert_same_rows(find_pair_shortest_paths(graph, pairs_df, hubs=1), expected)
    assert len(steps) < 200 and converged_states[-1].count < 200


def test_max_propagation_stream_reuses_shortcuts_after_restart(
    spark, tmp_path, deliver, impatient, steps
):
    edges_df = make_graph(spark, [], pairwise(range(400))).edges
    for vertex_update in ((0, 5), (100, 7)):
        steps.clear()
        job = MaxPropagationStream(spark, str(tmp_path / "job"), edges_df)
        job.catch_up(deliver("valued_vertices", [vertex_update]))
        assert len(steps) < 70
    assert collect_by_id(job.result(), "value") == dict(
        enumerate([5] * 100 + [7] * 300)
    )
    assert set(steps) == {"step"}


def test_edge_stream_builds_and_reuses_shortcuts_for_appended_chains(
    spark, tmp_path, deliver, impatient, steps, monkeypatch
):
    ids = range(400)
    edges = [(*pair, 2**31 - 1) for pair in pairwise(range(400))]
    job = ShortestCostStream(
        spark, str(tmp_path / "job"), make_graph(spark, ids, []).vertices
    )
    job.start(
        deliver("weighted_edges", edges[:1]), availableNow=True
    ).awaitTermination()
    job.catch_up(deliver("weighted_edges", edges[1:]))
    assert len(steps) < 70

    steps.clear()
    monkeypatch.setattr("graphtables.operators.relaxation.PATIENCE", 400)
    job.catch_up(deliver("weighted_edges", [(0, 50, 3)]))
    expected = brute_force.best_paths(ids, [*edges, (0, 50, 3)], 0)
    assert collect_by_id(job.result(), "cost", "hops") == {
        vertex: expected[vertex][:2] for vertex in ids
    }
    assert len(steps) < 40
