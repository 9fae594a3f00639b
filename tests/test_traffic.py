"""Iterative algorithms and joins over all edges shuffle few bytes per edge and return correct results."""

import random
from contextlib import contextmanager
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from graphtables import Graph
from graphtables.jobs import run_job
from graphtables.operators import pairs, ranking, searches
from graphtables.operators.cohesion import core_numbers
from graphtables.operators.components import strongly_connected_components
from graphtables.operators.connections import find_pair_shortest_paths
from graphtables.operators.hits import hubs_and_authorities
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join
from graphtables.plans.state import VertexState
from tests import brute_force
from tests.support import (
    LINKS_SCHEMA,
    assert_same_rows,
    collect_by_id,
    make_graph,
    track_shuffle_rows,
    stage_totals,
    table,
    write_tables,
)


@contextmanager
def moving_less_than(spark, limit, rows):
    """Assert that the block shuffles and writes fewer than `limit` bytes per row in `rows`."""
    with stage_totals(spark, "shuffleWriteBytes") as metric_total:
        yield
    assert 0 < (metric_total() + metric_total("outputBytes")) / len(rows) < limit


@pytest.fixture(scope="module")
def towns():
    """Return vertex ids and weighted edges for 1,000 six-vertex cycles and 16 fully connected hubs.

    Each cycle has one edge from a random hub and one edge to a random hub.
    """
    rng = random.Random(3)
    cycle_starts = range(16, 6016, 6)
    edges = [
        (src, dst, rng.randrange(1, 20)) for src, dst in product(range(16), repeat=2)
    ]
    for start in cycle_starts:
        edges += [(start + i, start + (i + 1) % 6, rng.randrange(9)) for i in range(6)]
        edges += [(rng.randrange(16), start, 50), (start + 3, rng.randrange(16), 50)]
    return range(6016), edges


def test_shortest_paths_for_few_pairs_avoid_shuffling_all_hub_costs(spark, towns):
    queries = [(17, 20), (17, 5000), (3, 40), (41, 7)]
    expected = [
        (src, dst, *brute_force.best_paths(*towns, src)[dst][::2])
        for src, dst in queries
    ]
    with moving_less_than(spark, 200, towns[1]):
        actual = find_pair_shortest_paths(
            make_graph(spark, *towns), table(spark, queries, "src long, dst long")
        )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def web():
    """Return ids and edges of a skewed random graph: 20% of edges leave vertex 0 and 10% enter vertex 1."""
    rng = random.Random(4)
    edges = [(rng.randrange(5000), rng.randrange(5000)) for _ in range(14_000)]
    edges += [(0, dst) for dst in range(4000)] + [(src, 1) for src in range(2000)]
    return range(5000), edges


def reference_pagerank(ids, edges, reset_prob=0.15, times=10):
    (src, dst), ranks = np.array(edges).T, np.ones(len(ids))
    for _ in range(times):
        ranks = reset_prob + (1 - reset_prob) * np.bincount(
            dst, ranks[src] / np.bincount(src)[src], len(ids)
        )
    return dict(enumerate(ranks / ranks.mean()))


def get_shuffle_file_sizes(spark):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = (Path(local_dir.getPath()) for local_dir in manager.localDirs())
    return {
        file: file.stat().st_size
        for root in local_dirs
        for file in root.glob("*/shuffle_*.data")
    }


def test_costs_for_many_pairs_shuffle_only_frontiers(spark, towns):
    queries = [(src, dst) for src in range(16, 40) for dst in range(16, 6016, 7)[:40]]
    expected_costs = {src: brute_force.costs(*towns, src) for src in range(16, 40)}
    with moving_less_than(spark, 150, towns[1]):
        actual = pairs.compute_pair_costs(
            make_graph(spark, *towns), table(spark, queries, "src long, dst long")
        )
    assert_same_rows(
        actual, [(src, dst, expected_costs[src][dst]) for src, dst in queries]
    )


def test_searches_exceeding_block_label_limit_are_split_in_half(spark, monkeypatch):
    monkeypatch.setattr(searches, "BLOCK_LABELS", 1)
    vertices = [(vertex,) for vertex in "habcxyz"]
    edges = [("h", vertex, 9.5) for vertex in "abcxyz"] + [
        (*edge, 0.25) for edge in ("ab", "bc", "xy", "yz")
    ]
    graph = Graph(
        table(spark, vertices, "id string"),
        table(spark, edges, f"{LINKS_SCHEMA}, weight double"),
    )
    actual = pairs.compute_pair_costs(
        graph, table(spark, ["ac", "xz"], LINKS_SCHEMA), hubs=1
    )
    assert_same_rows(actual, [("a", "c", 0.5), ("x", "z", 0.5)])


def test_skew_join_shuffle_bytes_per_record_stay_close_to_plain_join(
    spark, as_on_a_cluster
):
    df, bytes_per_record = spark.range(50_000), []
    for joined in (df.join(df, "id"), skew_join(df, df, "id")):
        with stage_totals(spark, "shuffleWriteBytes") as metric_total:
            assert joined.count() == 50_000
        bytes_per_record.append(metric_total() / metric_total("shuffleWriteRecords"))
    assert bytes_per_record[1] < 1.1 * bytes_per_record[0]


def test_extra_reset_probabilities_add_no_messages(spark, web):
    with stage_totals(spark, "shuffleWriteBytes") as shuffle_bytes:
        sweep = ranking.pagerank_sweep(
            make_graph(spark, *web), [0.1, 0.2, 0.5, 0.7, 1], [4]
        )
    assert shuffle_bytes() < 25 * len(web[1])
    for setting, reset_prob in ((2, 0.2), (5, 1)):
        actual = collect_by_id(sweep.filter(f"setting = {setting}"), "pagerank")
        assert actual == pytest.approx(
            reference_pagerank(*web, reset_prob, 4), rel=1e-12
        )


@pytest.fixture(scope="module")
def stored_web(web, tmp_path_factory):
    articles = [(str(i), None) for i in web[0]]
    links = [tuple(map(str, edge)) for edge in web[1]]
    return write_tables(tmp_path_factory.mktemp("web"), articles=articles, links=links)


def collect_by_int_id(ranks, column="pagerank"):
    return {int(vertex): rank for vertex, rank in collect_by_id(ranks, column).items()}


def test_resumed_pagerank_loads_edges_within_byte_limit(
    spark, web, stored_web, tmp_path
):
    with moving_less_than(spark, 75, web[1]):
        run_job("pagerank", spark, stored_web, str(tmp_path), max_iter=6, stop_after=4)
        output = run_job("pagerank", spark, stored_web, str(tmp_path), max_iter=6)
    assert collect_by_int_id(output.read("ranks")) == pytest.approx(
        reference_pagerank(*web, times=6), rel=1e-12
    )


def test_cost_estimates_avoid_shuffling_all_landmark_costs(spark, towns):
    queries = table(spark, [(17, 5000)], "src long, dst long")
    with moving_less_than(spark, 100, towns[1]):
        actual = pairs.estimate_pair_costs(
            make_graph(spark, *towns), queries, spark.range(16)
        )
    assert_same_rows(actual, [(17, 5000, brute_force.costs(*towns, 17)[5000])])


def test_pagerank_iteration_shuffles_at_most_one_value_per_edge(
    spark, web, as_on_a_cluster
):
    with moving_less_than(spark, 30 + 10 * 8, web[1]):
        actual = ranking.pagerank(make_graph(spark, *web))
    assert collect_by_id(actual, "pagerank") == pytest.approx(
        reference_pagerank(*web), rel=1e-12
    )


def test_prepared_pagerank_uses_packed_messages(spark, web, stored_web, tmp_path):
    run_job("prepare_link_graph", spark, stored_web, str(tmp_path / "graph"))
    with moving_less_than(spark, 20 + 10 * 6, web[1]):
        output = run_job(
            "prepared_pagerank", spark, str(tmp_path / "graph"), str(tmp_path / "out")
        )
    assert collect_by_int_id(output.read("ranks")) == pytest.approx(
        reference_pagerank(*web), rel=1e-12
    )


def test_two_graph_versions_share_one_layout_within_byte_limit(spark, web):
    graph = make_graph(spark, web[0], [(*edge, i % 2) for i, edge in enumerate(web[1])])
    with moving_less_than(spark, 75, web[1]):
        actual = ranking.pageranks(graph, {"before": None, "after": "weight"})
    assert collect_by_id(actual, "before") == pytest.approx(
        reference_pagerank(*web), rel=1e-12
    )
    assert collect_by_id(actual, "after") == pytest.approx(
        reference_pagerank(web[0], web[1][1::2]), rel=1e-12
    )


def test_hits_uses_packed_messages_in_both_directions(spark, web, as_on_a_cluster):
    with moving_less_than(spark, 40 + 6 * 8, web[1]):
        actual = hubs_and_authorities(make_graph(spark, *web), 3)
    (src, dst), hub = np.array(web[1]).T, np.ones(len(web[0]))
    for _ in range(3):
        authority = np.bincount(dst, hub[src], len(hub))
        hub = np.bincount(src, authority[dst], len(hub))
    for column, scores in (("hub", hub), ("authority", authority)):
        assert collect_by_id(actual, column) == pytest.approx(
            dict(enumerate(scores / scores.sum())), rel=1e-9
        )


def test_changed_vertex_state_is_not_broadcast(spark, capsys):
    with ScratchSpace(spark) as scratch:
        state = VertexState(
            scratch, scratch.store(spark.range(100).selectExpr("id", "0 AS value"))
        )
        state.change(spark.range(10).selectExpr("id", "1 AS value"))
        state.look_up(spark.range(50)).explain()
        state.current().explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_strongly_connected_components_avoid_shuffling_one_row_per_message(spark, web):
    with track_shuffle_rows(spark) as shuffle_rows:
        actual = collect_by_id(
            strongly_connected_components(make_graph(spark, *web)), "component"
        )
    reversed_edges = [edge[::-1] for edge in web[1]]
    giant_scc = (
        brute_force.hop_distances(*web, 0).keys()
        & brute_force.hop_distances(web[0], reversed_edges, 0).keys()
    )
    assert {vertex for vertex in actual if actual[vertex] == 0} == giant_scc
    assert 0 < shuffle_rows() < 6 * len(web[1])


def test_converged_core_numbers_are_not_reshuffled_while_peeling_a_chain(spark):
    edges = [(i, i - i % 3 + (i + 1) % 3) for i in range(3000)]
    edges += [(i, i + 1) for i in range(2999, 3015)]
    with track_shuffle_rows(spark) as shuffle_rows:
        actual = collect_by_id(
            core_numbers(make_graph(spark, range(3016), edges)), "core"
        )
    assert actual == {vertex: 2 if vertex < 3000 else 1 for vertex in range(3016)}
    assert 0 < shuffle_rows() < 8 * len(edges)
