"""Tests for PageRank and related ranking algorithms."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from graphtables import Graph
from graphtables.datasets import read_link_graph
from graphtables.operators import ranking
from graphtables.operators.hits import hubs_and_authorities
from graphtables.operators.sequences import rank_successors
from tests import brute_force
from tests.support import (
    LINKS_SCHEMA,
    assert_same_rows,
    collect_by_id,
    make_graph,
    track_shuffle_rows,
    table,
)


def test_pagerank_handles_dangling_vertex(roads):
    expected = [0.388633, 0.553801, 0.789167, 1.524509, 1.059425, 1.684465]
    actual = collect_by_id(ranking.pagerank(roads), "pagerank")
    assert actual == pytest.approx(dict(enumerate(expected, start=1)), abs=1e-6)


def test_pagerank_sweep_matches_individual_runs(circle):
    sweep = ranking.pagerank_sweep(circle)
    settings = enumerate(
        product(ranking.SWEEP_RESET_PROBS, ranking.SWEEP_MAX_ITERS), start=1
    )
    edges = circle.edges.collect()
    expected = [
        (setting_id, reset_prob, max_iter, *vertex_rank)
        for setting_id, (reset_prob, max_iter) in settings
        for vertex_rank in brute_force.pagerank(
            list("abcdefg"), edges, reset_prob, max_iter
        ).items()
    ]
    assert_same_rows(sweep, expected)
    top_ids = collect_by_id(
        ranking.top_ranked(sweep, k=1, per=["setting"]), "id", key="setting"
    )
    assert (top_ids[1], top_ids[2]) == ("c", "b")


def test_unweighted_and_weighted_pagerank_match_reference_with_salted_hub(
    spark, as_on_a_cluster
):
    ids, edges = brute_force.make_messy_graph(seed=6)
    weights = {"plain": None, "weighted": "weight"}
    ranks = ranking.pageranks(make_graph(spark, ids, edges), weights, max_iter=12)
    for name in weights:
        expected = brute_force.pagerank(
            ids, edges, max_iter=12, weighted=name == "weighted"
        )
        assert collect_by_id(ranks, name) == pytest.approx(expected, rel=1e-12)


def test_edgeless_graph_has_pagerank_one_and_hits_scores_zero(spark):
    graph = make_graph(spark, [1, 2, 3], [])
    assert_same_rows(ranking.pagerank(graph, max_iter=2), [(i, 1.0) for i in (1, 2, 3)])
    assert_same_rows(hubs_and_authorities(graph, 2), [(i, 0.0, 0.0) for i in (1, 2, 3)])


def test_transition_probabilities_include_parallel_edges_and_self_loops(spark):
    graph = make_graph(spark, [1, 2], [(1, 2), (1, 2), (2, 2), (1, 9)])
    assert_same_rows(
        ranking.transition_probabilities(graph), [(1, 2, 0.5), (1, 2, 0.5), (2, 2, 1.0)]
    )


def test_transition_probabilities_ignore_invalid_endpoints_and_duplicate_ids(
    spark, as_on_a_cluster
):
    ids = table(spark, [("0",), ("a",), ("a",), ("",), (None,), ("lost",)], "id string")
    expected = [("0", "a", 1.0), ("a", "", 0.5), ("a", "", 0.5), ("", "", 1.0)]
    invalid_edges = [
        (None, "a"),
        ("a", None),
        (None, None),
        ("x", "a"),
        ("a", "x"),
        ("lost", "x"),
    ]
    edges = table(spark, [edge[:2] for edge in expected] + invalid_edges, LINKS_SCHEMA)
    assert_same_rows(ranking.transition_probabilities(Graph(ids, edges)), expected)
    assert_same_rows(ranking.transition_probabilities(Graph(ids.limit(0), edges)), [])
    assert_same_rows(ranking.transition_probabilities(Graph(ids, edges.limit(0))), [])


def test_transition_probabilities_shuffle_edges_once_per_endpoint(
    spark, as_on_a_cluster, tmp_path
):
    endpoints = [
        pmod(F.hash("id", lit(name)), lit(100)).cast("string")
        for name in ("src", "dst")
    ]
    spark.range(20_000).select(*endpoints).toDF("src", "dst").write.parquet(
        str(tmp_path / "links")
    )
    ids = spark.range(100).select(col("id").cast("string"))
    graph = Graph(ids, spark.read.parquet(str(tmp_path / "links")))
    with track_shuffle_rows(spark) as shuffled_rows:
        transitions = ranking.transition_probabilities(graph).collect()
    assert (len(transitions), sum(row["share"] for row in transitions)) == (
        20_000,
        pytest.approx(100),
    )
    assert 0 < shuffled_rows() < 2.2 * 20_000


def test_link_graph_transition_probabilities_shuffle_edges_once_per_endpoint(
    spark, as_on_a_cluster, tmp_path
):
    endpoints = [
        pmod(F.hash("id", lit(name)), lit(100)).cast("string")
        for name in ("src", "dst")
    ]
    links = spark.range(20_000).select(*endpoints).toDF("src", "dst")
    invalid_links = table(
        spark, [(None, "1"), ("1", None), ("x", "1"), ("1", "x")], LINKS_SCHEMA
    )
    links.union(invalid_links).write.parquet(str(tmp_path / "links.parquet"))
    articles = [(str(i), "title") for i in range(100)] + [("1", None), (None, "title")]
    articles = table(spark, articles, "id string, title string")
    articles.write.parquet(str(tmp_path / "articles.parquet"))
    graph = read_link_graph(spark, str(tmp_path))
    with track_shuffle_rows(spark) as shuffled_rows:
        transitions = ranking.transition_probabilities(graph).collect()
    assert (len(transitions), sum(row["share"] for row in transitions)) == (
        20_000,
        pytest.approx(100),
    )
    assert 0 < shuffled_rows() < 2.2 * 20_000


@pytest.mark.parametrize(
    "settings",
    [
        {"reset_prob": 0},
        {"reset_prob": 1.1},
        {"reset_prob": float("nan")},
        {"max_iter": 0},
    ],
)
def test_pagerank_rejects_invalid_parameters(roads, settings):
    with pytest.raises(ValueError):
        ranking.pagerank(roads, **settings)


def test_rank_successors_matches_all_pairs_reference(spark, as_on_a_cluster):
    rng, ids = random.Random(8), list(range(20))
    entries = [
        (rng.choice([1, 1, 2, 3]), rng.randrange(4), rng.randrange(22))
        for _ in range(90)
    ]
    entries += [(1, None, 3), (1, 2, None), (4, 2**31 - 1, 5)]
    edges = [
        (a[2], b[2])
        for a, b in product(entries, entries)
        if a[0] == b[0] and a[1] is not None and b[1] == a[1] + 1
    ]
    actual = rank_successors(
        make_graph(spark, ids, []).vertices,
        table(spark, entries, "sequence int, place int, id bigint"),
        max_iter=3,
    )
    in_degrees = Counter(dst for _, dst in brute_force.between(ids, edges))
    ranks = brute_force.pagerank(ids, edges, max_iter=3)
    assert_same_rows(
        actual, [(vertex, in_degrees[vertex], ranks[vertex]) for vertex in ids]
    )
