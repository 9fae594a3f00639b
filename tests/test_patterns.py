"""Tests for motifs and spanning forests."""

import random

import pytest
from graphtables.operators.spanning import minimum_spanning_forest
from tests import brute_force
from tests.support import assert_same_rows, make_graph


def kruskal(ids, edges):
    components = {vertex: {vertex} for vertex in ids}
    forest_edges = []
    candidate_edges = [
        (weight, *sorted(endpoints))
        for *endpoints, weight in brute_force.between(ids, edges)
    ]
    for weight, low, high in sorted(candidate_edges):
        if high not in components[low]:
            forest_edges.append((low, high, weight))
            merged = components[low] | components[high]
            components.update(dict.fromkeys(merged, merged))
    for low, high, weight in forest_edges:
        tree = components[low]
        yield low, high, weight, min(tree), sum(
            edge[2] for edge in forest_edges if edge[0] in tree
        )


def test_spanning_forest_with_ties_and_long_chain_matches_kruskal(
    spark, as_on_a_cluster
):
    ids, edges = brute_force.make_messy_graph(seed=2)
    ids += range(100, 200)
    edges += [(i + 1, i, 2**31 - 1) for i in range(100, 199)]
    assert_same_rows(
        minimum_spanning_forest(make_graph(spark, ids, edges)), kruskal(ids, edges)
    )
