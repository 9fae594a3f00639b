"""Tests for user-defined message passing and max-value propagation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, when

from graphtables import Graph
from graphtables.operators.propagation import (
    graph_max_value,
    find_max_value_origins,
    propagate_max,
)
from tests.support import collect_by_id, table

MAX_PROPAGATION_ARGS = {
    "send": lambda src, _, dst: when(src["value"] > dst["value"], src["value"]),
    "merge": F.max,
    "update": lambda vertex, msg: greatest(vertex["value"], msg),
}


def make_valued_graph(spark, values, edges):
    return Graph(
        table(spark, enumerate(values, start=1), "id bigint, value int"),
        table(spark, edges, "src bigint, dst bigint"),
    )


@pytest.fixture(scope="module")
def loop(spark):
    return make_valued_graph(
        spark, [9, 1, 6, 8], [(1, 2), (2, 3), (2, 4), (3, 4), (3, 1)]
    )


def test_max_propagates_around_cycle(loop):
    assert set(collect_by_id(propagate_max(loop).vertices, "value").values()) == {9}


def test_global_max_at_sink_vertex_does_not_propagate(spark):
    graph = make_valued_graph(spark, [1, 9, None], [(1, 2)])
    assert collect_by_id(propagate_max(graph).vertices, "value") == {
        1: 1,
        2: 9,
        3: None,
    }
    assert graph_max_value(graph).first()["max_value"] == 9


def test_origins_break_ties_by_hops_then_id_at_int32_limits(spark):
    int_max, int_min = 2**31 - 1, -(2**31)
    values = [int_max, int_max, None, None, int_min, None, None]
    graph = make_valued_graph(spark, values, [(1, 3), (2, 3), (3, 4), (2, 4), (5, 6)])
    assert collect_by_id(find_max_value_origins(graph), "value", "origin", "hops") == {
        1: (int_max, 1, 0),
        2: (int_max, 2, 0),
        3: (int_max, 1, 1),
        4: (int_max, 2, 1),
        5: (int_min, 5, 0),
        6: (int_min, 5, 1),
        7: (None, None, None),
    }
