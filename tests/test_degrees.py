"""Test that vertex degrees of a large graph are counted in packed blocks."""

import random
from collections import Counter

from graphtables.operators.degrees import degrees
from graphtables.plans.partitioning import TASK_ROWS_SETTING
from tests.support import collect_by_id, make_graph, track_shuffle_rows


def test_degrees_skip_dangling_edges_without_shuffling_one_row_per_edge(
    spark, configure
):
    configure({TASK_ROWS_SETTING: "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(6)
    ids = [*range(300), 7, 999, None]
    edges = [(rng.randrange(310), rng.randrange(310)) for _ in range(3000)]
    edges += [(0, rng.randrange(310)) for _ in range(5000)]
    valid_edges = [edge for edge in edges if max(edge) < 300]
    out_degrees, in_degrees = map(Counter, zip(*valid_edges, strict=True))
    graph = make_graph(spark, ids, [*edges, (None, 1), (1, None)])
    with track_shuffle_rows(spark) as get_shuffle_rows:
        actual = collect_by_id(degrees(graph), "in_degree", "out_degree")
    assert actual == {
        vertex: (in_degrees[vertex], out_degrees[vertex]) for vertex in ids
    }
    assert get_shuffle_rows() < len(edges) / 10
