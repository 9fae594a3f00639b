"""Test single-point-of-failure detection against brute-force removal of each vertex."""

import random
from itertools import pairwise

from graphtables.operators.cuts import compute_failure_impact
from graphtables.operators.tours import euler_tour
from graphtables.plans.partitioning import TASK_ROWS_SETTING
from graphtables.plans.scratch import ScratchSpace
from graphtables.queries import structure
from tests import brute_force
from tests.support import collect_by_id, connect_duckdb, make_graph, stage_totals

COUNT_COLUMNS = ("pieces", "cut_off", "bridges")


def test_failure_impact_matches_brute_force_on_stored_graph(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        ids = {
            vertex
            for (vertex,) in connection.sql("SELECT id FROM valued_vertices").fetchall()
        }
        edges = connection.sql("FROM weighted_edges WHERE weight >= 0").fetchall()
    actual = collect_by_id(
        structure.single_points_of_failure(spark, data_dir), *COUNT_COLUMNS
    )
    assert actual == brute_force.points_of_failure(ids, edges)


def test_failure_impact_matches_brute_force_on_mixed_topologies(spark, as_on_a_cluster):
    rng, (ids, edges) = random.Random(8), brute_force.make_messy_graph(seed=8)
    for start_id in range(100, 1300, 12):
        subgraph_ids = range(start_id, start_id + 12)
        ids += subgraph_ids
        edges += [rng.sample(subgraph_ids, 2) for _ in range(rng.randrange(8, 18))]
    path_ids = rng.sample(range(2000, 2300), 300)
    ids = ids + path_ids
    edges = [*edges, *pairwise(path_ids), (path_ids[-1], path_ids[100])]
    actual = collect_by_id(
        compute_failure_impact(make_graph(spark, ids, edges)), *COUNT_COLUMNS
    )
    assert actual == brute_force.points_of_failure(ids, edges)


def test_long_euler_tour_does_not_shuffle_all_arcs_every_iteration(spark, configure):
    configure({TASK_ROWS_SETTING: "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    path_edges = spark.range(3000).selectExpr(
        "id AS src", "id + 1 AS dst", "0L AS tree"
    )
    with ScratchSpace(spark) as scratch, stage_totals(
        spark, "shuffleWriteBytes"
    ) as get_shuffle_bytes:
        actual = collect_by_id(
            euler_tour(scratch, path_edges), "parent", "enter", "leave"
        )
    assert actual == {n: (n - 1 if n else None, n, 6001 - n) for n in range(3001)}
    assert get_shuffle_bytes() < 350 * 3000
