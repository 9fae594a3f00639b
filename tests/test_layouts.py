"""Tests for bucketed and sharded graph layouts persisted for downstream jobs."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, when

from graphtables import Graph
from graphtables.jobs import run_job
from graphtables.jobs.loading import read_snapshot_graph
from graphtables.operators.paths import build_cost_layout, shortest_costs
from graphtables.operators.preparation import read_prepared, write_prepared
from graphtables.operators.propagation import propagate_max
from graphtables.operators.ranking import pagerank, personalized_pagerank
from graphtables.operators.sharding import assign_shards, count_cut_edges
from graphtables.plans.partitioning import TASK_ROWS_SETTING
from graphtables.plans.scratch import ScratchSpace
from graphtables.sources.snapshots import SnapshotStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_id,
    connect_duckdb,
    make_graph,
    track_shuffle_rows,
)


def prepared(graph, output_dir, weight_col=None):
    with SnapshotStore(graph.spark, str(output_dir)).publish() as output:
        write_prepared(output, graph, weight_col)
    return read_prepared(SnapshotStore(graph.spark, str(output_dir)).latest())


def test_prepared_graph_avoids_edge_shuffle(spark, tmp_path):
    vertices_df = spark.range(300).select(col("id").cast("string"))
    endpoints = (expr(f"string(id {operator} 300)") for operator in ("div", "%"))
    graph = prepared(
        Graph(vertices_df, spark.range(90_000).select(*endpoints).toDF("src", "dst")),
        tmp_path,
    )
    with track_shuffle_rows(spark) as shuffled_rows:
        ranks = collect_by_id(pagerank(graph, max_iter=2), "pagerank")
    assert ranks == pytest.approx({str(vertex): 1 for vertex in range(300)})
    # Only pre-aggregated messages are shuffled: at most one per iteration, partition and vertex.
    assert 0 < shuffled_rows() <= 2 * 8 * 300
    assert not spark.catalog.listTables()


def test_prepared_skewed_graph_is_reusable_with_different_shuffle_partitions(
    spark, tmp_path, as_on_a_cluster, configure
):
    ids, edges = brute_force.make_messy_graph(seed=21)
    graph = prepared(
        make_graph(spark, ids, edges), tmp_path / "it's 100% odd", "weight"
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    with ScratchSpace(spark) as scratch, track_shuffle_rows(spark) as shuffled_rows:
        build_cost_layout(scratch, graph)
    assert shuffled_rows() == 0
    assert collect_by_id(shortest_costs(graph).dropna(), "cost") == brute_force.costs(
        ids, edges, 0
    )
    assert collect_by_id(pagerank(graph), "pagerank") == pytest.approx(
        brute_force.pagerank(ids, edges)
    )
    valued_graph = graph.map_vertices(
        lambda df: df.withColumn("value", when(df["id"] == 4, 1))
    )
    reached = collect_by_id(propagate_max(valued_graph).vertices.dropna(), "value")
    assert reached.keys() == brute_force.costs(ids, edges, 4).keys()


def test_falls_back_to_edges_when_prepared_layout_does_not_apply(
    spark, roads, tmp_path
):
    graph = prepared(roads, tmp_path, "weight")
    filtered_graph = graph.where_edges(col("weight") < 4)
    assert collect_by_id(shortest_costs(filtered_graph).dropna(), "cost") == {
        1: 0,
        3: 2,
        5: 5,
    }
    assert_same_rows(*(pagerank(g, 0.2, 2, "weight").collect() for g in (graph, roads)))
    assert_same_rows(
        *(personalized_pagerank(g, max_iter=2).collect() for g in (graph, roads))
    )
    with pytest.raises(ValueError, match="no prepared graph"):
        run_job(
            "prepared_routes", spark, str(tmp_path / "nothing"), str(tmp_path / "out")
        )


def test_shards_are_balanced_with_small_edge_cut(spark, data_dir, tmp_path):
    with connect_duckdb(data_dir) as conn:
        ids = {
            vertex
            for (vertex,) in conn.sql("SELECT id FROM valued_vertices").fetchall()
        }
        edges = brute_force.between(ids, conn.sql("FROM weighted_edges").fetchall())
    output = run_job("shard_graph", spark, data_dir, str(tmp_path))
    actual = collect_by_id(
        count_cut_edges(read_snapshot_graph(output)), "shard", "out_degree", "cut_edges"
    )
    shard_by_id = {vertex: actual[vertex][0] for vertex in actual}
    out_degrees = Counter(src for src, *_ in edges)
    cut_counts = Counter(
        src for src, dst, _ in edges if shard_by_id[src] != shard_by_id[dst]
    )
    assert actual == {
        vertex: (shard_by_id[vertex], out_degrees[vertex], cut_counts[vertex])
        for vertex in ids
    }
    shard_sizes = Counter(shard_by_id.values())
    assert shard_sizes.keys() == set(range(8)) and max(
        shard_sizes.values()
    ) <= math.ceil(11 * len(ids) / 80)
    assert cut_counts.total() <= len(edges) / 5
    shard_df = spark.read.parquet(f"{output.folder('edges')}/shard=3").select(
        "src", "dst", "weight"
    )
    assert_same_rows(shard_df, [edge for edge in edges if shard_by_id[edge[0]] == 3])


def test_sharding_colocates_cliques_around_hub_regardless_of_row_order(
    spark, as_on_a_cluster, configure
):
    ids = random.Random(5).sample(range(1, 1000), 96)
    cliques = [ids[start : start + 6] for start in range(0, 96, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(0, vertex) for vertex in ids] + [(0, 0), (0, 5000)]
    shard_by_id = collect_by_id(
        assign_shards(make_graph(spark, [0, -1, *ids], edges), 4), "shard"
    )
    assert all(
        len({shard_by_id[vertex] for vertex in clique}) == 1 for clique in cliques
    )
    assert len(shard_by_id) == 98 and max(
        Counter(shard_by_id.values()).values()
    ) <= math.ceil(1.1 * 98 / 4)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_by_id(
            assign_shards(make_graph(spark, [*ids, -1, 0], edges[::-1]), 4), "shard"
        )
        == shard_by_id
    )


def test_sharding_does_not_reshuffle_edges_each_iteration(spark, configure):
    configure(
        {TASK_ROWS_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    cliques = range(0, 300, 2), range(1, 300, 2)
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 1),
        (0, 999),
    ]
    edges += [(clique[0], other) for clique in cliques for other in clique[1:]] * 3
    with track_shuffle_rows(spark) as shuffled_rows:
        shard_by_id = collect_by_id(
            assign_shards(make_graph(spark, range(300), edges), 2), "shard"
        )
    assert sorted(
        [*{shard_by_id[vertex] for vertex in clique}] for clique in cliques
    ) == [[0], [1]]
    assert shuffled_rows() < 3 * len(edges)
