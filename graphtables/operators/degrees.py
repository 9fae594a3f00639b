"""Vertex degree counts and distributions."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_last, lit, when

from graphtables.arrays import scores
from graphtables.graph import Graph, VertexId
from graphtables.operators.structure import both_ways, drop_orphan_edges
from graphtables.plans.packed import VertexBlocks
from graphtables.plans.partitioning import get_task_rows
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import top_k, union_all


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return `id, in_degree` for each non-null `dst`, counting all edge rows, including orphans."""
    targets = edges.select(col("dst").alias("id")).filter(col("id").isNotNull())
    return targets.groupBy("id").agg(count("*").alias("in_degree"))


def top_in_degrees(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return `position, id, in_degree` for the top `k` targets, breaking ties by smallest id."""
    top_targets = top_k(in_degrees(edges), [desc("in_degree"), "id"], k)
    return top_targets.select("position", "id", "in_degree")


def degrees(graph: Graph) -> DataFrame:
    """Return `id, in_degree, out_degree` for every vertex, excluding orphan edges.

    Large edge tables that may contain orphans use packed blocks, since joins would shuffle twice.
    """
    if not graph.ends_known and graph.edges.count() > get_task_rows(graph.spark):
        return _compute_packed_degrees(graph)
    endpoints = both_ways(drop_orphan_edges(graph).edges).select(
        col("src").alias("id"), "forward"
    )
    return (
        union_all([endpoints, graph.ids()])
        .groupBy("id")
        .agg(
            count_if(~col("forward")).alias("in_degree"),
            count_if("forward").alias("out_degree"),
        )
    )


def _compute_packed_degrees(graph: Graph) -> DataFrame:
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(graph.edges.select("src", "dst", lit(1).alias("copies")))
        blocks = VertexBlocks.of(scratch, graph.ids(), edges)
        links = blocks.link(edges.rows, ["copies"])
        hub_weights = blocks.map(
            partial(scores.weigh_hubs, hubs=len(blocks.hubs)), links.leaving
        )
        hub_totals = sum(totals for totals, _ in hub_weights.values().collect())
        messages = blocks.exchange(scores.send_weights, links.leaving)
        emit_degrees = partial(scores.list_degrees, hub_totals=hub_totals)
        degree_counts = blocks.rows(
            emit_degrees, "in_degree bigint, out_degree bigint", messages, *links
        )
        null_ids = graph.ids().filter(col("id").isNull()).distinct()
        degree_counts = union_all([scratch.result(degree_counts), null_ids])
        return degree_counts.fillna(0, ["in_degree", "out_degree"])


def classify_by_degree(graph: Graph) -> DataFrame:
    """Return `degrees` with a `role` column: "isolated", "dead_end", "unlinked" or "inner"."""
    no_incoming = col("in_degree") == 0
    no_outgoing = col("out_degree") == 0
    role = (
        when(no_incoming & no_outgoing, "isolated")
        .when(no_outgoing, "dead_end")
        .when(no_incoming, "unlinked")
    )
    return degrees(graph).withColumn("role", role.otherwise("inner"))


def degree_distribution(graph: Graph) -> DataFrame:
    """Count, per `direction`, the `vertices` with each `degree` and with `at_least` that degree.

    E edges allow only about sqrt(2E) distinct degrees, which bounds the window partition size.
    """
    histogram = (
        degrees(graph)
        .toDF("id", "in", "out")
        .unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
    )
    degree_desc_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return histogram.withColumn("at_least", F.sum("vertices").over(degree_desc_window))


def find_max_degree_vertex(
    ids: DataFrame, edges: DataFrame, endpoint_col: str, multiplicity: Column
) -> VertexId | None:
    """Return the id in `ids` that occurs most often in `endpoint_col`; ties go to the smallest.

    Each edge row counts `multiplicity` times. The result is None only if there are no ids.
    """
    edge_counts = edges.groupBy(col(endpoint_col).alias("id")).agg(
        F.sum(multiplicity).alias("edges")
    )
    top_vertex = (
        ids.join(edge_counts, "id", "left")
        .orderBy(desc_nulls_last("edges"), "id")
        .first()
    )
    return top_vertex["id"] if top_vertex else None
