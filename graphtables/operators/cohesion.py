"""Graph cohesion: community detection, k-core decomposition and triangle counting.

These operators treat the graph as undirected and simple: edge direction, duplicate edges and
self-loops are ignored.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from graphtables.arrays import cores
from graphtables.graph import Graph
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.structure import undirected_edges
from graphtables.plans.layout import EdgeLayout, destination_key
from graphtables.plans.loops import run_iterations
from graphtables.plans.packed import VertexBlocks, BlockState
from graphtables.plans.scratch import ScratchSpace, materialize
from graphtables.plans.skew import skew_join, with_group_size


def neighbour_counts(arcs: DataFrame) -> DataFrame:
    """Return `id, neighbours`: each vertex's degree in the output of `undirected_edges`."""
    return arcs.groupBy(col("src").alias("id")).agg(count("*").alias("neighbours"))


def label_propagation(graph: Graph, max_iter: int = 5) -> DataFrame:
    """Return `id, community, size` using label propagation (Raghavan, Albert and Kumara, 2007).

    Every vertex starts with its id as its label. In each iteration, every vertex adopts the most
    frequent label among itself and its neighbours; ties are broken by the smallest label.
    """
    if max_iter < 0:
        raise ValueError(f"max_iter must not be negative, not {max_iter}")
    most_frequent_label = F.min(struct(-col("count"), "community"))["community"].alias(
        "community"
    )
    indexer = VertexIndexer(graph, ordered=True)
    with ScratchSpace(graph.spark) as scratch:
        arcs = scratch.store(undirected_edges(indexer.graph))
        layout = EdgeLayout(scratch, arcs, indexer.graph.ids())

        def update_labels(labels: DataFrame) -> DataFrame:
            label_counts = (
                layout.send(labels).groupBy(destination_key(), "community").count()
            )
            return label_counts.groupBy("id").agg(most_frequent_label)

        initial_labels = layout.ids.withColumn("community", col("id"))
        labels = scratch.keep(
            run_iterations(scratch, initial_labels, update_labels, max_iter)
        )
    return indexer.decode(with_group_size(labels, "community"), "id", "community")


def core_numbers(graph: Graph) -> DataFrame:
    """Return `id, core`: the largest k such that the vertex is in a subgraph of minimum degree k.

    Each vertex starts from its degree and repeatedly takes the h-index of its neighbours' values,
    which converges down to the core number (Lu et al., 2016). It keeps a histogram of neighbour
    values up to its own, so only vertices whose value decreased send messages, and state is never
    shuffled. A k-core needs k * k arcs, which bounds the values even for hubs.
    """
    with ScratchSpace(graph.spark) as scratch:
        arcs = scratch.store(undirected_edges(graph))
        blocks = VertexBlocks.of(scratch, graph.ids(), arcs)
        width = math.isqrt(arcs.count) + 1
        links = blocks.link(arcs.rows)
        upper_bound = least("neighbours", lit(width - 1)).alias("core")
        initial_cores = blocks.place(
            neighbour_counts(arcs.rows).select("id", upper_bound)
        )
        state = BlockState(blocks, cores.start, initial_cores)
        send_updates, apply_updates = (
            partial(task, width=width) for task in (cores.announce, cores.lower)
        )
        while any(state.reports):
            state.step(links, send_updates, apply_updates)
        return scratch.result(blocks.rows(cores.list_cores, "core bigint", state.parts))


def find_triangles(arcs: DataFrame) -> DataFrame:
    """Return one `a, b, c` row per triangle in the output of `undirected_edges`.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by
    sqrt(2E), even for hubs, so the adjacency lists are safe to collect and intersect.
    """
    degrees = neighbour_counts(arcs)
    edges = arcs.filter(col("src") < col("dst"))
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    src_is_lower = col("src_degree") <= col("dst_degree")
    low_degree_id = when(src_is_lower, col("src")).otherwise(col("dst"))
    high_degree_id = when(src_is_lower, col("dst")).otherwise(col("src"))
    adjacency = materialize(
        edges.groupBy(low_degree_id.alias("a")).agg(
            collect_list(high_degree_id).alias("above_a")
        )
    )
    edge_neighbours = skew_join(
        adjacency.withColumn("b", explode("above_a")),
        adjacency.toDF("b", "above_b"),
        "b",
    )
    return edge_neighbours.select(
        "a", "b", explode(array_intersect("above_a", "above_b")).alias("c")
    )


def triangle_counts(graph: Graph) -> DataFrame:
    """Return `id, neighbours, triangles, clustering` for every vertex.

    `clustering` is the local clustering coefficient, or null with fewer than two neighbours.
    """
    indexer = VertexIndexer(graph)
    arcs = materialize(undirected_edges(indexer.graph))
    triangle_vertices = find_triangles(arcs).select(
        explode(array("a", "b", "c")).alias("id")
    )
    neighbour_pairs = col("neighbours") / 2 * (col("neighbours") - 1)
    return indexer.decode(
        indexer.graph.ids()
        .join(neighbour_counts(arcs), "id", "left")
        .join(
            triangle_vertices.groupBy("id").agg(count("*").alias("triangles")),
            "id",
            "left",
        )
        .fillna(0, ["neighbours", "triangles"])
        .withColumn("clustering", try_divide("triangles", neighbour_pairs))
    )
