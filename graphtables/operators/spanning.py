"""Minimum spanning forest using Boruvka's algorithm.

Each component selects its minimum-weight outgoing edge, and components are merged along those
edges. Each iteration at least halves the number of components and keeps only the minimum-weight
edge between any two, so there are a logarithmic number of iterations over shrinking inputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, struct, when

from graphtables.graph import Graph
from graphtables.operators.paths import store_min_weight_edges
from graphtables.operators.structure import both_ways, remap_endpoints
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, union_all


def minimum_spanning_forest(graph: Graph, weight: str = "weight") -> DataFrame:
    """Return `low_id, high_id, weight, tree, tree_weight` for each edge of the forest.

    Direction is ignored, and only the minimum-weight edge between two vertices is considered. Ties
    are broken by `low_id` and then `high_id`, which makes the forest unique. Each `tree` is
    identified by its lowest vertex id. A null, NaN or negative weight raises `ValueError`.
    """
    canonical_endpoints = {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    edge_key = struct("weight", col("src").alias("low_id"), col("dst").alias("high_id"))
    without_loops = graph.where_edges(col("src") != col("dst"))
    with ScratchSpace(graph.spark) as scratch:
        undirected = without_loops.map_edges(
            lambda edges: edges.withColumns(canonical_endpoints)
        )
        edges = store_min_weight_edges(scratch, undirected, weight)
        edges = edges.derive(
            lambda rows: rows.select("src", "dst", edge_key.alias("pair"))
        )
        iterations = []
        while not iterations or edges.count:
            roots, selected_edges = _merge_components(scratch, edges.rows)
            iterations.append((roots, selected_edges))
            component_edges = remap_endpoints(edges.rows, roots).withColumns(
                canonical_endpoints
            )
            min_edges = component_edges.groupBy("src", "dst").agg(
                F.min("pair").alias("pair")
            )
            edges = scratch.store(min_edges.filter(col("src") != col("dst")), edges)
        forest = scratch.result(_with_final_roots(iterations))
    trees = forest.groupBy("root").agg(
        F.min("low_id").alias("tree"), F.sum("weight").alias("tree_weight")
    )
    output_weight = col("weight").cast(graph.edges.schema[weight].dataType)
    with_tree_stats = skew_join(forest, trees, "root")
    return with_tree_stats.select(
        "low_id", "high_id", output_weight, "tree", "tree_weight"
    )


def _merge_components(
    scratch: ScratchSpace, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the component mapping (`id, root`) and the selected edges (`root, pair`).

    Each component selects its edge with the minimum `pair`, which must be unique. Root components
    contribute no edge.
    """
    min_edge = F.min(struct("pair", "dst")).alias("pick")
    merge_targets = (
        both_ways(edges)
        .groupBy("src")
        .agg(min_edge)
        .select("src", "pick.dst", "pick.pair")
    )
    merge_targets = scratch.store(merge_targets.toDF("id", "root", "pair"))
    roots = resolve_merge_roots(scratch, merge_targets.rows)
    selected_edges = roots.filter(col("id") != col("root")).join(
        merge_targets.rows.drop("root"), "id"
    )
    return roots, selected_edges.select("root", "pair")


def resolve_merge_roots(scratch: ScratchSpace, merge_targets: DataFrame) -> DataFrame:
    """Return `id, root`, mapping each component to its final root.

    In `merge_targets`, `root` is the neighbour each component selected. Every chain of pointers
    must end at two components that point to each other. The one with the lower id becomes the root,
    and the others resolve it by pointer jumping.
    """
    pointers = merge_targets.select("id", "root")
    state = None
    is_mutual = col("beyond") == col("id")
    root = when(is_mutual, least("id", "root")).otherwise(col("beyond"))
    while state is None or state.metrics["moved"]:
        next_pointers = skew_join(
            pointers, pointers.toDF("root", "beyond"), "root"
        ).select(
            "id", root.alias("root"), (col("beyond") != col("root")).alias("moved")
        )
        state = scratch.store(next_pointers, state, moved=count_if("moved"))
        pointers = state.rows.drop("moved")
    return pointers


def _with_final_roots(iterations: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return the selected edges from all iterations, each with its component's final `root`."""
    _, forest_edges = iterations[0]
    for roots, selected_edges in iterations[1:]:
        remapped = skew_join(forest_edges, roots.toDF("root", "later"), "root", "left")
        remapped = remapped.select(coalesce("later", "root").alias("root"), "pair")
        forest_edges = union_all([remapped, selected_edges])
    return forest_edges.select("root", "pair.*")
