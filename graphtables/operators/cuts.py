"""Articulation points and bridges, ignoring edge direction.

Depth-first search would find them, but cannot be parallelised across tasks. Any spanning forest
works instead, given the low and high positions that each subtree's non-tree edges reach (Tarjan and
Vishkin, 1985). One run of connected components then groups the tree edges into biconnected
components, or blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from graphtables.graph import Graph
from graphtables.operators.components import connected_components
from graphtables.operators.jumping import find_roots
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.spanning import minimum_spanning_forest
from graphtables.operators.structure import get_endpoint_ids, remap_endpoints
from graphtables.operators.tours import euler_tour, compute_subtree_min_max
from graphtables.plans.mirrors import ReplicatedVertexView
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join


def compute_failure_impact(graph: Graph) -> DataFrame:
    """Return `id, pieces, cut_off, bridges` for every vertex.

    Removing the vertex splits its component into `pieces` components, with `cut_off` vertices
    outside the largest. `bridges` counts the neighbours reachable only through a direct edge.
    Parallel edges and self-loops are ignored. The pass count is logarithmic in the vertex count.
    """
    indexer = VertexIndexer(graph.map_edges(lambda edges: edges.select("src", "dst")))
    with ScratchSpace(graph.spark) as scratch:
        graph = indexer.graph.map_vertices(lambda ids: scratch.store(ids).rows)
        canonical_edges = graph.edges.filter(col("src") != col("dst"))
        canonical_edges = canonical_edges.select(
            least("src", "dst"), greatest("src", "dst")
        ).toDF("src", "dst")
        vertex_view = ReplicatedVertexView(
            scratch, graph.ids(), scratch.store(canonical_edges.distinct())
        )
        vertex_view.load(graph.ids().withColumn("weight", lit(1)))
        valid_edges = vertex_view.triplets().select("edge.*", "src.weight")
        forest = minimum_spanning_forest(
            Graph(graph.vertices, valid_edges, ends_known=True)
        )
        forest = forest.select("low_id", "high_id", "tree").toDF("src", "dst", "tree")
        tour = scratch.store(euler_tour(scratch, forest))
        non_tree_edges = _get_non_tree_edges(vertex_view, tour.rows)
        subtree_bounds = compute_subtree_min_max(
            tour.rows, _marks(non_tree_edges), 2 * tour.count
        )
        subtrees = scratch.store(_classify_subtrees(tour.rows, subtree_bounds)).rows

        blocks = scratch.store(_blocks(scratch, tour, subtrees, non_tree_edges)).rows
        impact = graph.ids().join(
            _count_components_after_removal(tour.rows, subtrees, blocks), "id", "left"
        )
        bridge_endpoints = subtrees.filter("is_bridge").select(
            explode(array("id", "parent")).alias("id")
        )
        bridge_counts = bridge_endpoints.groupBy("id").agg(count("*").alias("bridges"))
        count_cols = ["pieces", "cut_off", "bridges"]
        impact = impact.join(bridge_counts, "id", "left").fillna(0, count_cols)
        return scratch.result(indexer.decode(impact))


def _get_non_tree_edges(
    vertex_view: ReplicatedVertexView, tour: DataFrame
) -> DataFrame:
    """Return the edges outside the forest, with the Euler tour rows of their `src` and `dst`."""
    vertex_view.load(tour)
    is_tree_edge = equal_null("dst.id", "src.parent") | equal_null(
        "src.id", "dst.parent"
    )
    return vertex_view.triplets().filter(~is_tree_edge)


def _marks(non_tree_edges: DataFrame) -> DataFrame:
    """Return `tree, enter, mark`: the tour positions of each endpoint and its opposite endpoint."""
    positions = col("src.enter"), col("dst.enter")
    directions = [
        struct(pos.alias("enter"), other_pos.alias("mark"))
        for pos, other_pos in (positions, positions[::-1])
    ]
    return non_tree_edges.select("src.tree", inline(array(*directions)))


def _blocks(
    scratch: ScratchSpace,
    tour: MaterializedTable,
    subtrees: DataFrame,
    non_tree_edges: DataFrame,
) -> DataFrame:
    """Return `id, component`: the biconnected component of each vertex's parent edge.

    Back edges are covered by `escapes`, which links a vertex to its parent. These links form a
    forest, so its roots are resolved first, and connected components runs only on the cross edges
    between its trees.
    """
    parent_links = subtrees.select(
        "id", when(col("escapes"), col("parent")).alias("parent")
    )
    roots = tour.rows.filter(col("parent").isNull()).select("id", "parent")
    root_mapping = find_roots(scratch, parent_links.union(roots), tour.count).select(
        "id", "root"
    )
    src, dst = col("src"), col("dst")
    cross_edges = non_tree_edges.filter(
        (dst["enter"] > src["leave"]) | (src["enter"] > dst["leave"])
    )
    cross_edges = remap_endpoints(cross_edges.select("edge.*"), root_mapping).filter(
        src != dst
    )
    cross_edges = cross_edges.select(least(src, dst), greatest(src, dst)).toDF(
        "src", "dst"
    )
    cross_edges = scratch.store(cross_edges.distinct()).rows
    components = connected_components(
        Graph(get_endpoint_ids(cross_edges), cross_edges, ends_known=True)
    )
    assignments = skew_join(
        root_mapping,
        components.select("id", "component").toDF("root", "name"),
        "root",
        "left",
    )
    return assignments.select("id", coalesce("name", "root").alias("component"))


def _subtree_size() -> Column:
    return expr("(leave - enter + 1) div 2").alias("size")


def _classify_subtrees(tour: DataFrame, subtree_bounds: DataFrame) -> DataFrame:
    """Return `id, parent, size, is_bridge, escapes` for the subtree of each non-root vertex.

    `is_bridge` means no non-tree edge leaves the subtree; `escapes` means one of its non-tree edges
    also leaves the parent's subtree.
    """

    def exceeds_interval(start_col: str, end_col: str) -> Column:
        return (
            (col("low") < col(start_col)) | (col("high") > col(end_col))
        ).eqNullSafe(True)

    parents = tour.select("id", "enter", "leave").toDF(
        "parent", "parent_enter", "parent_leave"
    )
    return skew_join(tour.join(subtree_bounds, "id", "left"), parents, "parent").select(
        "id",
        "parent",
        _subtree_size(),
        (~exceeds_interval("enter", "leave")).alias("is_bridge"),
        exceeds_interval("parent_enter", "parent_leave").alias("escapes"),
    )


def _count_components_after_removal(
    tour: DataFrame, subtrees: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return `id, pieces, cut_off` for the removal of each vertex.

    Each block below the vertex, except that of its parent edge, is disconnected along with its
    subtrees. Any remaining vertices form one more component.
    """
    blocks = blocks.select("id", "component")
    labelled_subtrees = skew_join(
        subtrees.join(blocks, "id"), blocks.toDF("parent", "above"), "parent"
    )
    detached = labelled_subtrees.filter(col("component") != col("above")).groupBy(
        "parent", "component"
    )
    detached = detached.agg(F.sum("size").alias("size")).groupBy(
        col("parent").alias("id")
    )
    detached = detached.agg(count("*"), F.sum("size"), F.max("size")).toDF(
        "id", "n", "sum", "most"
    )
    tree_sizes = tour.filter(col("parent").isNull()).select("tree", _subtree_size())
    size_after_removal = col("size") - 1
    remaining_size = size_after_removal - zeroifnull("sum")
    return skew_join(tour.join(detached, "id", "left"), tree_sizes, "tree").select(
        "id",
        (zeroifnull("n") + (remaining_size > 0).cast("int")).alias("pieces"),
        (size_after_removal - greatest("most", remaining_size)).alias("cut_off"),
    )
