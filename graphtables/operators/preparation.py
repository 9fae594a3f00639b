"""Persist a preprocessed graph so that later iterative jobs can skip the preprocessing.

Indexing ids, dropping orphan edges, merging parallel edges, detecting hubs and partitioning take
several shuffles of all edges. A prepared graph pays that cost once. Unweighted PageRank, shortest
paths and their costs, landmark costs and max-value propagation then read its buckets directly.
"""

from pyspark.sql.functions import col, count

from graphtables.graph import Graph, PreparedLayout
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.paths import store_min_weight_edges
from graphtables.operators.structure import drop_orphan_edges, merge_parallel_edges
from graphtables.operators.transitions import UNIFORM_SHARE_COLUMN
from graphtables.plans.layout import EdgeLayout, SavedLayout
from graphtables.plans.scratch import ScratchSpace
from graphtables.sources.snapshots import Snapshot


def write_prepared(output: Snapshot, graph: Graph, weight: str | None = None) -> None:
    """Write the graph and its edge layout to a snapshot, dropping orphan edges.

    If `weight` is set, the layout stores the minimum weight per vertex pair, and a null, NaN or
    negative weight raises `ValueError`. String ids are mapped to integers in a `numbers` table;
    only PageRank uses the mapped ids.
    """
    vertices = output.write("vertices", graph.vertices).rows
    count_agg = {UNIFORM_SHARE_COLUMN: count("*").cast("double")}
    # Retain the original endpoint ids, so the indexing joins also serve to detect orphan edges.
    original_ids = {"_src": col("src"), "_dst": col("dst")}
    indexer = VertexIndexer(
        Graph(vertices, graph.edges.withColumns(original_ids), graph.ends_known), True
    )
    if indexer.numbers is not None:
        output.write("numbers", indexer.numbers)
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(drop_orphan_edges(indexer.graph).edges).rows
        restored_edges = edges.withColumns({"src": col("_src"), "dst": col("_dst")})
        output.write("edges", restored_edges.select(*graph.edges.columns))
        indexed_graph = Graph(indexer.graph.vertices, edges, ends_known=True)
        if weight is None:
            merged_edges = scratch.store(
                merge_parallel_edges(indexed_graph, **count_agg)
            )
        else:
            merged_edges = store_min_weight_edges(
                scratch, indexed_graph, weight, **count_agg
            )
        layout = EdgeLayout(
            scratch, merged_edges, indexer.graph.ids(), normalize=[UNIFORM_SHARE_COLUMN]
        )
        output.notes.update(layout=layout.save(output.folder("layout")), weight=weight)


def read_prepared(snapshot: Snapshot | None) -> Graph:
    """Read a graph written by `write_prepared`. The result can be passed to any operator."""
    if snapshot is None or "layout" not in snapshot.notes:
        raise ValueError("no prepared graph has been published there")
    layout = SavedLayout(
        snapshot.spark, snapshot.folder("layout"), **snapshot.notes["layout"]
    )
    id_mapping = snapshot.read("numbers") if "numbers" in snapshot.schemas else None
    prepared = PreparedLayout(layout, id_mapping, snapshot.notes["weight"])
    return Graph(snapshot.read("vertices"), snapshot.read("edges"), True, prepared)
