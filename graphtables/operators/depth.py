"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from graphtables.graph import Graph, VertexId
from graphtables.operators.degrees import find_max_degree_vertex
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.relaxation import HOP_COUNT_COLUMN, Relaxation, single_hop
from graphtables.operators.structure import merge_parallel_edges
from graphtables.plans.layout import EdgeLayout, own, destination_key
from graphtables.plans.scratch import ScratchSpace


def breadth_first_tree(graph: Graph, source: VertexId | None = None) -> DataFrame:
    """Return the BFS tree rooted at `source` as `id, depth, via`.

    `depth` is the minimum hop count from the source and `via` is the smallest parent id in the
    previous level. Both are null for unreachable vertices. The source defaults to the vertex with
    the highest in-degree. The search tracks only depths; parents are selected in one final pass.
    """
    indexer = VertexIndexer(graph, ordered=True)
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(merge_parallel_edges(indexer.graph, copies=count("*")))
        if source is None:
            root = find_max_degree_vertex(
                indexer.graph.ids(), edges.rows, "dst", col("copies")
            )
        else:
            root = indexer.number_of(source)
        hop_edges = edges.derive(lambda df: df.select("src", "dst", single_hop()))
        layout = EdgeLayout(scratch, hop_edges, indexer.graph.ids())
        seed = layout.ids.filter(col("id") == lit(root))
        relaxation = Relaxation(
            layout, {"depth": col("depth") + col(HOP_COUNT_COLUMN)}, shortcuts=True
        )
        depths = relaxation.settle(
            scratch, seed.withColumn("depth", lit(0).cast("bigint"))
        ).rows

        parent = when(own("depth") > 0, F.min(struct("depth", "src"))["src"])
        messages_by_dst = layout.send(depths).groupBy(destination_key())
        tree = scratch.result(
            messages_by_dst.agg(own("depth").alias("depth"), parent.alias("via"))
        )
    return indexer.decode(indexer.graph.ids().join(tree, "id", "left"), "id", "via")
