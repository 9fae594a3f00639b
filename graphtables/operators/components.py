"""Connected and strongly connected components.

Both algorithms propagate hashes of vertex indices. Hashing a single 64-bit integer is a bijection,
so the hashes are unique. They are also pseudo-random, which avoids worst-case id orderings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from graphtables.graph import Graph
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.relaxation import Relaxation
from graphtables.operators.searches import BidirectionalSearch
from graphtables.operators.structure import (
    both_ways,
    get_endpoint_ids,
    remap_endpoints,
    simple_edges,
)
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.loops import (
    ACTIVE_COLUMN,
    CONVERGENCE_CHECKPOINT_INTERVAL,
    run_iterations,
)
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, union_all


def connected_components(graph: Graph, smallest_hub: int | None = None) -> DataFrame:
    """Return `id, component, size`, ignoring direction; `component` is the smallest member id.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): vertices that share the same
    minimum hash within a few hops are merged. The graph shrinks severalfold at each level, so even
    a long chain needs only a logarithmic number of progressively smaller passes.
    `smallest_hub` is passed to `EdgeLayout`.
    """
    indexer = VertexIndexer(graph)
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(simple_edges(indexer.graph))
        levels = [_propagate_min_hash(edges, indexer.graph.ids(), smallest_hub)]
        while levels[-1].metrics["active"]:
            edges = scratch.store(
                _contract_edges(edges.rows, levels[-1].rows.drop(ACTIVE_COLUMN)), edges
            )
            levels.append(
                _propagate_min_hash(edges, get_endpoint_ids(edges.rows), smallest_hub)
            )

        # A component is keyed by the last level it appears in and its hash at that level.
        assignments = None
        for level, min_hashes in reversed(list(enumerate(levels))):
            rows, group_key = min_hashes.rows, struct(
                lit(level).alias("level"), "lowest"
            )
            if assignments is not None:
                rows = skew_join(
                    rows, assignments.toDF("lowest", "group"), "lowest", "left"
                )
                group_key = coalesce("group", group_key)
            assignments = rows.select("id", group_key.alias("group"))
        members = scratch.result(indexer.decode(assignments))
    return skew_join(members, _summarize_components(members), "group").drop("group")


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return `id, component, size, closed`, grouping vertices that are mutually reachable.

    A component is labelled with its smallest id, and is `closed` if it has no outgoing edges.

    Each pass computes every vertex's minimum upstream and downstream hash. If the two match, the
    vertex belongs to that hash's component. Members of any other component share the same pair of
    hashes, so edges between vertices with different pairs are dropped, splitting the remaining
    graph into progressively smaller subgraphs.
    """
    indexer = VertexIndexer(graph)
    upstream = col("upstream")
    downstream = col("downstream")
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(simple_edges(indexer.graph))
        all_edges = scratch.keep(edges)
        candidate_labels = [indexer.graph.ids().withColumn("group", _hashed_id())]
        while edges.count:
            min_hashes = _propagate_min_bidirectional(edges)
            candidate_labels.append(
                min_hashes.filter(upstream == downstream).select(
                    "id", upstream.alias("group")
                )
            )
            unassigned = min_hashes.filter(upstream != downstream)
            subgraph_labels = unassigned.select("id", struct(upstream, downstream))
            edges = scratch.store(
                _filter_intra_component_edges(edges.rows, subgraph_labels), edges
            )
        assignments = scratch.result(
            union_all(candidate_labels).groupBy("id").agg(F.min("group").alias("group"))
        )
    members = indexer.decode(assignments)
    open_components = (
        _contract_edges(all_edges, assignments)
        .select("src", lit(False))
        .toDF("group", "closed")
    )
    components = (
        _summarize_components(members)
        .join(open_components.distinct(), "group", "left")
        .fillna(True, "closed")
    )
    return skew_join(members, components, "group").drop("group")


def _hashed_id() -> Column:
    return xxhash64(col("id").cast("bigint"))


def _contract_edges(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    return (
        remap_endpoints(edges, id_mapping).filter(col("src") != col("dst")).distinct()
    )


def _filter_intra_component_edges(
    edges: DataFrame, subgraph_labels: DataFrame
) -> DataFrame:
    """Keep edges whose endpoints are in the same subgraph, given an id-to-label mapping."""
    labelled_edges = skew_join(edges, subgraph_labels.toDF("src", "piece"), "src")
    internal_edges = skew_join(
        labelled_edges,
        subgraph_labels.toDF("dst", "piece"),
        ["dst", "piece"],
        "left_semi",
    )
    return internal_edges.select("src", "dst")


def _summarize_components(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )


def _propagate_min_hash(
    edges: MaterializedTable, ids: DataFrame, smallest_hub: int | None
) -> MaterializedTable:
    """Compute each vertex's `lowest` hash within a few hops; none is `active` after convergence."""
    with ScratchSpace(ids.sparkSession) as scratch:
        arcs = edges.derive(both_ways, growth=2)
        layout = EdgeLayout(scratch, arcs, ids, smallest_hub=smallest_hub)
        initial_state = layout.ids.withColumns(
            {"lowest": _hashed_id(), ACTIVE_COLUMN: lit(True)}
        )
        step = Relaxation(layout, {"lowest": col("lowest")}).step
        min_hashes = run_iterations(
            scratch,
            initial_state,
            step,
            CONVERGENCE_CHECKPOINT_INTERVAL,
            active=count_if(ACTIVE_COLUMN),
        )
        scratch.keep(min_hashes)
    return min_hashes


def _propagate_min_bidirectional(edges: MaterializedTable) -> DataFrame:
    """Compute each vertex's minimum `upstream` and `downstream` hash.

    Only vertices with both incoming and outgoing edges can be on a cycle, so others are skipped.
    """
    forward = col("forward")
    has_in_and_out_edges = bool_or(forward) & bool_or(~forward)
    min_hash_aggs = [
        F.min(when(direction, col("cost"))) for direction in (forward, ~forward)
    ]
    with ScratchSpace(edges.rows.sparkSession) as scratch:
        candidates = both_ways(edges.rows).groupBy("src").agg(has_in_and_out_edges)
        candidates = scratch.store(
            candidates.toDF("id", "passable").filter("passable")
        ).rows
        directions = explode(lit([True, False]))
        search_id = lit(0).cast("bigint")
        # The edges add no cost, so the minimum cost is the smallest seed hash to reach the vertex.
        seeds = candidates.select("id", directions, search_id, _hashed_id())
        search = BidirectionalSearch(scratch, candidates, edges)
        state = search.run(seeds.toDF("id", "forward", "search", "cost"), width=1)
        costs_by_vertex = search.finish(state, 1, "bigint").rows.groupBy("id")
        return scratch.result(
            costs_by_vertex.agg(*min_hash_aggs).toDF("id", "upstream", "downstream")
        )
