"""Batch shortest paths between pairs of vertices.

The searches in `pairs` track only costs. A shortest path is either two legs from the searches of a
hub it passes through, or a single leg from its own origin's search. Only the legs that some pair
needs are reconstructed, by backtracking towards the origin along tight edges (those whose weight
equals the cost difference of their endpoints). Long legs use shortcut edges that list their
intermediate vertices, which avoids building a path for every vertex on the leg.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from graphtables.graph import Graph
from graphtables.operators.pairs import NUM_HUBS, search_pairs
from graphtables.operators.paths import cost_type
from graphtables.operators.relaxation import HOP_COUNT_COLUMN, Relaxation, single_hop
from graphtables.operators.shortcuts import towards_sinks
from graphtables.operators.structure import both_ways
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, union_all

# A leg is a path from the search `origin` to vertex `id` if `forward`, and the reverse otherwise.
_LEG_KEYS = ["origin", "forward", "id"]


def find_pair_shortest_paths(
    graph: Graph, pairs: DataFrame, weight: str = "weight", hubs: int = NUM_HUBS
) -> DataFrame:
    """Return `src, dst, cost, path` for each distinct pair where `dst` is reachable from `src`.

    The path has the lowest cost, then the fewest edges, then the smallest id sequence, and includes
    both endpoints. Weights must be integers so that ties are exact. `hubs` does not affect the
    result.
    """
    if cost_type(graph.edges, weight) != "bigint":
        raise ValueError(f"{weight} must be an integer to find routes between pairs")
    with ScratchSpace(graph.spark) as scratch:
        pairs = scratch.store(pairs.select("src", "dst").distinct()).rows
        search = search_pairs(scratch, graph, pairs, weight=weight, hubs=hubs, slack=1)
        pair_costs = scratch.store(search.answers).rows
        hub_costs = search.hubs.on_routes(
            search.marked.join(pair_costs, ["src", "dst"])
        )
        local_costs = search.local_costs.select("origin", lit(True), "id", "cost")
        origin_costs = search.local_costs.filter(col("id") == col("origin"))
        cost_tables = [
            hub_costs,
            local_costs,
            origin_costs.select("origin", lit(False), "id", "cost"),
        ]
        leg_costs = union_all(
            df.toDF(*_LEG_KEYS, "cost") for df in cost_tables
        ).dropna()
        leg_costs = leg_costs.groupBy(*_LEG_KEYS).agg(F.min("cost").alias("cost"))
        leg_costs = scratch.store(
            leg_costs.withColumn("leg", monotonically_increasing_id())
        ).rows

        candidates = scratch.store(
            _find_min_cost_candidates(pair_costs, leg_costs)
        ).rows
        leg_paths = _reconstruct_leg_paths(scratch, search.edges, leg_costs, candidates)
        for leg_col in ("there", "onward"):
            candidates = skew_join(
                candidates, leg_paths.toDF(leg_col, f"{leg_col}_path"), leg_col
            )
        path = concat("there_path", F.slice("onward_path", 2, size("onward_path")))
        best_path = F.min(struct(size(path), path.alias("path")))["path"].alias("path")
        return scratch.result(candidates.groupBy("src", "dst", "cost").agg(best_path))


def _find_min_cost_candidates(pair_costs: DataFrame, leg_costs: DataFrame) -> DataFrame:
    """Return `src, dst, cost, origin` and the legs `there, onward` that sum to the minimum cost."""
    forward = col("forward")
    leg_cols = ["origin", "id", "cost", "leg"]
    inbound_legs = (
        leg_costs.filter(~forward)
        .select(*leg_cols)
        .toDF("origin", "src", "spent", "there")
    )
    outbound_legs = (
        leg_costs.filter(forward)
        .select(*leg_cols)
        .toDF("origin", "dst", "left", "onward")
    )
    partial_paths = skew_join(pair_costs, inbound_legs, "src").withColumn(
        "left", col("best_cost") - col("spent")
    )
    candidates = skew_join(partial_paths, outbound_legs, ["origin", "dst", "left"])
    return candidates.select(
        "src", "dst", col("best_cost").alias("cost"), "origin", "there", "onward"
    )


def _reconstruct_leg_paths(
    scratch: ScratchSpace, edges: DataFrame, leg_costs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the leg id and shortest path of each leg used by `candidates`."""
    leg_costs = skew_join(
        leg_costs, candidates.select("origin").distinct(), "origin", "left_semi"
    )
    predecessors = leg_costs.toDF("origin", "forward", "src", "so_far", "nearer")
    extensions = skew_join(both_ways(edges), predecessors, ["forward", "src"])
    extensions = extensions.withColumns(
        {"id": col("dst"), "cost": col("so_far") + col("weight")}
    )
    tight_edges = skew_join(extensions, leg_costs, [*_LEG_KEYS, "cost"]).filter(
        col("id") != col("origin")
    )
    tight_edges = tight_edges.select(
        "leg", "nearer", single_hop(), array("src"), "forward"
    )
    tight_edges = scratch.store(
        tight_edges.toDF("src", "dst", HOP_COUNT_COLUMN, "stops", "in_front")
    )
    layout = EdgeLayout(scratch, tight_edges, leg_costs.select(col("leg").alias("id")))

    required_legs = candidates.select(
        explode(array("there", "onward")).alias("leg")
    ).distinct()
    zero_hops = lit(0).cast("bigint").alias("hops")
    initial_state = struct(zero_hops, array("id").alias("path")).alias("best")
    seeds = leg_costs.join(required_legs, "leg").select(
        "leg", "origin", col("leg").alias("id"), initial_state
    )
    path = col("best.path")
    extended_path = _extend_path(path, col("stops"), col("in_front"))
    message = struct(
        (col("best.hops") + col(HOP_COUNT_COLUMN)).alias("hops"),
        extended_path.alias("path"),
    )
    relaxation = Relaxation(
        layout,
        {"best": message},
        keys=["leg", "origin"],
        shortcuts=True,
        shorten=partial(towards_sinks, splice=_concat_path_segments),
    )
    complete_paths = relaxation.settle(scratch, seeds).rows.filter(
        array_contains(path, col("origin"))
    )
    return complete_paths.groupBy("leg").agg(F.min("best")["path"])


def _extend_path(path: Column, segment: Column, prepend: Column) -> Column:
    return when(prepend, concat(segment, path)).otherwise(concat(path, segment))


def _concat_path_segments(first: Column, second: Column) -> Mapping[str, Column]:
    combined_path = _extend_path(first["stops"], second["stops"], first["in_front"])
    return {
        HOP_COUNT_COLUMN: first[HOP_COUNT_COLUMN] + second[HOP_COUNT_COLUMN],
        "stops": combined_path,
        "in_front": first["in_front"],
    }
