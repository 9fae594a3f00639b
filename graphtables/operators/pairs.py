"""Estimated and exact shortest-path costs for batches of vertex pairs."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
    zip_with,
)

from graphtables.graph import Graph, VertexId
from graphtables.operators.landmarks import landmark_seeds
from graphtables.operators.paths import cost_type, store_min_weight_edges, zero_cost
from graphtables.operators.searches import HubCosts
from graphtables.operators.structure import both_ways
from graphtables.plans.loops import ACTIVE_COLUMN, CONVERGENCE_CHECKPOINT_INTERVAL
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, top_k, union_all, with_running_total

NUM_HUBS = 16

# An unfinished search restarts with tighter bounds and its step limit multiplied by this factor.
_EXTRA_STEPS = 8

_ENDPOINT_COLUMNS = ("src", "dst")
_RESULT_COLUMNS = (*_ENDPOINT_COLUMNS, "best_cost")
_SEARCH_KEYS = ("origin", "behind", "ahead")


@dataclass(frozen=True)
class PairSearchResult:
    """The `answers` (`src, dst, best_cost`) of a pair search, plus its intermediate results.

    `marked` holds each pair with its costs from and to the `hubs`. `local_costs` holds `origin, id,
    cost` for the vertices visited by searches from non-hub sources, in the graph without hubs.
    """

    answers: DataFrame
    edges: DataFrame
    hubs: HubCosts
    marked: DataFrame
    local_costs: DataFrame


def estimate_pair_costs(
    graph: Graph, pairs: DataFrame, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Add an `estimate` column to `src, dst` pairs: the minimum cost via any landmark.

    The estimate is an upper bound on the true cost. It is 0 if `src` equals `dst`, and null if no
    path passes through a landmark. After the landmark searches, each pair takes two lookups. The
    landmark ids are sent to every task.
    """
    with ScratchSpace(graph.spark) as scratch:
        pairs = scratch.result(pairs)
        edges = store_min_weight_edges(scratch, graph, weight)
        landmark_ids = sorted(
            {row["id"] for row in landmark_seeds(graph, landmarks).collect()}
        )
        annotated_pairs = HubCosts(scratch, graph, edges, landmark_ids).marked(
            pairs.select(*_ENDPOINT_COLUMNS).distinct()
        )
        costs = scratch.result(
            annotated_pairs.select(
                *_ENDPOINT_COLUMNS, array_min("through").alias("through")
            )
        )
    estimate = least("through", _self_pair_cost(graph, weight)).alias("estimate")
    pairs_with_costs = skew_join(pairs, costs, ["src", "dst"], "left")
    return pairs_with_costs.select(*pairs.columns, estimate)


def compute_pair_costs(
    graph: Graph,
    pairs: DataFrame,
    known_cost: str | None = None,
    weight: str = "weight",
    hubs: int = NUM_HUBS,
) -> DataFrame:
    """Add the exact `best_cost` to `src, dst` pairs: 0 for equal endpoints, null if unreachable.

    `known_cost` optionally names a column with the cost of an existing path, used for pruning.

    A full search per pair would be quadratic. Instead, full searches run only for the
    best-connected `hubs`, which resolves all paths through them and all pairs with a hub endpoint.
    The remaining pairs are searched for cheaper paths in the graph without hubs, pruning a branch
    once the triangle inequality shows it cannot improve the cost (the landmark bounds of Goldberg
    and Harrelson, 2005). The choice of hubs affects performance but never the result.
    """
    with ScratchSpace(graph.spark) as scratch:
        pairs = scratch.result(pairs)
        search_result = search_pairs(scratch, graph, pairs, known_cost, weight, hubs)
        best_costs = scratch.result(search_result.answers)
    return skew_join(pairs, best_costs, ["src", "dst"], "left").select(
        *pairs.columns, "best_cost"
    )


def search_pairs(
    scratch: ScratchSpace,
    graph: Graph,
    pairs: DataFrame,
    known_cost: str | None = None,
    weight: str = "weight",
    hubs: int = NUM_HUBS,
    slack: int = 0,
) -> PairSearchResult:
    """Run the searches for `compute_pair_costs`. With `slack`, also explore equal-cost paths."""
    known_bound = col(known_cost) if known_cost else lit(None)
    initial_bound = least(
        known_bound.cast(cost_type(graph.edges, weight)), _self_pair_cost(graph, weight)
    )
    edges = store_min_weight_edges(scratch, graph, weight)
    hub_costs = HubCosts(scratch, graph, edges, _select_hubs(edges, hubs))
    unique_pairs = scratch.store(
        _min_cost_per_pair(
            [pairs.select("src", "dst", initial_bound).toDF(*_RESULT_COLUMNS)]
        )
    ).rows
    upper_bound = least("best_cost", array_min("through"))
    bounds = scratch.store(
        hub_costs.marked(unique_pairs).withColumn("best_cost", upper_bound)
    ).rows

    has_hub_endpoint = arrays_overlap(
        hub_costs.ids, array(*_ENDPOINT_COLUMNS)
    ).eqNullSafe(True)
    non_hub_pairs = bounds.dropna(subset=_ENDPOINT_COLUMNS).filter(~has_hub_endpoint)
    unresolved_pairs = scratch.store(
        _select_bounding_hubs(
            non_hub_pairs.withColumn("best_cost", col("best_cost") + slack)
        )
    )
    non_hub_costs, local_costs = _search_excluding_hubs(
        scratch, hub_costs, unresolved_pairs.rows
    )
    best_costs = _min_cost_per_pair([bounds.select(*_RESULT_COLUMNS), non_hub_costs])
    return PairSearchResult(
        best_costs, edges.rows, hub_costs, bounds.drop("best_cost"), local_costs
    )


def _self_pair_cost(graph: Graph, weight: str) -> Column:
    return when(col("src") == col("dst"), zero_cost(graph, weight))


def _min_cost_per_pair(cost_dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(cost_dfs)
        .groupBy("src", "dst")
        .agg(F.min("best_cost").alias("best_cost"))
    )


def _select_hubs(edges: MaterializedTable, count: int) -> list[VertexId]:
    """Return the top `count` vertices by (in-degree + 1) * (out-degree + 1), highest first."""
    degree_product = (count_if("forward") + 1.0) * (count_if(~col("forward")) + 1.0)
    scored = (
        both_ways(edges.rows).groupBy("src").agg(degree_product).toDF("id", "passages")
    )
    top_vertices = top_k(scored, [desc("passages"), "id"], count)
    return [
        vertex for _, vertex in sorted(top_vertices.select("position", "id").collect())
    ]


def _select_bounding_hubs(bounds: DataFrame) -> DataFrame:
    """Return the pairs whose `best_cost` may improve, with the two hubs giving the tightest bounds.

    A path's cost is bounded below by its increase in distance from the `behind` hub and by its
    decrease in distance to the `ahead` hub. `from_dst` and `to_dst` are those distances for `dst`.
    """

    def distance_difference(far: Column, near: Column) -> Column:
        return when(near.isNotNull(), coalesce(far - near, lit(math.inf)))

    from_hub_bounds = zip_with("from_dst", "from_src", distance_difference)
    to_hub_bounds = zip_with("to_src", "to_dst", distance_difference)
    lower_bound = greatest(lit(0), array_max(from_hub_bounds), array_max(to_hub_bounds))
    hub_indices = {
        name: zeroifnull(array_position(hub_bounds, array_max(hub_bounds)) - 1).cast(
            "int"
        )
        for name, hub_bounds in (("behind", from_hub_bounds), ("ahead", to_hub_bounds))
    }
    distances = {
        "from_dst": get("from_dst", "behind"),
        "to_dst": get("to_dst", "ahead"),
    }
    unresolved_pairs = bounds.filter(
        lower_bound < coalesce("best_cost", lit(math.inf))
    ).withColumns(hub_indices)
    return unresolved_pairs.withColumns(distances).select(
        *_RESULT_COLUMNS, *hub_indices, *distances
    )


def _searches(pairs: DataFrame) -> DataFrame:
    """Group pairs into one search per origin and bounding hubs, using their loosest limits.

    Each limit expresses a pair's bound as a pruning threshold for intermediate vertices. A vertex
    reachable from the `behind` hub cannot lead to a destination that the hub cannot reach.
    """
    best_cost = col("best_cost")
    limits = {
        "best_cost": best_cost,
        "behind_limit": when(isnull("from_dst"), -math.inf).otherwise(
            best_cost - col("from_dst")
        ),
        "ahead_limit": best_cost + col("to_dst"),
    }
    max_limits = [
        when(F.count(limit) == F.count("*"), F.max(limit)).alias(name)
        for name, limit in limits.items()
    ]
    return (
        pairs.withColumnRenamed("src", "origin").groupBy(*_SEARCH_KEYS).agg(*max_limits)
    )


def _search_excluding_hubs(
    scratch: ScratchSpace, hubs: HubCosts, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return pair costs over paths that avoid the hubs, and `origin, id, cost` of visited vertices.

    Searches start with a small step limit. Unfinished searches restart with bounds tightened by the
    paths found so far. A batch that exceeds the blocks' capacity is split in half and retried.
    """
    pending = [(pairs, CONVERGENCE_CHECKPOINT_INTERVAL)]
    pair_costs = []
    local_costs = []
    while pending:
        batch, max_steps = pending.pop()
        searches = scratch.store(
            with_running_total(_searches(batch), _SEARCH_KEYS, lit(1), "search")
        )
        reached, is_over_capacity = hubs.search_around(searches, max_steps)
        search_ids = searches.rows.select(*_SEARCH_KEYS, "search")
        keyed_pairs = skew_join(
            batch,
            search_ids.withColumnRenamed("origin", "src"),
            ["src", *_SEARCH_KEYS[1:]],
        )
        dst_costs = reached.rows.select("search", col("id").alias("dst"), "cost")
        pairs_with_costs = scratch.store(
            keyed_pairs.join(dst_costs, ["search", "dst"], "left")
        ).rows
        pair_costs.append(
            pairs_with_costs.select(*_ENDPOINT_COLUMNS, "cost").toDF(*_RESULT_COLUMNS)
        )

        active_searches = reached.rows.filter(ACTIVE_COLUMN).select("search").distinct()
        completed = skew_join(
            reached.rows,
            search_ids.join(active_searches, "search", "left_anti"),
            "search",
        )
        local_costs.append(completed.select("origin", "id", "cost"))
        if reached.metrics["active"]:
            remaining = skew_join(
                pairs_with_costs, active_searches, "search", "left_semi"
            )
            remaining = scratch.store(
                remaining.withColumn("best_cost", least("best_cost", "cost"))
            ).rows
            if is_over_capacity:
                halves = (
                    remaining.filter(col("search") % 2 == parity) for parity in (0, 1)
                )
                pending += [(half.select(*pairs.columns), max_steps) for half in halves]
            else:
                pending.append(
                    (remaining.select(*pairs.columns), max_steps * _EXTRA_STEPS)
                )
    return union_all(pair_costs), union_all(local_costs)
