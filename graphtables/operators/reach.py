"""Per-vertex reachability within a cost budget.

Vertices are grouped into tiers by degree, and a search stops at any higher-tier vertex, called a
gateway. Downstream vertices are taken from the gateway's own search. They are counted from the top
tier down, once for all origins that share the same gateways and costs down to that tier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from graphtables.functions.scalars import digest
from graphtables.graph import Graph
from graphtables.operators.paths import (
    cost_type,
    is_valid_weight,
    store_min_weight_edges,
)
from graphtables.operators.relaxation import Relaxation
from graphtables.operators.structure import both_ways
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.loops import ACTIVE_COLUMN, run_until_groups_converged
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, union_all

HUB_DEGREE_THRESHOLD = 12

# Ratio between the maximum degrees of consecutive tiers.
_TIER_RATIO = 4.0


def reach_within_budget(
    graph: Graph,
    budget: float,
    weight: str = "weight",
    hub_above: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return `id, reached, total_cost`: the count and cost sum of other vertices within `budget`.

    `hub_above` is the maximum degree of the lowest tier, counting only edges within the budget.
    It affects performance but not the result.
    """
    pruned_graph = graph.where_edges((col(weight) <= budget) | ~is_valid_weight(weight))
    next_cost = col("cost") + col("weight")
    with ScratchSpace(graph.spark) as scratch:
        edges = store_min_weight_edges(scratch, pruned_graph, weight)
        degrees = both_ways(edges.rows).groupBy(col("src").alias("id")).count()
        degree_ratio = greatest(col("count") / max(hub_above, 1), lit(1))
        tiers = graph.ids().join(degrees, "id", "left")
        tiers = tiers.select("id", ceil(log(_TIER_RATIO, degree_ratio)).alias("tier"))
        tiers = scratch.store(tiers, occupied=collect_set("tier"))

        tiered_edges = edges.derive(
            lambda df: skew_join(df, tiers.rows.toDF("src", "from"), "src")
        )
        layout = EdgeLayout(scratch, tiered_edges, tiers.rows, pinned=False)
        can_expand = (next_cost <= budget) & (col("from") <= col("tier"))
        search = Relaxation(
            layout, {"cost": next_cost}, keys=["origin", "tier"], where=can_expand
        )
        zero = lit(0).cast(cost_type(edges.rows))
        seeds = tiers.rows.withColumns(
            {"origin": col("id"), "cost": zero, ACTIVE_COLUMN: lit(True)}
        )
        reached = run_until_groups_converged(scratch, seeds, search.step, ["origin"])
        totals = _totals(
            scratch,
            reached,
            _find_gateway_hubs(scratch, reached, tiers, budget),
            budget,
        )
        totals = scratch.result(totals.toDF("id", "reached", "total_cost"))
    return totals.withColumn("reached", col("reached") - 1)


def _find_gateway_hubs(
    scratch: ScratchSpace, reached: DataFrame, tiers: MaterializedTable, budget: float
) -> DataFrame:
    """Return each origin's direct and transitive gateways as `origin, hub, level, spent`."""
    hubs = tiers.rows.toDF("id", "level").filter(col("level") > 0)
    reached_hubs = skew_join(reached, hubs, "id").filter(col("level") > col("tier"))
    reached_hubs = reached_hubs.select(
        "origin", col("id").alias("hub"), "level", col("cost").alias("spent")
    )
    gateways = direct = scratch.store(reached_hubs).rows
    for level in sorted(set(tiers.metrics["occupied"]) - {0})[:-1]:
        tier_gateways = gateways.filter(col("level") == level)
        transitive = skew_join(
            tier_gateways, direct.toDF("hub", "next", "next_level", "more"), "hub"
        )
        transitive = transitive.select(
            "origin", "next", "next_level", col("spent") + col("more")
        )
        candidates = gateways.union(transitive).filter(col("spent") <= budget)
        min_costs = candidates.groupBy("origin", "hub", "level").agg(
            F.min("spent").alias("spent")
        )
        gateways = scratch.store(min_costs).rows
    return gateways


def _totals(
    scratch: ScratchSpace, reached: DataFrame, gateways: DataFrame, budget: float
) -> DataFrame:
    """Sum the per-tier deltas in vertex count and cost for each origin.

    `access` is a hash of all gateways from the top tier down to a given tier, and `above` lists
    the `access` hashes that end at higher tiers.
    """

    def hash_gateways(min_level: Column) -> Column:
        return digest(
            F.filter("gateways", lambda gateway: gateway["level"] >= min_level)
        )

    sorted_gateways = sort_array(
        collect_list(struct("level", "hub", "spent")), asc=False
    )
    gateway_lists = gateways.groupBy("origin").agg(sorted_gateways.alias("gateways"))
    gateway_lists = gateway_lists.withColumn("levels", array_distinct("gateways.level"))
    gateway_lists = scratch.store(
        gateway_lists.withColumn("above", transform("levels", hash_gateways))
    ).rows

    access_keys = gateway_lists.select(
        "*", posexplode("above").alias("place", "access")
    )
    tier_gateways = F.filter(
        "gateways", lambda gateway: gateway["level"] == get("levels", "place")
    )
    gateway_sets = access_keys.select(
        "access", F.slice("above", 1, "place"), tier_gateways
    )
    gateway_sets = gateway_sets.toDF("access", "above", "lowest").dropDuplicates(
        ["access"]
    )
    hub_costs = reached.select(col("origin").alias("hub"), "id", "cost")
    cost_via_hub = col("spent") + col("cost")
    access_costs = scratch.store(
        skew_join(
            hub_costs, gateway_sets.select("access", "above", inline("lowest")), "hub"
        )
        .filter(cost_via_hub <= budget)
        .groupBy("access", "above", "id")
        .agg(F.min(cost_via_hub).alias("cost"))
    ).rows
    access_deltas = _compute_reach_deltas(access_costs, "access", access_costs)
    origin_deltas = _compute_reach_deltas(
        skew_join(reached, gateway_lists, "origin", "left"), "origin", access_costs
    )
    deltas = [
        skew_join(access_keys.select("origin", "access"), access_deltas, "access"),
        origin_deltas,
    ]
    return union_all(deltas).groupBy("origin").agg(F.sum("n"), F.sum("sum"))


def _compute_reach_deltas(
    costs: DataFrame, group_key: str, access_costs: DataFrame
) -> DataFrame:
    """Return each group's change in vertex count (`n`) and cost (`sum`) from the tiers `above`."""
    exploded = costs.select(
        group_key, "id", "cost", explode_outer("above").alias("higher")
    )
    higher_tier_costs = access_costs.select("access", "id", "cost").toDF(
        "higher", "id", "before"
    )
    joined = skew_join(exploded, higher_tier_costs, ["higher", "id"], "left")
    joined = joined.groupBy(group_key, "id", "cost").agg(
        F.min("before").alias("before")
    )
    cost_delta = least("cost", "before") - zeroifnull("before")
    is_new = col("before").isNull()
    return joined.groupBy(group_key).agg(
        count_if(is_new).alias("n"), F.sum(cost_delta).alias("sum")
    )
