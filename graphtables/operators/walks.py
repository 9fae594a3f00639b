"""Operators on recorded walks, given as a `stops` table of `path_id, stop_no, vertex_id`.

Rows with the same `path_id` and `stop_no` are duplicates. Stop numbers need not be consecutive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from graphtables.functions.scalars import total
from graphtables.graph import Graph
from graphtables.operators.connections import find_pair_shortest_paths
from graphtables.operators.pairs import compute_pair_costs
from graphtables.operators.structure import merge_parallel_edges
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join

INTACT = "intact"
REPAIRED = "repaired"
REJECTED = "rejected"

# A 32-bit stop number gives at most 2^16 segments of at most 2^16 stops.
_SEGMENT_BITS = 16


def walk_endpoints(stops: DataFrame) -> DataFrame:
    """Return `path_id, src, dst`: the vertices of each walk's first and last stop."""
    return stops.groupBy("path_id").agg(
        min_by("vertex_id", "stop_no").alias("src"),
        max_by("vertex_id", "stop_no").alias("dst"),
    )


def walk_legs(stops: DataFrame) -> DataFrame:
    """Return `path_id, stop_no, src, dst, is_leg` per distinct stop; a last stop starts no leg.

    A walk may be too long for one task, so it is sorted in segments. A second window over the
    first stop of each segment links that segment to the next.
    """
    # The struct distinguishes a stop with a null vertex from a missing stop.
    stop = struct("vertex_id")
    segment_keys = ["path_id", "stretch"]
    distinct_stops = stops.select("path_id", "stop_no", "vertex_id").distinct()
    distinct_stops = distinct_stops.withColumn(
        "stretch", shiftright("stop_no", _SEGMENT_BITS)
    )
    segment_window = Window.partitionBy("path_id").orderBy("stretch")
    segment_links = (
        distinct_stops.groupBy(*segment_keys)
        .agg(min_by("vertex_id", "stop_no").alias("vertex_id"))
        .select(*segment_keys, lead(stop).over(segment_window).alias("bridge"))
    )
    next_stop = lead(stop).over(Window.partitionBy(*segment_keys).orderBy("stop_no"))
    return (
        distinct_stops.join(
            segment_links.filter(col("bridge").isNotNull()), segment_keys, "left"
        )
        .withColumn("next", coalesce(next_stop, "bridge"))
        .select(
            "path_id",
            "stop_no",
            col("vertex_id").alias("src"),
            col("next.vertex_id").alias("dst"),
            col("next").isNotNull().alias("is_leg"),
        )
    )


def walk_costs(graph: Graph, stops: DataFrame, weight: str = "weight") -> DataFrame:
    """Return `path_id, src, dst, legs, broken_legs, first_broken, cost` for each walk.

    A leg costs the minimum weight of the edges between its stops, and is broken if there is none.
    `first_broken` is the stop where the first broken leg starts. A broken walk has a null cost.
    """
    min_weight_edges = merge_parallel_edges(graph, weight=F.min(weight))
    is_broken = col("is_leg") & col("weight").isNull()
    return (
        skew_join(walk_legs(stops), min_weight_edges, ["src", "dst"], "left")
        .groupBy("path_id")
        .agg(
            min_by("src", "stop_no").alias("src"),
            max_by("src", "stop_no").alias("dst"),
            count_if("is_leg").alias("legs"),
            count_if(is_broken).alias("broken_legs"),
            F.min(when(is_broken, col("stop_no"))).alias("first_broken"),
            when(count_if(is_broken) == 0, total("weight")).alias("cost"),
        )
    )


def walk_detours(graph: Graph, stops: DataFrame, weight: str = "weight") -> DataFrame:
    """Return `path_id, src, dst, cost, best_cost, detour` for each unbroken walk that has legs."""
    is_valid = (col("legs") > 0) & (col("broken_legs") == 0)
    walks = (
        walk_costs(graph, stops, weight)
        .filter(is_valid)
        .select("path_id", "src", "dst", "cost")
    )
    with_best_cost = compute_pair_costs(graph, walks, known_cost="cost", weight=weight)
    return with_best_cost.withColumn("detour", col("cost") - col("best_cost"))


def repair_walks(graph: Graph, stops: DataFrame, weight: str = "weight") -> DataFrame:
    """Repair each walk and return `path_id, status, route, inserted, reason`.

    Stops at unknown vertices are dropped. Where no edge then joins consecutive distinct vertices,
    the intermediate vertices from `find_pair_shortest_paths` are added and counted in `inserted`.
    A walk that needed neither fix is "intact", and otherwise "repaired". An unrepairable walk is
    "rejected", with a null route and the `reason` "no_stop" or "no_connection". Each group
    collects only the data for its own output row.
    """
    with ScratchSpace(graph.spark) as scratch:
        valid_stops = skew_join(stops, graph.ids("vertex_id"), "vertex_id", "left_semi")
        legs = scratch.store(walk_legs(valid_stops)).rows
        pairs = legs.filter(col("src") != col("dst")).select("src", "dst").distinct()
        gaps = scratch.store(
            pairs.join(merge_parallel_edges(graph), ["src", "dst"], "left_anti")
        ).rows
        gap_paths = gaps.join(
            find_pair_shortest_paths(graph, gaps, weight), ["src", "dst"], "left"
        )
        gap_paths = gap_paths.select("src", "dst", "path", lit(True).alias("is_gap"))

        # A gap with no path yields a null subpath, which makes the whole route null.
        subpath = when(col("is_gap"), F.slice("path", 1, array_size("path") - 1))
        subpaths = collect_list(
            struct("stop_no", subpath.otherwise(array("src")).alias("part"))
        )
        legs_by_walk = skew_join(legs, gap_paths, ["src", "dst"], "left").groupBy(
            "path_id"
        )
        routes = legs_by_walk.agg(flatten(sort_array(subpaths)["part"]), count("*"))
        stop_counts = stops.groupBy("path_id").agg(
            count_distinct("stop_no").alias("recorded")
        )
        walks = stop_counts.join(
            routes.toDF("path_id", "route", "kept"), "path_id", "left"
        )

        valid_count = col("kept")
        inserted_count = array_size("route") - col("kept")
        reason = when(valid_count.isNull(), "no_stop").when(
            isnull("route"), "no_connection"
        )
        is_intact = (valid_count == col("recorded")) & (inserted_count == 0)
        status = (
            when(isnull("route"), REJECTED).when(is_intact, INTACT).otherwise(REPAIRED)
        )
        result = walks.select("path_id", status, "route", inserted_count, reason)
        return scratch.result(
            result.toDF("path_id", "status", "route", "inserted", "reason")
        )
