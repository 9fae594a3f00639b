"""Multi-source searches from landmark vertices.

`landmarks` is a DataFrame with an `id` column; ids not in the graph are ignored. All landmarks
share the same iterations over the same edges, so ten landmarks take no more passes than one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, zeroifnull

from graphtables.graph import Graph, reverse
from graphtables.operators.paths import build_cost_layout, zero_cost
from graphtables.operators.relaxation import Relaxation
from graphtables.operators.structure import simple_edges
from graphtables.plans.layout import EdgeLayout, own, destination_key
from graphtables.plans.loops import ACTIVE_COLUMN, run_until_converged
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import union_all


def landmark_seeds(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return `landmark, id`, both set to the landmark's id, for each landmark in the graph."""
    valid_landmarks = graph.ids().join(
        landmarks.select("id").distinct(), "id", "left_semi"
    )
    return valid_landmarks.select(col("id").alias("landmark"), "id")


def landmark_costs(
    graph: Graph, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return `landmark, id, cost` for each landmark and every vertex it reaches, itself included."""
    seeds = landmark_seeds(graph, landmarks).withColumn(
        "cost", zero_cost(graph, weight)
    )
    candidates = {"cost": col("cost") + col("weight")}
    with ScratchSpace(graph.spark) as scratch:
        layout = build_cost_layout(scratch, graph, weight)
        return Relaxation(layout, candidates, keys=["landmark"], shortcuts=True).run(
            scratch, seeds
        )


def nearest_landmark(
    graph: Graph, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return `id, landmark, cost` with the landmark that reaches each vertex at the lowest cost.

    Ties are broken by the smallest landmark id. The state has one row per vertex, regardless of
    the number of landmarks.
    """
    initial_best = struct(zero_cost(graph, weight).alias("cost"), "landmark")
    candidate = struct(
        (col("best.cost") + col("weight")).alias("cost"), "best.landmark"
    )
    seeds = landmark_seeds(graph, landmarks).select("id", initial_best.alias("best"))
    with ScratchSpace(graph.spark) as scratch:
        layout = build_cost_layout(scratch, graph, weight)
        reached = Relaxation(layout, {"best": candidate}, shortcuts=True).run(
            scratch, seeds
        )
    return (
        graph.ids()
        .join(reached, "id", "left")
        .select("id", "best.landmark", "best.cost")
    )


def landmark_betweenness(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return `id, betweenness`: betweenness centrality over shortest paths from the landmarks.

    Uses Brandes' algorithm (2001) with the landmarks as sources: a forward pass counts shortest
    paths level by level, then a backward pass accumulates dependencies. Weights are ignored.
    """
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(simple_edges(graph))
        forward_layout = EdgeLayout(scratch, edges, graph.ids())
        path_counts = _count_shortest_paths(
            scratch, forward_layout, landmark_seeds(graph, landmarks)
        )
        reverse_layout = EdgeLayout(scratch, edges.derive(reverse))
        dependencies = _accumulate_dependencies(scratch, reverse_layout, path_counts)
    contributions = union_all(
        [*dependencies, graph.ids().withColumn("share", lit(0.0))]
    )
    return contributions.groupBy("id").agg(F.sum("share").alias("betweenness"))


def _count_shortest_paths(
    scratch: ScratchSpace, layout: EdgeLayout, seeds: DataFrame
) -> MaterializedTable:
    """Compute each reached vertex's `depth` and number of shortest `paths`, per landmark."""
    aggregations = [
        coalesce(own("depth"), F.min("depth") + 1).alias("depth"),
        coalesce(own("paths"), F.sum("paths")).alias("paths"),
        own("depth").isNull().alias(ACTIVE_COLUMN),
    ]

    def expand_frontier(state: DataFrame) -> DataFrame:
        return (
            layout.send(state, col(ACTIVE_COLUMN))
            .groupBy("landmark", destination_key())
            .agg(*aggregations)
        )

    initial_state = seeds.withColumns(
        {"depth": lit(0), "paths": lit(1.0), ACTIVE_COLUMN: lit(True)}
    )
    return run_until_converged(
        scratch, initial_state, expand_frontier, deepest=zeroifnull(F.max("depth"))
    )


def _accumulate_dependencies(
    scratch: ScratchSpace, reverse_layout: EdgeLayout, path_counts: MaterializedTable
) -> list[DataFrame]:
    """Return per-landmark dependencies as `id, share`, with one DataFrame per BFS level.

    Accumulation runs backward from the deepest level and excludes the landmarks' own level.
    `onward` is a vertex's dependency divided by the number of shortest paths to it.
    """
    join_keys = ["landmark", "id"]
    path_count = col("paths")
    dependency_per_path = col("onward")
    max_depth = path_counts.metrics["deepest"]
    level = path_counts.rows.filter(col("depth") == max_depth).withColumn(
        "onward", lit(0.0)
    )
    dependencies = []
    for depth in range(max_depth - 1, 0, -1):
        messages = reverse_layout.send(level).groupBy("landmark", destination_key())
        messages = messages.agg(
            F.sum(1 / path_count + dependency_per_path).alias("onward")
        )
        level = path_counts.rows.filter(col("depth") == depth).join(
            messages, join_keys, "left"
        )
        level = scratch.result(
            level.select(
                *join_keys, path_count, zeroifnull(dependency_per_path).alias("onward")
            )
        )
        dependencies.append(
            level.select("id", (path_count * dependency_per_path).alias("share"))
        )
    return dependencies
