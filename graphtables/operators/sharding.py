"""Balanced graph partitioning into size-bounded shards with a small edge cut.

Vertices are clustered hierarchically, each cluster merging with the neighbour that gives the
highest modularity gain. Sorting by that hierarchy gives a linear embedding in which every cluster
is contiguous, which is split into equal ranges (Aydin, Bateni and Mirrokni, 2016). Small clusters
and single vertices are then reassigned to the shard they share the most edges with, subject to its
capacity. The algorithm is deterministic.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from graphtables.functions.scalars import total
from graphtables.graph import Graph
from graphtables.operators.spanning import resolve_merge_roots
from graphtables.operators.structure import both_ways, triplets
from graphtables.plans.mirrors import ReplicatedVertexView, can_mirror
from graphtables.plans.partitioning import get_task_rows
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, with_running_total

NUM_SHARDS = 8
IMBALANCE_TOLERANCE = Fraction(1, 10)

# Number of finest hierarchy levels to refine, ending with individual vertices.
_REFINED_LEVELS = 3

# Maps a vertex DataFrame to the triplets of the weighted edges between those vertices.
TripletBuilder = Callable[[DataFrame], DataFrame]


def assign_shards(
    graph: Graph,
    num_shards: int = NUM_SHARDS,
    tolerance: Fraction = IMBALANCE_TOLERANCE,
) -> DataFrame:
    """Return `id, shard` for every vertex, with shards numbered from 0.

    No shard exceeds `1 + tolerance` times the average shard size, rounded up. Every edge row has
    weight 1, regardless of its direction or properties.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(f"cannot make {num_shards} shards with a slack of {tolerance}")
    with ScratchSpace(graph.spark) as scratch:
        ids = scratch.store(graph.ids())
        weighted_edges = graph.edges.select("src", "dst", lit(1).alias("ties"))
        triplet_builder = _cache_edges_for_joins(
            scratch, ids.rows, scratch.store(_merged(weighted_edges))
        )
        assignments = _cluster_vertices(
            scratch, ids.rows, triplet_builder, ids.count / num_shards
        )
        levels = assignments.columns
        ordered = with_running_total(assignments, levels, lit(1), "place")
        shard = expr(f"int((place - 1) * {num_shards} div {max(ids.count, 1)})").alias(
            "shard"
        )
        assignments = scratch.store(
            ordered.select(*levels[-_REFINED_LEVELS:], shard)
        ).rows

        capacity = math.ceil((1 + tolerance) * ids.count / num_shards)
        refined_levels, affinity = levels[-_REFINED_LEVELS:], None
        for level, next_level in zip(
            refined_levels, [*refined_levels[1:], None], strict=True
        ):
            affinity = affinity or _compute_shard_affinity(
                scratch, assignments, triplet_builder, level
            )
            shard_sizes = dict(assignments.groupBy("shard").count().collect())
            remaining_capacity = [
                capacity - shard_sizes.get(shard_id, 0)
                for shard_id in range(num_shards)
            ]
            reassigned = _reassign_clusters(
                assignments, affinity.rows, level, remaining_capacity
            )
            reassigned = scratch.store(
                reassigned.drop(level) if next_level else reassigned
            ).rows
            new_affinity = _compute_shard_affinity(
                scratch, reassigned, triplet_builder, next_level
            )
            # Moving adjacent clusters simultaneously can cancel out their gains.
            improves_cut = new_affinity.metrics["cut"] < affinity.metrics["cut"]
            assignments, affinity = (
                (reassigned, new_affinity) if improves_cut else (assignments, None)
            )
        return scratch.result(assignments.select("id", "shard"))


def with_shard_assignments(graph: Graph, assignments: DataFrame) -> Graph:
    """Add a `shard` column to vertices and edges, assigning each edge to its source's shard.

    Edges also get a `dst_shard` column. Orphan edges are dropped.
    """
    edges = skew_join(graph.edges, assignments.toDF("dst", "dst_shard"), "dst")
    edges = skew_join(edges, assignments.toDF("src", "shard"), "src")
    edges = edges.select(*graph.edges.columns, "dst_shard", "shard")
    return Graph(graph.vertices.join(assignments, "id"), edges, ends_known=True)


def count_cut_edges(graph: Graph) -> DataFrame:
    """Return `id, shard, out_degree, cut_edges` for a graph from `with_shard_assignments`.

    A cut edge has its endpoints in different shards.
    """
    edge_counts = graph.edges.groupBy(col("src").alias("id")).agg(
        count("*").alias("out_degree"),
        count_if(col("dst_shard") != col("shard")).alias("cut_edges"),
    )
    vertex_stats = graph.vertices.select("id", "shard").join(edge_counts, "id", "left")
    return vertex_stats.fillna(0, ["out_degree", "cut_edges"])


def _merged(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    without_loops = edges.filter(col("src") != col("dst"))
    return without_loops.groupBy(*endpoints).agg(F.sum("ties").alias("ties"))


def _build_triplets(ties: DataFrame, vertices: DataFrame) -> DataFrame:
    return triplets(Graph(vertices, ties))


def _cache_edges_for_joins(
    scratch: ScratchSpace, ids: DataFrame, ties: MaterializedTable
) -> TripletBuilder:
    """Prepare edges for repeated joins. For large edge tables, only vertex rows are shuffled."""
    if ties.count <= get_task_rows(scratch.spark) or not can_mirror(ids):
        return partial(_build_triplets, ties.rows)
    vertex_view = ReplicatedVertexView(scratch, ids, ties)

    def build_replicated_triplets(vertices: DataFrame) -> DataFrame:
        vertex_view.load(vertices)
        return vertex_view.triplets()

    return build_replicated_triplets


def _cluster_vertices(
    scratch: ScratchSpace, ids: DataFrame, ties: TripletBuilder, max_cluster_size: float
) -> DataFrame:
    """Return each vertex's cluster at every level, coarsest first, followed by its `id`.

    Two clusters can merge if their edge weight exceeds that expected from their volumes, which
    increases modularity, and their combined size is at most `max_cluster_size`. The number of
    mergeable clusters at least halves at each level.
    """
    valid_edges = ties(ids.withColumn("known", lit(True))).select("edge.*")
    volumes = both_ways(valid_edges).groupBy("src").agg(lit(1), F.sum("ties"))
    volumes = scratch.store(volumes.toDF("id", "size", "volume"), total=total("volume"))
    expected_weight = (
        col("src.volume") / (volumes.metrics["total"] or 1) * col("dst.volume")
    )
    loss = (expected_weight - col("edge.ties")).alias("loss")
    tiebreaker = xxhash64("edge.src", "edge.dst").alias("lot")
    can_merge = (loss < 0) & (col("src.size") + col("dst.size") <= max_cluster_size)
    clusters, merges = volumes.rows, []
    while True:
        candidates = (
            ties(clusters)
            .filter(can_merge)
            .select("edge.src", "edge.dst", loss, tiebreaker)
        )
        merge_targets = (
            both_ways(candidates)
            .groupBy("src")
            .agg(F.min(struct("loss", "lot", "dst"))["dst"])
        )
        merge_targets = scratch.store(merge_targets.toDF("id", "root"))
        if not merge_targets.count:
            return _build_cluster_hierarchy(ids, merges)
        merged = clusters.join(
            resolve_merge_roots(scratch, merge_targets.rows), "id", "left"
        )
        merged = scratch.store(merged.withColumn("root", coalesce("root", "id"))).rows
        merges.append(merged.select("id", "root"))
        clusters = merged.groupBy("root").sum("size", "volume").toDF(*clusters.columns)
        coarse_edges = ties(merges[-1]).select("src.root", "dst.root", "edge.ties")
        ties = partial(
            _build_triplets,
            scratch.store(_merged(coarse_edges.toDF("src", "dst", "ties"))).rows,
        )


def _build_cluster_hierarchy(ids: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Join each level's `id, root` mapping, starting from the coarsest to keep most joins small."""
    level_columns = ["id", *(f"level_{index + 1}" for index in range(len(merges)))]
    hierarchy = None
    for index, roots in reversed(list(enumerate(merges))):
        roots = roots.toDF(*level_columns[index : index + 2])
        hierarchy = (
            roots
            if hierarchy is None
            else skew_join(roots, hierarchy, level_columns[index + 1])
        )
    assignments = ids if hierarchy is None else ids.join(hierarchy, "id", "left")
    return assignments.select(
        *(coalesce(name, "id").alias(name) for name in reversed(level_columns))
    )


def _compute_shard_affinity(
    scratch: ScratchSpace,
    assignments: DataFrame,
    ties: TripletBuilder,
    level: str | None,
) -> MaterializedTable:
    """Return `cluster, shard, target, pull`: edge weight from each `level` cluster to each shard.

    The `cut` metric counts the endpoints of cross-shard edges. If `level` is None, each shard is
    treated as one cluster.
    """
    src, dst = col("src"), col("dst")
    assigned_edges = ties(
        assignments.select(*dict.fromkeys(["id", level or "id", "shard"]))
    )
    assigned_edges = assigned_edges.select(src, dst, "edge.ties")
    level = level or "shard"
    boundary_edges = both_ways(assigned_edges).filter(
        (src[level] != dst[level]) | (src["shard"] != dst["shard"])
    )
    affinity = boundary_edges.groupBy(src[level], src["shard"], dst["shard"]).sum(
        "ties"
    )
    cut_weight = when(col("target") != col("shard"), col("pull"))
    return scratch.store(
        affinity.toDF("cluster", "shard", "target", "pull"), cut=total(cut_weight)
    )


def _reassign_clusters(
    assignments: DataFrame,
    affinity: DataFrame,
    level: str,
    remaining_capacity: list[int],
) -> DataFrame:
    """Move clusters to their best shard in order of gain per vertex, up to `remaining_capacity`."""
    group_keys = [level, "shard"]
    current_affinity = when(col("target") == col("shard"), col("pull"))
    gain = col("pull") - zeroifnull(
        F.max(current_affinity).over(Window.partitionBy(*group_keys))
    )
    candidates = affinity.toDF(*group_keys, "target", "pull").withColumn("gain", gain)
    candidates = candidates.join(
        assignments.groupBy(*group_keys).agg(count("*").alias("size")), group_keys
    )
    target_capacity = get(lit(remaining_capacity), "target")
    feasible = candidates.filter((col("gain") > 0) & (col("size") <= target_capacity))
    best = feasible.groupBy(*group_keys, "size").agg(
        F.max(struct("gain", "target")).alias("wish")
    )
    best = best.select(*group_keys, "size", "wish.*").withColumn(
        "rate", col("gain") / col("size")
    )
    ranked = with_running_total(
        best, [desc("rate"), *group_keys], col("size"), "taken", ["target"]
    )
    moves = ranked.filter(col("taken") <= target_capacity).select(*group_keys, "target")
    reassigned = skew_join(assignments, moves, group_keys, "left")
    return reassigned.withColumn("shard", coalesce("target", "shard")).select(
        *assignments.columns
    )
