"""Aggregate values along root-to-vertex paths by pointer jumping, in far fewer rounds than hops."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from graphtables.operators.relaxation import Relaxation
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join

# (upstream segment value, downstream segment value) -> value of the combined segment.
Join = Callable[[Column, Column], Column]

# Each round jumps three times against the same lookup table, quadrupling the segment length.
_JUMPS_PER_ROUND = 3


def fold_paths(
    scratch: ScratchSpace, links: MaterializedTable, combine: Join, longest: int
) -> DataFrame:
    """Return `id, value` with the minimum value over all paths from a root to each vertex.

    `links` has columns `id, parent, value`, with a null parent for roots. It must be acyclic, with
    at most `longest` links in any path. `combine` must be associative and order-preserving.

    Each link represents a path segment. It is merged with its parent's segment once the parent has
    only one left, so segments double in length (Wyllie, 1979) without growing in number. A vertex's
    alternative segments are merged when they reach the same ancestor. If they stay separate across
    many levels, as in a grid, the remaining levels are processed one at a time.
    """
    is_unresolved = col("parent").isNotNull()
    rounds = [links]
    for _ in range(2 * math.ceil(math.log(longest + 2, _JUMPS_PER_ROUND + 1)) + 1):
        segments = rounds[-1].rows.filter(is_unresolved)
        known_segments = rounds[-1].rows
        if len(rounds) > 1:
            resolved = scratch.read_all(rounds[:-1]).filter(~is_unresolved)
            parents = segments.select(col("parent").alias("id")).distinct()
            known_segments = known_segments.unionByName(
                resolved.join(parents, "id", "left_semi")
            )
        parent_segments = _sole_stretches(known_segments)
        for _ in range(_JUMPS_PER_ROUND):
            segments = _jump_pointers(segments, parent_segments, combine)
        rounds.append(scratch.store(segments, open=count("parent")))
        if not rounds[-1].metrics["open"]:
            return _min_value_per_vertex(
                scratch.read_all(rounds).filter(~is_unresolved)
            )
    remaining_edges = rounds[-1].derive(
        lambda df: df.filter(is_unresolved).toDF("dst", "src", "stretch")
    )
    layout = EdgeLayout(scratch, remaining_edges, links.rows.select("id").distinct())
    relaxation = Relaxation(layout, {"value": combine(col("value"), col("stretch"))})
    converged = relaxation.settle(
        scratch, _min_value_per_vertex(scratch.read_all(rounds).filter(~is_unresolved))
    )
    return converged.rows.select("id", "value")


def _min_value_per_vertex(segments: DataFrame) -> DataFrame:
    return segments.groupBy("id").agg(F.min("value").alias("value"))


def _sole_stretches(segments: DataFrame) -> DataFrame:
    """Return `parent, beyond, above` for each vertex whose segments all have the same parent."""
    min_parent = F.min("parent")
    unresolved_count = count("parent")
    same_parent = (unresolved_count == 0) | (
        (unresolved_count == count("*")) & (min_parent == F.max("parent"))
    )
    merged = segments.groupBy("id").agg(
        min_parent, F.min("value"), same_parent.alias("agree")
    )
    return merged.filter("agree").drop("agree").toDF("parent", "beyond", "above")


def _jump_pointers(
    segments: DataFrame, parent_segments: DataFrame, combine: Join
) -> DataFrame:
    is_unmatched = col("above").isNull()
    value = col("value")
    return skew_join(segments, parent_segments, "parent", "left").select(
        "id",
        when(is_unmatched, col("parent")).otherwise(col("beyond")).alias("parent"),
        when(is_unmatched, value)
        .otherwise(combine(col("above"), value))
        .alias("value"),
    )
