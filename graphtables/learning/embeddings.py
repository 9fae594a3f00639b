"""Low-dimensional embeddings in which nearby vertices have high cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from graphtables.functions.scalars import deterministic_sum, sum_of
from graphtables.graph import Graph
from graphtables.operators.structure import get_endpoint_ids, undirected_edges
from graphtables.plans.layout import EdgeLayout, is_anchor, destination_key
from graphtables.plans.loops import run_iterations
from graphtables.plans.scratch import ScratchSpace

# Retaining part of a vertex's own vector prevents oscillation between adjacent vertices.
_SELF_WEIGHT = 0.5


def embed_vertices(
    graph: Graph, dimensions: int = 16, max_iter: int = 5, seed: int = 0
) -> DataFrame:
    """Return `id, embedding` with a unit vector per non-isolated vertex, ignoring edge direction.

    Vectors are initialised from id hashes. Each iteration replaces a vector with the normalised
    weighted sum of itself and its neighbours' vectors, a projected gradient step on total neighbour
    similarity (Rychalska et al., "Cleora", 2021). Each neighbour is weighted by 1 / sqrt(degree),
    so hubs do not dominate. Too many iterations oversmooth the community structure.
    """
    if dimensions < 1 or max_iter < 1:
        raise ValueError("dimensions and max_iter must be at least 1")
    axes = [f"axis_{i}" for i in range(dimensions)]
    initial_cols = {
        axis: xxhash64("id", lit(seed), lit(axis)) / 2.0**63 for axis in axes
    }
    weight = when(is_anchor(), _SELF_WEIGHT).otherwise(sqrt("share"))
    weighted_sums = [
        deterministic_sum(col(axis) * col("pull")).alias(axis) for axis in axes
    ]
    l2_norm = sqrt(sum_of(col(axis) * col(axis) for axis in axes))
    # A zero sum cannot be normalised, so fall back to the unit vector with equal components.
    fallback = lit(dimensions**-0.5)
    normalized_cols = [
        coalesce(try_divide(axis, "length"), fallback).alias(axis) for axis in axes
    ]
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(undirected_edges(graph).withColumn("share", lit(1.0)))
        layout = EdgeLayout(
            scratch, edges, get_endpoint_ids(edges.rows), normalize=["share"]
        )

        def smooth(vectors: DataFrame) -> DataFrame:
            summed = (
                layout.send(vectors)
                .withColumn("pull", weight)
                .groupBy(destination_key())
                .agg(*weighted_sums)
            )
            return summed.withColumn("length", l2_norm).select("id", *normalized_cols)

        initial_vectors = layout.ids.withColumns(initial_cols)
        vectors = scratch.keep(
            run_iterations(scratch, initial_vectors, smooth, max_iter)
        )
    return vectors.select("id", array(*axes).alias("embedding"))
