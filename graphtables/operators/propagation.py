"""Propagate the maximum vertex value along directed edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct

from graphtables.graph import Graph
from graphtables.operators.relaxation import (
    HOP_COUNT_COLUMN,
    Relaxation,
    build_hop_layout,
)
from graphtables.plans.scratch import ScratchSpace


def graph_max_value(graph: Graph, column: str = "value") -> DataFrame:
    """Return one row with `max_value`, the global non-null maximum. No propagation is needed."""
    return graph.vertices.agg(F.max(column).alias("max_value"))


def propagate_max(graph: Graph, column: str = "value") -> Graph:
    """Set `column` to the largest non-null value of the vertex and all vertices that reach it.

    Long chains and cycles get shortcut edges, so they converge in a logarithmic number of steps.
    """
    seeds = graph.vertices.select("id", col(column).alias("_largest")).dropna()
    with ScratchSpace(graph.spark) as scratch:
        layout = build_hop_layout(scratch, graph)
        messages = {"_largest": col("_largest")}
        propagated = Relaxation(layout, messages, largest=True, shortcuts=True).run(
            scratch, seeds
        )
    joined = graph.vertices.join(propagated, "id", "left").withColumn(
        column, col("_largest")
    )
    return graph.map_vertices(lambda vertices: joined.select(*vertices.columns))


def find_max_value_origins(graph: Graph, column: str = "value") -> DataFrame:
    """Return each vertex's maximum upstream integer and its origin as `id, <column>, origin, hops`.

    If several vertices hold the maximum, ties are broken by fewest `hops`, then by lowest id.
    The value, `origin` and `hops` are null for vertices that no value reaches.
    """
    # Bitwise NOT reverses the order of integers without overflow, so one minimum picks the largest
    # value, the fewest hops and the lowest origin.
    initial_best = struct(
        bitwise_not(column).alias("inverted"),
        lit(0).cast("bigint").alias("hops"),
        col("id").alias("origin"),
    )
    seeds = graph.vertices.filter(col(column).isNotNull()).select(
        "id", initial_best.alias("best")
    )
    best = col("best")
    with ScratchSpace(graph.spark) as scratch:
        layout = build_hop_layout(scratch, graph)
        message = best.withField("hops", best["hops"] + col(HOP_COUNT_COLUMN))
        propagated = Relaxation(layout, {"best": message}, shortcuts=True).run(
            scratch, seeds
        )
    return (
        graph.ids()
        .join(propagated, "id", "left")
        .select(
            "id",
            bitwise_not(best["inverted"]).alias(column),
            "best.origin",
            "best.hops",
        )
    )
