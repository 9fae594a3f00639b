"""Approximate aggregations that use mergeable sketches to avoid large shuffles.

Distinct-count sketches are compact and nearly exact for the many small sets, bounded in size for
the few very large ones, and independent of row order. They ignore the empty string, which is a
valid id, so ids are hashed first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from graphtables.graph import Graph
from graphtables.operators.relaxation import build_hop_layout
from graphtables.plans.layout import own, destination_key
from graphtables.plans.scratch import ScratchSpace

# Number of intermediate groups for merging per-task sketches before the final merge.
_MERGE_GROUPS = 256


def approx_distinct_referrers(edges: DataFrame, lg_entries: int = 12) -> DataFrame:
    """Return `id, referrers`: the approximate number of distinct sources linking to each target.

    Counts up to 2^`lg_entries` are exact; above that the standard error is 1.6% by default.
    """
    non_null_edges = edges.select("src", col("dst").alias("id")).dropna()
    sketch = theta_sketch_agg(xxhash64("src"), lg_entries)
    return non_null_edges.groupBy("id").agg(
        theta_sketch_estimate(sketch).alias("referrers")
    )


def approx_heavy_targets(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Return `id, in_degree` for heavy hitters that receive at least `share` of all edges.

    Targets with less than half that share are never reported, and the in-degree error is at most a
    quarter of it. The edges are scanned once and only fixed-size frequent-item sketches are
    shuffled, regardless of target cardinality.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"share must lie in [1e-4, 1], not {share}")
    # A sketch that tracks n items has an error below 3.5 / n of the row count.
    max_tracked = math.ceil(16 / share)
    max_reported = math.ceil(2 / share)
    return (
        edges.filter(col("dst").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(dst, {max_tracked})").alias("sketch"),
            count("*").alias("edges"),
        )
        # Group by a constant so that empty input, which has no sketch to merge, yields no rows.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("edges").alias("edges"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {max_reported})")), "edges")
        .filter(col("count") >= 0.75 * share * col("edges"))
        .select(col("item").alias("id"), col("count").alias("in_degree"))
    )


def approx_percentiles(
    rows: DataFrame, column: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return `percentile, threshold` for the approximate percentiles of `column`.

    Each threshold is a value from the column, with a relative rank error of at most 1 / `accuracy`.
    """
    thresholds = percentile_approx(column, [p / 100 for p in percentiles], accuracy)
    return (
        rows.agg(thresholds.alias("thresholds"))
        .select(
            posexplode(lit(list(percentiles))).alias("index", "percentile"),
            "thresholds",
        )
        .select("percentile", get("thresholds", "index").alias("threshold"))
    )


def approx_reach_sizes(
    graph: Graph, max_hops: int = 3, lg_registers: int = 9
) -> DataFrame:
    """Return `id, within_1, ...`: the approximate number of vertices reachable within n hops.

    Counts include the vertex itself. Each vertex merges the HyperLogLog sketches of its successors
    once per hop (Boldi, Rosa and Vigna, "HyperANF", 2011), so a hub costs one sketch per edge and
    its neighbourhood is never materialized. The standard error is 4.6% by default.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    # Union the sketch with itself to make the estimate independent of insertion order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    state = graph.ids()
    sketch = hll_sketch_agg(xxhash64("src"), lg_registers)
    size_columns = []
    with ScratchSpace(graph.spark) as scratch:
        reversed_layout = build_hop_layout(scratch, graph.reversed())
        for hops in range(1, max_hops + 1):
            aggregates = [
                sketch.alias("sketch"),
                *(own(name).alias(name) for name in size_columns),
            ]
            state = (
                reversed_layout.send(state).groupBy(destination_key()).agg(*aggregates)
            )
            state = state.withColumn(
                f"within_{hops}", greatest(estimate, lit(1), *size_columns)
            )
            size_columns.append(f"within_{hops}")
            sketch = hll_union_agg("sketch")
        return scratch.result(state.drop("sketch"))
