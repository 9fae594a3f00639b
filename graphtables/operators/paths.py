"""Single-source shortest paths and costs using frontier-based Bellman-Ford.

Costs are `bigint` for integer weights and `double` otherwise; null means unreachable.
A null, NaN or negative weight raises `ValueError`: remove such edges first with
`drop_invalid_weight_edges`. If omitted, `source` defaults to the smallest vertex id.

Long chains are traversed using shortcut edges. These sum weights in a different order, which can
affect the last digits of a floating-point cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnan,
    lit,
    struct,
    try_add,
    try_element_at,
    try_multiply,
    when,
)
from pyspark.sql.types import IntegralType

from graphtables.functions.scalars import total
from graphtables.graph import Graph, VertexId, require_columns
from graphtables.operators.doubling import fold_paths
from graphtables.operators.relaxation import HOP_COUNT_COLUMN, Relaxation, single_hop
from graphtables.operators.structure import (
    both_ways,
    get_min_vertex_id,
    merge_parallel_edges,
    require_vertex,
)
from graphtables.plans.layout import EdgeLayout, is_anchor
from graphtables.plans.loops import ACTIVE_COLUMN
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, union_all


def is_valid_weight(weight: str = "weight") -> Column:
    """Return a predicate that is true when the weight is not null, NaN or negative."""
    return col(weight).isNotNull() & ~isnan(weight) & (col(weight) >= 0)


def drop_invalid_weight_edges(graph: Graph, weight: str = "weight") -> Graph:
    """Return the graph without edges whose weight is null, NaN or negative."""
    return graph.where_edges(is_valid_weight(weight))


def cost_type(edges: DataFrame, weight: str = "weight") -> str:
    """Return the Spark SQL type used for sums of the weight column."""
    require_columns(edges, [weight], "the edge table")
    return (
        "bigint"
        if isinstance(edges.schema[weight].dataType, IntegralType)
        else "double"
    )


def store_min_weight_edges(
    scratch: ScratchSpace, graph: Graph, weight: str = "weight", **properties: Column
) -> MaterializedTable:
    """Materialize `src, dst, weight` with the minimum weight per pair, validating all weights.

    `properties` maps additional columns to aggregations. The `total` metric is the sum of weights.
    """
    cost = col(weight).cast(cost_type(graph.edges, weight))
    min_weight = F.min(when(is_valid_weight(weight), cost).otherwise(-1))
    edges = scratch.store(
        merge_parallel_edges(graph, weight=min_weight, **properties),
        unusable=count_if(col("weight") < 0),
        total=total(col("weight").cast("double")),
    )
    if edges.metrics["unusable"]:
        raise ValueError(f"some edges have a null, NaN or negative {weight}")
    return edges


def build_cost_layout(
    scratch: ScratchSpace,
    graph: Graph,
    weight: str = "weight",
    derived_columns: Sequence[Column] = (),
) -> EdgeLayout:
    """Build a minimum-weight edge layout with `weight`, `HOP_COUNT_COLUMN` and `derived_columns`."""
    extra_columns = [single_hop(), *derived_columns]
    if graph.saved_layout and graph.prepared.weight == weight:
        return graph.saved_layout.pinned(scratch, "weight", *extra_columns)
    edges = store_min_weight_edges(scratch, graph, weight)
    return EdgeLayout(
        scratch, edges.derive(lambda df: df.select("*", *extra_columns)), graph.ids()
    )


def resolve_source(graph: Graph, source: VertexId | None) -> VertexId | None:
    """Validate and return `source`, defaulting to the smallest vertex id."""
    if source is None:
        return get_min_vertex_id(graph)
    require_vertex(graph, source)
    return source


def build_seed_state(
    graph: Graph, source: VertexId | None, **state_columns: Column
) -> DataFrame:
    """Build the initial search state: one active row, or no rows if `source` is None."""
    base_df = graph.spark.range(0 if source is None else 1, numPartitions=1)
    seed = base_df.select(graph.id_literal(source).alias("id"))
    return seed.withColumns({**state_columns, ACTIVE_COLUMN: lit(True)})


def zero_cost(graph: Graph, weight: str = "weight") -> Column:
    """Return a zero literal of the graph's cost type."""
    return lit(0).cast(cost_type(graph.edges, weight))


def build_cost_relaxation(
    scratch: ScratchSpace, graph: Graph, weight: str = "weight"
) -> Relaxation:
    """Build the edge relaxation that minimizes the `cost` state column."""
    layout = build_cost_layout(scratch, graph, weight)
    return Relaxation(layout, {"cost": col("cost") + col("weight")}, shortcuts=True)


def shortest_costs(
    graph: Graph, source: VertexId | None = None, weight: str = "weight"
) -> DataFrame:
    """Return `id, cost` with the shortest-path cost from the source to every vertex."""
    seed = build_seed_state(
        graph, resolve_source(graph, source), cost=zero_cost(graph, weight)
    )
    with ScratchSpace(graph.spark) as scratch:
        reached = build_cost_relaxation(scratch, graph, weight).run(scratch, seed)
    return graph.ids().join(reached, "id", "left")


def shortest_paths(
    graph: Graph,
    source: VertexId | None = None,
    weight: str = "weight",
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return `id, cost, hops, path` for every vertex; `path` lists ids, including both endpoints.

    Paths are ranked by cost, then hop count, then id sequence, so the result does not depend on row
    order and zero-weight cycles cannot cause infinite loops. Unreachable vertices have null cost
    and hops and an empty path.

    The search tracks one number per vertex. Paths are reconstructed afterwards by pointer jumping
    along tight edges. Passing `labels` (`id, label`) adds a `labels` column: each vertex's label is
    looked up once and propagated along the paths with its id.
    """
    seed = build_seed_state(graph, resolve_source(graph, source))
    with ScratchSpace(graph.spark) as scratch:
        costs, parents = _find_shortest_path_parents(
            scratch, build_cost_layout(scratch, graph, weight), seed
        )
        path_vertices, array_columns = union_all([parents, seed.select("id")]), {
            "path": "id"
        }
        if labels is not None:
            label_lookup = labels.select(col("id").cast(graph.id_type), "label")
            path_vertices, array_columns["labels"] = (
                skew_join(path_vertices, label_lookup, "id", "left"),
                "label",
            )

        def concat_paths(prefix: Column, suffix: Column) -> Column:
            return struct(
                *(
                    concat(prefix[name], suffix[name]).alias(name)
                    for name in array_columns
                )
            )

        initial_value = struct(
            *(array(column).alias(name) for name, column in array_columns.items())
        ).alias("value")
        links = scratch.store(
            path_vertices.select("id", "parent", initial_value, "hops"),
            longest=F.max("hops"),
        )
        max_hops, links = links.metrics["longest"] or 0, links.derive(
            lambda df: df.drop("hops")
        )
        reached = scratch.result(
            fold_paths(scratch, links, concat_paths, max_hops).join(costs, "id")
        )
    hops = (array_size("value.path") - 1).cast("bigint").alias("hops")
    output_arrays = (
        coalesce(f"value.{name}", array()).alias(name) for name in array_columns
    )
    return (
        graph.ids()
        .join(reached, "id", "left")
        .select("id", "cost", hops, *output_arrays)
    )


def initial_cost_and_hops(graph: Graph, weight: str = "weight") -> Column:
    """Return the `cost, hops` struct for the empty path."""
    return struct(
        zero_cost(graph, weight).alias("cost"), lit(0).cast("bigint").alias("hops")
    )


def next_cost_and_hops() -> Column:
    """Return the candidate `cost, hops` struct from extending the `best` path by one edge."""
    cost = col("best.cost") + col("weight")
    hops = col("best.hops") + col(HOP_COUNT_COLUMN)
    return struct(cost.alias("cost"), hops.alias("hops"))


def _find_shortest_path_parents(
    scratch: ScratchSpace, layout: EdgeLayout, seed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `id, cost` for reached vertices and `id, parent, hops` for edges on shortest paths.

    If cost and hops can be packed into one integer, a single search orders by both. Otherwise a
    second search counts hops along the edges of minimum-cost paths.
    """
    data_type = cost_type(layout.edges.rows)
    scale = layout.edges.count + 1
    if data_type == "bigint" and (layout.edges.metrics["total"] + 1) * scale < 2**62:
        packed_length = try_add(try_multiply("weight", lit(scale)), HOP_COUNT_COLUMN)
        reached, tight_edges = _find_tight_edges(scratch, layout, seed, packed_length)
        cost = expr(f"measure div {scale}")
        hops = col("measure") % scale
    else:
        reached, tight_edges = _find_tight_edges(
            scratch, layout, seed, col("weight"), data_type
        )
        min_cost_edges = scratch.store(tight_edges.select("src", "dst", single_hop()))
        _, tight_edges = _find_tight_edges(
            scratch,
            EdgeLayout(scratch, min_cost_edges, reached),
            seed,
            col(HOP_COUNT_COLUMN),
        )
        cost = hops = col("measure")
    parents = tight_edges.select("dst", "src", hops).toDF("id", "parent", "hops")
    return reached.select("id", cost.alias("cost")), parents


def _find_tight_edges(
    scratch: ScratchSpace,
    layout: EdgeLayout,
    seed: DataFrame,
    length: Column,
    data_type: str = "bigint",
) -> tuple[DataFrame, DataFrame]:
    """Return each vertex's minimum total `length` as `measure`, and the edges that attain it."""
    # An overflowing sum cannot be the minimum. Shortcuts would change floating-point rounding.
    candidate = try_add("measure", length)
    relaxation = Relaxation(
        layout, {"measure": candidate}, shortcuts=data_type == "bigint"
    )
    converged = relaxation.settle(
        scratch, seed.withColumn("measure", lit(0).cast(data_type))
    )
    reached = converged.rows.select("id", "measure")
    candidates = (
        layout.send(reached)
        .filter(~is_anchor())
        .select("src", "dst", candidate.alias("measure"))
    )
    dst_distances = reached.withColumnRenamed("id", "dst")
    return reached, skew_join(
        candidates, dst_distances, ["dst", "measure"], "left_semi"
    )


def count_paths_per_vertex(paths: DataFrame) -> DataFrame:
    """Return each reached vertex's `parent` and the number of paths containing it (`routes`).

    `paths` is the output of `shortest_paths`.
    """
    reached = paths.filter(col("cost").isNotNull())
    parents = reached.select("id", try_element_at("path", lit(-2)).alias("parent"))
    path_vertices = reached.select(explode("path").alias("id"))
    return parents.join(
        path_vertices.groupBy("id").agg(count("*").alias("routes")), "id"
    )


def compute_bidirectional_costs(
    scratch: ScratchSpace,
    ids: DataFrame,
    edges: MaterializedTable,
    seeds: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `cost_out` from the seeds and `cost_back` to them in a single search."""
    is_forward = col("forward")
    weight = col("weight")
    zero = lit(0).cast(cost_type(edges.rows))
    candidates = {
        "cost_out": when(is_forward, col("cost_out") + weight),
        "cost_back": when(~is_forward, col("cost_back") + weight),
    }
    layout = EdgeLayout(scratch, edges.derive(both_ways, growth=2), ids)
    has_candidate = coalesce(*candidates.values()).isNotNull()
    relaxation = Relaxation(
        layout, candidates, keys=keys, where=has_candidate, shortcuts=True
    )
    return relaxation.run(scratch, seeds.withColumns(dict.fromkeys(candidates, zero)))


def round_trip_costs(
    graph: Graph, source: VertexId | None = None, weight: str = "weight"
) -> DataFrame:
    """Return `id, cost_out, cost_back, round_trip`: costs from and to the source, and their sum."""
    seed = build_seed_state(graph, resolve_source(graph, source))
    with ScratchSpace(graph.spark) as scratch:
        edges = store_min_weight_edges(scratch, graph, weight)
        reached = compute_bidirectional_costs(scratch, graph.ids(), edges, seed)
    costs = graph.ids().join(reached, "id", "left")
    return costs.withColumn("round_trip", col("cost_out") + col("cost_back"))


def outage_costs(
    graph: Graph,
    closed: VertexId | None,
    source: VertexId | None = None,
    weight: str = "weight",
) -> DataFrame:
    """Compare shortest-path costs before and after removing the `closed` vertex.

    Returns `id, cost_before, cost_after, effect` for all other vertices. `effect` is "unreachable"
    (already unreachable), "cut_off" (newly unreachable), "dearer" (higher cost) or "same".
    """
    zero = zero_cost(graph, weight)
    closed_id = graph.id_literal(closed)
    cost_before = col("cost_before")
    cost_after = col("cost_after")
    is_open = ~col("id").eqNullSafe(closed_id)
    # Shortcuts sum this column, so it also shows whether they pass through the closed vertex.
    closure_count = col("src").eqNullSafe(closed_id).cast("bigint").alias("closures")
    seed = build_seed_state(
        graph, resolve_source(graph, source), cost_before=zero, cost_after=zero
    )
    candidates = {
        "cost_before": cost_before + col("weight"),
        "cost_after": when(col("closures") == 0, cost_after + col("weight")),
    }
    with ScratchSpace(graph.spark) as scratch:
        layout = build_cost_layout(scratch, graph, weight, [closure_count])
        reached = Relaxation(layout, candidates, shortcuts=True).run(scratch, seed)
    effect = (
        when(cost_before.isNull(), "unreachable")
        .when(cost_after.isNull(), "cut_off")
        .when(cost_after > cost_before, "dearer")
        .otherwise("same")
    )
    return (
        graph.ids()
        .filter(is_open)
        .join(reached, "id", "left")
        .withColumn("effect", effect)
    )


def hop_limited_costs(
    graph: Graph, max_hops: int, source: VertexId | None = None, weight: str = "weight"
) -> DataFrame:
    """Return `id, max_hops, cost` for each hop limit up to `max_hops` that lowers a vertex's cost."""
    if max_hops < 0:
        raise ValueError(f"max_hops must not be negative, not {max_hops}")
    states = [
        build_seed_state(
            graph, resolve_source(graph, source), cost=zero_cost(graph, weight)
        )
    ]
    with ScratchSpace(graph.spark) as scratch:
        relaxation = build_cost_relaxation(scratch, graph, weight)
        for _ in range(max_hops):
            next_state = scratch.store(
                relaxation.step(states[-1]), improved=count_if(ACTIVE_COLUMN)
            )
            if not next_state.metrics["improved"]:
                break
            states.append(scratch.keep(next_state))
    return union_all(
        state.filter(ACTIVE_COLUMN).select("id", lit(hops).alias("max_hops"), "cost")
        for hops, state in enumerate(states)
    )
