"""Shortcut edges that let a search traverse long chains, cycles and trees in a few steps.

Low-degree vertices are contracted in rounds, and each path through one becomes a shortcut edge.
Each round contracts a third of a chain. With the shortcuts added to the graph, a path goes upward
to vertices contracted later and then downward, as in a contraction hierarchy (Geisberger et al.,
2008), using a number of edges logarithmic in the chain's length. Every shortcut represents an
existing path, so costs and reachability are preserved.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from graphtables.operators.structure import both_ways, flag_known_endpoints
from graphtables.plans.loops import CONVERGENCE_CHECKPOINT_INTERVAL
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import union_all

# Maps two consecutive edge structs to the properties of the combined edge, in column order.
Splice = Callable[[Column, Column], Mapping[str, Column]]

# Maximum in-degree and maximum out-degree of a contractible vertex.
MAX_CONTRACTION_DEGREE = 3

# Stop retrying a vertex after this many blocks over the degree limit, which bounds its edge count.
_MAX_CONTRACTION_ATTEMPTS = 3

# Minimum factor by which a block of rounds shortens a chain.
_SHRINK_FACTOR = 8

_ENDPOINT_COLUMNS = ("src", "dst")


def with_shortcuts(
    scratch: ScratchSpace, edges: MaterializedTable
) -> MaterializedTable:
    """Append the shortcuts from `find_shortcuts`, or return `edges` itself if there are none."""
    shortcuts = find_shortcuts(scratch, edges)
    return edges.plus(shortcuts) if shortcuts.count else edges


def find_shortcuts(
    scratch: ScratchSpace, edges: MaterializedTable
) -> MaterializedTable:
    """Return only the shortcut edges, with each property summed over the underlying path.

    Among parallel paths, only the minimum by those properties in column order is extended. If the
    edges come from `both_ways`, the shortcuts are also returned in both directions.
    """
    if is_bidirectional := "forward" in edges.rows.columns:
        edges = edges.derive(lambda rows: rows.filter("forward").drop("forward"))
    properties = edges.rows.drop(*_ENDPOINT_COLUMNS).columns

    def sum_properties(in_edge: Column, out_edge: Column) -> Mapping[str, Column]:
        return {name: in_edge[name] + out_edge[name] for name in properties}

    with ScratchSpace(scratch.spark) as blocks:
        shortcuts = _min_shortcut_per_pair(
            _contract_vertices(blocks, edges, sum_properties, to_sinks=False)
        )
        return scratch.store(both_ways(shortcuts) if is_bidirectional else shortcuts)


def towards_sinks(
    scratch: ScratchSpace, edges: MaterializedTable, splice: Splice
) -> MaterializedTable:
    """Return edges that preserve every optimal path to a sink, skipping intermediate vertices.

    Sinks (vertices without outgoing edges) are never contracted, so paths to them only go up the
    hierarchy and all downward edges can be dropped. A search then visits a logarithmic number of a
    chain's vertices, which matters when each visit stores a full path. `splice` must be associative
    and preserve the order of the properties.
    """
    with ScratchSpace(scratch.spark) as blocks:
        shortcuts = _contract_vertices(blocks, edges, splice, to_sinks=True)
        is_downward = col("via") == col("dst")
        combined = edges.rows.unionByName(
            _min_shortcut_per_pair(shortcuts.filter(~is_downward))
        )
        return scratch.store(
            combined.join(
                shortcuts.filter(is_downward), list(_ENDPOINT_COLUMNS), "left_anti"
            )
        )


def _contract_vertices(
    blocks: ScratchSpace, edges: MaterializedTable, splice: Splice, to_sinks: bool
) -> DataFrame:
    """Return all shortcuts, with `via` set to the vertex whose contraction created each one.

    With `to_sinks`, also return each vertex's incoming edges at the time it was contracted, with
    `via` set to `dst`.
    """
    properties = edges.rows.drop(*_ENDPOINT_COLUMNS).columns
    attempt_columns = {f"{endpoint}_chances": lit(1) for endpoint in _ENDPOINT_COLUMNS}
    via = lit(None).cast(edges.rows.schema["src"].dataType)
    remaining = edges.rows.filter(col("src") != col("dst")).select(
        *_ENDPOINT_COLUMNS, *properties
    )
    remaining = remaining.withColumns({"via": via, **attempt_columns})
    finalized = []
    prev_active_count = None
    for block in range(math.ceil(math.log(edges.count + 2, _SHRINK_FACTOR))):
        remaining = _reset_contraction_attempts(remaining)
        for round_no in range(
            block * CONVERGENCE_CHECKPOINT_INTERVAL,
            (block + 1) * CONVERGENCE_CHECKPOINT_INTERVAL,
        ):
            remaining = _take_out_thin(remaining, splice, to_sinks, round_no)
        stored = blocks.store(remaining, open=count_if(_has_contractible_endpoint()))
        finalized.append(stored.rows.filter(~_has_contractible_endpoint()))
        remaining = stored.rows.filter(_has_contractible_endpoint())
        if (
            stored.metrics["open"] <= 2 * CONVERGENCE_CHECKPOINT_INTERVAL
            or stored.metrics["open"] == prev_active_count
        ):
            break
        prev_active_count = stored.metrics["open"]
    return (
        union_all([*finalized, remaining])
        .filter(col("via").isNotNull())
        .drop(*attempt_columns)
    )


def _min_shortcut_per_pair(shortcuts: DataFrame) -> DataFrame:
    min_properties = F.min(struct(*shortcuts.drop(*_ENDPOINT_COLUMNS).columns)).alias(
        "least"
    )
    return (
        shortcuts.groupBy(*_ENDPOINT_COLUMNS)
        .agg(min_properties)
        .select(*_ENDPOINT_COLUMNS, "least.*")
        .drop("via")
    )


def _has_contractible_endpoint() -> Column:
    """Return whether either endpoint of an edge is still eligible for contraction."""
    return (col("src_chances") > 0) | (col("dst_chances") > 0)


def _reset_contraction_attempts(edges: DataFrame) -> DataFrame:
    max_degree = greatest(count_if("forward"), count_if(~col("forward")))
    degrees = (
        both_ways(edges).groupBy(col("src").alias("id")).agg(max_degree.alias("most"))
    )
    flagged = flag_known_endpoints(
        edges, degrees.filter(col("most") <= MAX_CONTRACTION_DEGREE)
    )
    for endpoint in _ENDPOINT_COLUMNS:
        attempts = col(f"{endpoint}_chances")
        updated_attempts = when(
            (attempts > 0) & col(f"{endpoint}_known"), _MAX_CONTRACTION_ATTEMPTS
        ).otherwise(attempts - 1)
        flagged = flagged.withColumn(f"{endpoint}_chances", updated_attempts)
    return flagged.select(*edges.columns)


def _take_out_thin(
    edges: DataFrame, splice: Splice, to_sinks: bool, round_no: int
) -> DataFrame:
    """Run one contraction round in a single pass over the input.

    A low-degree vertex is contracted only if it owns all its edges, so adjacent vertices are never
    contracted in the same round. Its edges are finalized and superseded by shortcuts.
    """

    def finalize_edge(edge: Column) -> Column:
        if to_sinks:
            via = when(edge["dst"] == col("at"), edge["dst"]).otherwise(edge["via"])
            edge = edge.withField("via", via)
        return edge.withField("src_chances", lit(0)).withField("dst_chances", lit(0))

    def build_shortcuts(in_edge: Column) -> Column:
        def combine_edges(out_edge: Column) -> Column:
            fields = {
                "src": in_edge["src"],
                "dst": out_edge["dst"],
                **splice(in_edge, out_edge),
            }
            fields |= {"via": col("at"), "src_chances": in_edge["src_chances"]}
            fields |= {"dst_chances": out_edge["dst_chances"], "owned": lit(True)}
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(
            F.filter("outs", lambda out_edge: out_edge["dst"] != in_edge["src"]),
            combine_edges,
        )

    vertices = _group_edges_by_endpoint(edges, round_no).withColumns(
        {
            "ins": F.filter("edges", lambda edge: edge["dst"] == col("at")),
            "outs": F.filter("edges", lambda edge: edge["src"] == col("at")),
            "owned": F.filter("edges", lambda edge: edge["owned"]),
        }
    )
    is_low_degree = greatest(size("ins"), size("outs")) <= MAX_CONTRACTION_DEGREE
    should_contract = is_low_degree & (size("owned") == size("edges"))
    if to_sinks:
        should_contract &= size("outs") > 0
    replacement_edges = concat(
        transform("edges", finalize_edge), flatten(transform("ins", build_shortcuts))
    )
    return vertices.select(
        inline(when(should_contract, replacement_edges).otherwise(col("owned")))
    ).drop("owned")


def _group_edges_by_endpoint(edges: DataFrame, round_no: int) -> DataFrame:
    """Group `edges` by each contractible endpoint (`at`), deduplicated by `src, dst`.

    Each edge is `owned` by its contractible endpoint with the lower hash. A finalized shortcut is
    grouped under the vertex it bypasses, which has no other edges left.
    """

    def when_contractible(endpoint: str, value: Column) -> Column:
        return when(col(f"{endpoint}_chances") > 0, value)

    def is_min_for_pair(edge: Column, index: Column) -> Column:
        previous = get("edges", index - 1)
        return (
            (index == 0)
            | (edge["src"] != previous["src"])
            | (edge["dst"] != previous["dst"])
        )

    hashes = [
        when_contractible(endpoint, xxhash64(endpoint, lit(str(round_no))))
        for endpoint in _ENDPOINT_COLUMNS
    ]
    owner = when(hashes[0] == least(*hashes), col("src")).otherwise(col("dst"))
    group_keys = when(
        _has_contractible_endpoint(),
        array(
            *(
                when_contractible(endpoint, col(endpoint))
                for endpoint in _ENDPOINT_COLUMNS
            )
        ),
    )
    exploded = edges.withColumn(
        "at", explode(group_keys.otherwise(array("via")))
    ).dropna(subset="at")
    edge = struct(
        *edges.columns,
        (~_has_contractible_endpoint() | (owner == col("at"))).alias("owned"),
    )
    grouped = exploded.groupBy("at").agg(sort_array(collect_list(edge)).alias("edges"))
    return grouped.withColumn("edges", F.filter("edges", is_min_for_pair))
