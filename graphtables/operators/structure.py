"""Structural operators that clean, fill, filter and join a graph's vertex and edge tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from graphtables.graph import Graph, VertexId, require_columns
from graphtables.plans.skew import skew_join, union_all


def deduplicate_vertices(graph: Graph, **properties: Column) -> Graph:
    """Keep one vertex per non-null id; each keyword gives the aggregate for one property."""
    valid_vertices = graph.vertices.filter(col("id").isNotNull())
    return graph.with_vertices(_aggregate_by_keys(valid_vertices, ["id"], properties))


def merge_parallel_edges(graph: Graph, **properties: Column) -> DataFrame:
    """Return one edge per `src, dst` vertex pair; each keyword gives a property's aggregate."""
    merged = graph.map_edges(
        lambda edges: _aggregate_by_keys(edges, ["src", "dst"], properties)
    )
    return drop_orphan_edges(merged).edges


def simple_edges(graph: Graph, **properties: Column) -> DataFrame:
    """Drop self-loops, then apply `merge_parallel_edges`."""
    return merge_parallel_edges(
        graph.where_edges(col("src") != col("dst")), **properties
    )


def undirected_edges(graph: Graph) -> DataFrame:
    """Return `src, dst` once in each direction for every pair of distinct adjacent vertices."""
    canonical_endpoints = {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    without_loops = graph.where_edges(col("src") != col("dst"))
    pairs = merge_parallel_edges(
        without_loops.map_edges(lambda edges: edges.withColumns(canonical_endpoints))
    )
    return both_ways(pairs).drop("forward")


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge (`forward` true) and its reverse (`forward` false) in a single pass."""
    src, dst = col("src"), col("dst")
    directions = array(
        struct(src, dst, lit(True).alias("forward")),
        struct(dst.alias("src"), src.alias("dst"), lit(False).alias("forward")),
    )
    return edges.select(inline(directions), *edges.drop("src", "dst").columns)


def get_endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null endpoints of `edges` as an `id` column."""
    endpoints = edges.select(explode(array("src", "dst")).alias("id"))
    return endpoints.filter(col("id").isNotNull()).distinct()


def fill_missing_vertices(
    graph: Graph, defaults: Mapping[str, Any] | None = None
) -> Graph:
    """Add a vertex for each missing edge endpoint, with properties set to `defaults` or null.

    Existing vertex rows are unchanged, so a default never replaces a stored null.
    """
    defaults = defaults or {}
    require_columns(graph.vertices, list(defaults), "the vertex table")
    schema = graph.vertices.schema
    values = {
        name: lit(value).cast(schema[name].dataType) for name, value in defaults.items()
    }
    missing = get_endpoint_ids(graph.edges).join(
        graph.ids().distinct(), "id", "left_anti"
    )
    vertices = union_all([graph.vertices, missing.withColumns(values)])
    return Graph(vertices, graph.edges, ends_known=True)


def drop_orphan_edges(graph: Graph) -> Graph:
    """Keep edges whose endpoints both exist. Duplicate vertex ids do not duplicate edges."""
    edges = graph.edges.filter(col("src").isNotNull() & col("dst").isNotNull())
    if not graph.ends_known:
        ids = graph.ids().distinct()
        for endpoint in ("dst", "src"):
            edges = skew_join(edges, ids.toDF(endpoint), endpoint, "left_semi")
    return Graph(graph.vertices, edges.select(*graph.edges.columns), ends_known=True)


def remap_endpoints(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap endpoints using an (old id, new id) table, dropping edges with an unmapped endpoint."""
    remapped = edges
    for endpoint in ("dst", "src"):
        remapped = skew_join(remapped, id_mapping.toDF(endpoint, "_new"), endpoint)
        remapped = remapped.withColumn(endpoint, col("_new")).select(*edges.columns)
    return remapped


def flag_known_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add `src_known` and `dst_known`, indicating whether each endpoint exists in `vertices`."""
    known_ids = vertices.select("id", lit(True)).distinct()
    flagged = edges
    for endpoint in ("src", "dst"):
        flagged = skew_join(
            flagged, known_ids.toDF(endpoint, f"{endpoint}_known"), endpoint, "left"
        )
    flags = [col(flag).isNotNull().alias(flag) for flag in ("src_known", "dst_known")]
    return flagged.select(*edges.columns, *flags)


def drop_isolated_vertices(graph: Graph) -> Graph:
    """Keep only vertices with at least one incident edge."""
    return graph.with_vertices(
        graph.vertices.join(get_endpoint_ids(graph.edges), "id", "left_semi")
    )


def subgraph(graph: Graph, vertex_condition: Column, edge_condition: Column) -> Graph:
    """Filter vertices and edges by their respective conditions, then drop orphan edges."""
    filtered = Graph(
        graph.vertices.filter(vertex_condition), graph.edges.filter(edge_condition)
    )
    return drop_orphan_edges(filtered)


def out_edges(graph: Graph, vertex_condition: Column) -> DataFrame:
    """Return edges whose source vertex matches the condition, regardless of destination."""
    source_ids = (
        graph.vertices.filter(vertex_condition)
        .select(col("id").alias("src"))
        .distinct()
    )
    return skew_join(graph.edges, source_ids, "src", "left_semi").select(
        *graph.edges.columns
    )


def triplets(graph: Graph) -> DataFrame:
    """Return each non-orphan edge with both its vertices, as `src`, `edge` and `dst` structs."""
    edge_columns = graph.edges.columns
    vertex_columns = graph.vertices.columns
    properties = [name for name in vertex_columns if name != "id"]
    # The structs are built after the joins, so that unused properties are pruned at the scans.
    joined, vertex_structs = graph.edges, {}
    for endpoint in ("src", "dst"):
        aliases = {
            "id": endpoint,
            **{name: f"_{endpoint}_{name}" for name in properties},
        }
        joined = skew_join(
            joined, graph.vertices.toDF(*map(aliases.get, vertex_columns)), endpoint
        )
        vertex_structs[endpoint] = struct(
            *(col(aliases[name]).alias(name) for name in vertex_columns)
        )
    return joined.select(
        vertex_structs["src"].alias("src"),
        struct(*edge_columns).alias("edge"),
        vertex_structs["dst"].alias("dst"),
    )


def union_vertices_and_edges(graph: Graph) -> DataFrame:
    """Union the vertex and edge tables, adding a `kind` column ("vertex" or "edge")."""
    return union_all(
        [
            graph.vertices.select(lit("vertex").alias("kind"), "*"),
            graph.edges.select(lit("edge").alias("kind"), "*"),
        ]
    )


def get_min_vertex_id(graph: Graph) -> VertexId | None:
    """Return the lowest vertex id, or None if the graph has no vertices."""
    return graph.vertices.agg(F.min("id")).first()[0]


def require_vertex(graph: Graph, vertex: VertexId) -> None:
    """Raise `ValueError` unless `vertex` is in the graph."""
    if graph.vertices.filter(col("id") == graph.id_literal(vertex)).isEmpty():
        raise ValueError(f"{vertex!r} is not a vertex of the graph")


def _aggregate_by_keys(
    rows: DataFrame, keys: list[str], properties: Mapping[str, Column]
) -> DataFrame:
    if not properties:
        return rows.select(*keys).distinct()
    return rows.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in properties.items())
    )
