"""The data model: a directed property multigraph held in two DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, IntegralType, StringType

from graphtables.plans.layout import SavedLayout

VertexId = int | str


def require_columns(rows: DataFrame, columns: list[str], table_name: str) -> None:
    """Raise `ValueError` if any of `columns` is missing from `rows`."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the column(s) {missing}; it has {rows.columns}"
        )


def reverse(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst`, keeping the column order and all properties."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


@dataclass(frozen=True)
class PreparedLayout:
    """A saved `layout`, its string-to-integer id mapping (`numbers`) and its `weight` column."""

    layout: SavedLayout
    numbers: DataFrame | None
    weight: str | None


@dataclass(frozen=True)
class Graph:
    """Vertices with an `id` and edges with `src` and `dst`; other columns are properties.

    Ids are strings or integers, with the same type in all three columns. Parallel edges, self-loops
    and orphan edges (with an endpoint missing from the vertex table) are allowed. Algorithms ignore
    orphan edges and expect one row per non-null vertex id, which
    `operators.structure.deduplicate_vertices` provides. Constructing a graph only validates schemas
    and triggers no Spark job.

    `ends_known` declares that every non-null endpoint is a vertex, so algorithms can skip the two
    joins that detect orphans. Operators that guarantee this also set the flag. `prepared` is set by
    `operators.preparation` and stays valid until the graph's ids or edges change.
    """

    vertices: DataFrame
    edges: DataFrame
    ends_known: bool = False
    prepared: PreparedLayout | None = None

    def __post_init__(self) -> None:
        require_columns(self.vertices, ["id"], "the vertex table")
        require_columns(self.edges, ["src", "dst"], "the edge table")
        if not isinstance(self.id_type, IntegralType | StringType):
            raise ValueError(
                f"ids must be integers or strings, not {self.id_type.simpleString()}"
            )
        for endpoint in ("src", "dst"):
            endpoint_type = self.edges.schema[endpoint].dataType
            if endpoint_type != self.id_type:
                raise ValueError(
                    f"id is {self.id_type.simpleString()} but {endpoint} is {endpoint_type.simpleString()}"
                )

    @property
    def spark(self) -> SparkSession:
        """The session that the graph belongs to."""
        return self.vertices.sparkSession

    @property
    def id_type(self) -> DataType:
        """The type of `id`, `src` and `dst`."""
        return self.vertices.schema["id"].dataType

    @property
    def saved_layout(self) -> SavedLayout | None:
        """The saved layout, if one exists and uses the graph's original ids."""
        return (
            self.prepared.layout
            if self.prepared and self.prepared.numbers is None
            else None
        )

    def ids(self, name: str = "id") -> DataFrame:
        """Return the vertex ids in a single column called `name`."""
        return self.vertices.select(col("id").alias(name))

    def id_literal(self, vertex_id: VertexId | None) -> Column:
        """Return `vertex_id` as a literal cast to the graph's id type."""
        return lit(vertex_id).cast(self.id_type)

    def with_vertices(self, vertices: DataFrame) -> Graph:
        """Return a graph with the vertex table replaced."""
        return Graph(vertices, self.edges)

    def with_edges(self, edges: DataFrame) -> Graph:
        """Return a graph with the edge table replaced."""
        return Graph(self.vertices, edges)

    def map_vertices(self, transform: Callable[[DataFrame], DataFrame]) -> Graph:
        """Apply `transform` to the vertex table; it must preserve every id."""
        return replace(self, vertices=transform(self.vertices))

    def map_edges(self, transform: Callable[[DataFrame], DataFrame]) -> Graph:
        """Apply `transform` to the edge table; it must not introduce new endpoints."""
        return replace(self, edges=transform(self.edges), prepared=None)

    def where_edges(self, condition: Column) -> Graph:
        """Filter the edges by `condition`, keeping all vertices."""
        return self.map_edges(lambda edges: edges.filter(condition))

    def reversed(self) -> Graph:
        """Return the graph with every edge reversed."""
        return self.map_edges(reverse)
