"""Map string vertex ids to integer indices, permanently or for the duration of an algorithm."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType

from graphtables.graph import Graph, VertexId
from graphtables.operators.structure import remap_endpoints, require_vertex
from graphtables.plans.scratch import ScratchSpace, materialize
from graphtables.plans.skew import skew_join, with_running_total


def assign_contiguous_ids(graph: Graph) -> DataFrame:
    """Return `id, number`, numbered consecutively from 1 in id order using a distributed sort."""
    return with_running_total(graph.ids(), ["id"], lit(1), "number")


class VertexIndexer:
    """Encodes vertex ids as integers. `graph` is the encoded graph, without vertex properties.

    Joins and aggregations run nearly twice as fast on integers as on strings, and shuffle less.
    The joins that encode edge endpoints replace those otherwise needed to drop orphan edges.

    `ordered` indices preserve id order, at the cost of a sort. `narrow` indices are both ordered
    and contiguous, so they use 32 bits when possible. Integer ids are left unchanged and have no
    `numbers` mapping. A prepared graph supplies its own mapping.
    """

    def __init__(
        self, graph: Graph, ordered: bool = False, narrow: bool = False
    ) -> None:
        self._original, self.numbers = graph, None
        self.graph = graph.map_vertices(lambda vertices: vertices.select("id"))
        if isinstance(graph.id_type, StringType):
            if graph.prepared:
                self.numbers = graph.prepared.numbers
            else:
                self.numbers = (
                    _build_compact_id_mapping(graph)
                    if narrow
                    else _numbers(graph, ordered)
                )
            vertices = self.numbers.select(col("number").alias("id"))
            prepared = graph.prepared and replace(graph.prepared, numbers=None)
            self.graph = Graph(
                vertices, remap_endpoints(graph.edges, self.numbers), True, prepared
            )

    def number_of(self, vertex: VertexId) -> int:
        """Return the index of a vertex, or raise `ValueError` if it is not in the graph."""
        require_vertex(self._original, vertex)
        vertex_df = self._original.ids().filter(
            col("id") == self._original.id_literal(vertex)
        )
        return self.encode(vertex_df).first()["id"]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace each vertex's `id` with its index."""
        return self._translate(rows, ["id"], "id", "number")

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the indices in `columns` (default: `id`) with the original vertex ids."""
        return self._translate(rows, list(columns) or ["id"], "number", "id")

    def _translate(
        self, rows: DataFrame, columns: list[str], key_column: str, value_column: str
    ) -> DataFrame:
        if self.numbers is None:
            return rows
        for column in columns:
            lookup = self.numbers.select(key_column, value_column).toDF(column, "_new")
            joined = skew_join(rows, lookup, column, "left")
            rows = joined.withColumn(column, col("_new")).select(*rows.columns)
        return rows


def _build_compact_id_mapping(graph: Graph) -> DataFrame:
    with ScratchSpace(graph.spark) as scratch:
        id_mapping = scratch.store(assign_contiguous_ids(graph))
        index_type = "int" if id_mapping.count < 2**31 else "bigint"
        return scratch.keep(id_mapping).withColumn(
            "number", col("number").cast(index_type)
        )


def _numbers(graph: Graph, ordered: bool) -> DataFrame:
    ids = graph.ids().orderBy("id") if ordered else graph.ids()
    # Materialize immediately, because recomputation could assign different indices.
    return materialize(ids.withColumn("number", monotonically_increasing_id()))
