"""Repeatedly join vertex rows to both endpoints of the same edges, without reshuffling the edges."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from graphtables.arrays import mirrors as tasks
from graphtables.arrays.blocks import named_rows
from graphtables.plans.packed import VertexBlocks, BlockState
from graphtables.plans.scratch import ScratchSpace, MaterializedTable


def can_mirror(*tables: DataFrame) -> bool:
    """Return whether the tables use only types that Arrow represents and widens as Spark does."""

    def is_supported(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return len({*data_type.names}) == len(data_type) and all(
                is_supported(f.dataType) for f in data_type
            )
        if isinstance(data_type, ArrayType):
            return is_supported(data_type.elementType)
        return isinstance(data_type, NumericType) or data_type.simpleString() in {
            "boolean",
            "string",
        }

    return all(is_supported(df.schema) for df in tables)


class ReplicatedVertexView:
    """Edges partitioned into `VertexBlocks`, each with replicas of its edges' endpoint rows.

    A vertex row is sent once to each block that needs it, in columnar form and without its id.
    Parallel edges are not merged, and orphan edges are dropped.
    """

    def __init__(
        self, scratch: ScratchSpace, ids: DataFrame, edges: MaterializedTable
    ) -> None:
        self._blocks = blocks = VertexBlocks.of(scratch, ids, edges)
        self._edge_columns = edges.rows.columns
        self._edge_fields = edges.rows.drop("src", "dst").schema
        partitioned = blocks.deal_edges(edges.rows, self._edge_fields.names)
        edge_task = partial(tasks.keep_edges, count=blocks.count)
        self._edges = scratch.hold(blocks.map(edge_task, partitioned, blocks.ids))
        self._asked = blocks.ask(self._edges)
        self._state = BlockState(blocks, lambda _: {}, self._asked)

    def load(self, vertices: DataFrame, keep: bool = False) -> None:
        """Replicate `vertices` to their edges' blocks. With `keep`, upsert instead of overwriting."""
        blocks, self._vertex_columns = self._blocks, vertices.columns
        vertices = vertices.select("id", *vertices.drop("id").columns)
        self._vertex_fields = vertices.schema.toNullable()
        schema = to_arrow_schema(self._vertex_fields[1:])
        partitioned = blocks.deal_vertices(vertices)
        inbox = blocks.exchange(tasks.send_copies, partitioned, blocks.ids, self._asked)
        receive_task = partial(tasks.take_copies, schema=schema, keep=keep)
        self._state.change(
            receive_task, partitioned, blocks.ids, self._edges, inbox=inbox
        )

    def vertices(self) -> DataFrame:
        """Return the current vertex rows. The result is valid until the next `load`."""
        blocks = self._blocks
        schema = to_arrow_schema(self._vertex_fields)
        vertex_task = partial(
            named_rows, task=tasks.list_own, hubs=len(blocks.hubs), schema=schema
        )
        rows = blocks.unpack(
            vertex_task, self._vertex_fields, blocks.ids, self._state.parts
        )
        return rows.select(self._vertex_columns)

    def triplets(
        self, is_active: Callable[[bool, bool], bool] = lambda *_: True
    ) -> DataFrame:
        """Return `src`, `edge` and `dst` structs. The result is valid until the next `load`.

        `is_active` filters edges by whether the last `load` included their source and destination.
        """
        fields = [*self._vertex_fields, *self._vertex_fields, *self._edge_fields]
        flat_schema = StructType(
            [StructField(f"_{n}", field.dataType) for n, field in enumerate(fields)]
        )
        active_lookup = np.array(
            [[is_active(src, dst) for dst in (False, True)] for src in (False, True)]
        )
        triplet_task = partial(
            tasks.list_triplets,
            woken=active_lookup,
            schema=to_arrow_schema(flat_schema),
        )
        rows = self._blocks.unpack(
            triplet_task, flat_schema, self._blocks.ids, self._edges, self._state.parts
        )
        columns = map(col, flat_schema.names)
        src, dst, edge = (
            {name: next(columns).alias(name) for name in schema.names}
            for schema in (self._vertex_fields, self._vertex_fields, self._edge_fields)
        )
        edge |= {"src": src["id"].alias("src"), "dst": dst["id"].alias("dst")}
        return rows.select(
            struct(*map(src.get, self._vertex_columns)).alias("src"),
            struct(*map(edge.get, self._edge_columns)).alias("edge"),
            struct(*map(dst.get, self._vertex_columns)).alias("dst"),
        )
