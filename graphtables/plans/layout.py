"""Edges partitioned once for repeated joins with vertex state in iterative algorithms."""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, try_divide, when

from graphtables.plans.blocks import RangePartitionedLookup
from graphtables.plans.packed import VertexBlocks, EdgeBlocks
from graphtables.plans.partitioning import Partitioning
from graphtables.plans.salting import Salting
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, union_all
from graphtables.sources.buckets import read_bucketed_table, write_bucketed_table

# Edge column that distinguishes anchors (synthetic self-loops) from real edges.
ANCHOR_COLUMN = "_anchor"

_SHARD, _TICKET = "_shard", "_ticket"
_ANCHOR_SHARD = -1


class EdgeLayout:
    """Edges partitioned and sorted by `src`, with hubs salted over several partitions.

    The partitioned edges are cached, so a step shuffles only pre-aggregated messages, and a lost
    executor's partitions are rebuilt from the stored table. A hub is a source with more edges than
    an average partition holds; its edges are sharded by the column `salt`, and its state is
    replicated to each shard. The default, `dst`, works well once parallel edges have been merged.
    Sources with at most `smallest_hub` edges (default: `get_task_rows`) are never sharded.

    Each id in `anchors` gets an extra self-loop with null properties. It routes a vertex's own
    state to where its messages are aggregated, so a step is one join and one aggregation, with no
    second join back to the previous state.

    `normalize` names columns to divide by their totals per source. `pinned=False` leaves the edges
    uncached and the join to adaptive execution, which suits state with many rows per vertex: the
    state side may then be skewed too, and Spark can split it only if it shuffles both sides.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        edges: MaterializedTable,
        anchors: DataFrame | None = None,
        normalize: Sequence[str] = (),
        pinned: bool = True,
        salt: str = "dst",
        smallest_hub: int | None = None,
    ) -> None:
        self.edges = edges
        self._salting = Salting.of(edges, "src", salt, smallest_hub)
        self._sharded = bool(self._salting.hubs) or not pinned
        self._keys = keys = ["src", _SHARD] if self._sharded else ["src"]
        layout_edges = edges.rows.withColumn(ANCHOR_COLUMN, lit(False))
        if anchors is not None:
            self_loops = anchors.select("id", "id", lit(True)).toDF(
                "src", "dst", ANCHOR_COLUMN
            )
            layout_edges = union_all([layout_edges, self_loops])
        layout_edges = self._with_shards(layout_edges)
        if normalize:
            layout_edges = self._normalized(layout_edges, edges.rows, keys, normalize)
        self._place(
            scratch,
            layout_edges,
            Partitioning(scratch.spark, edges.count) if pinned else None,
        )

    @property
    def ids(self) -> DataFrame:
        """The `id` of each vertex that has an anchor."""
        return self._arranged.filter(is_anchor()).select(col("src").alias("id"))

    @property
    def few(self) -> int:
        """The maximum frontier size for which `leaving` can avoid a scan; 0 for a small graph."""
        return self._blocks.few

    def save(self, path: str) -> dict[str, Any]:
        """Write this pinned layout without a shuffle and return the metadata for `SavedLayout`."""
        write_bucketed_table(self._arranged, path, self._keys, self._partitioning.count)
        return {
            "schema": self._arranged.schema.toNullable().toDDL(),
            "buckets": self._partitioning.count,
            "hubs": list(self._salting.hubs.items()),
            "count": self.edges.count,
            "metrics": self.edges.metrics,
        }

    def with_edges(self, scratch: ScratchSpace, edges: DataFrame) -> Self:
        """Return a copy of this pinned layout with `edges` added, shuffling only the new edges."""
        pin = partial(self._partitioning.pin, scratch, keys=self._keys)
        new_edges = pin(self._with_shards(edges.withColumn(ANCHOR_COLUMN, lit(False))))
        layout = copy(self)
        layout._arranged = pin(self._arranged.unionByName(new_edges))
        layout._added = [*self._added, new_edges]
        return layout

    def send(self, state: DataFrame, sending: Column | None = None) -> DataFrame:
        """Join each state row to the outgoing edges of its `id`, keeping the columns of both.

        A state row that does not satisfy `sending` joins only its anchor.
        """
        join_condition = col("src") == col("id")
        if self._sharded:
            state = state.withColumn(_TICKET, self._each_shard("id", sending))
            join_condition &= col(_SHARD) == col(_TICKET)
        elif sending is not None:
            join_condition &= is_anchor() | sending
        if self._partitioning:
            state = self._partitioning.align(
                state, ["id", _TICKET] if self._sharded else ["id"]
            )
        return self._arranged.join(state, join_condition)

    def leaving(self, frontier: MaterializedTable) -> DataFrame:
        """Like `send`, for a materialized frontier. If it is small, only its own edges are read."""
        is_small = frontier.count <= self.few
        frontier_edges = (
            self._blocks.read(frontier.rows.select("id")) if is_small else None
        )
        if frontier_edges is None:
            return self.send(frontier.rows)
        senders = frontier.rows.withColumn("src", col("id"))
        return skew_join(union_all([frontier_edges, *self._added]), senders, "src")

    def _place(
        self,
        scratch: ScratchSpace,
        layout_edges: DataFrame,
        partitioning: Partitioning | None,
    ) -> None:
        self._partitioning, self._added = partitioning, []
        if partitioning:
            self._arranged = partitioning.pin(scratch, layout_edges, self._keys)
        else:
            self._arranged = scratch.store(layout_edges).rows
        self._blocks = RangePartitionedLookup(
            scratch, self._arranged, self._keys, self.edges.count
        )

    def _normalized(
        self,
        layout_edges: DataFrame,
        edges: DataFrame,
        keys: list[str],
        columns: Sequence[str],
    ) -> DataFrame:
        totals = edges.groupBy("src").agg(
            *(F.sum(name).alias(f"_all_{name}") for name in columns)
        )
        if self._sharded:
            totals = totals.withColumn(_SHARD, self._each_shard("src"))
        normalized = {name: try_divide(name, f"_all_{name}") for name in columns}
        joined = layout_edges.join(totals.hint("merge"), keys, "left")
        return joined.withColumns(normalized).select(*layout_edges.columns)

    def _with_shards(self, edges: DataFrame) -> DataFrame:
        shard = when(is_anchor(), _ANCHOR_SHARD).otherwise(self._salting.shard("src"))
        return edges.withColumn(_SHARD, shard) if self._sharded else edges

    def _each_shard(self, id_column: str, sending: Column | None = None) -> Column:
        last_shard = self._salting.shards(id_column) - 1
        if sending is not None:
            last_shard = when(sending, last_shard).otherwise(_ANCHOR_SHARD)
        return explode(sequence(lit(_ANCHOR_SHARD), last_shard))


class SavedLayout(EdgeLayout):
    """A layout written by `EdgeLayout.save`, possibly in another application. Use via `pinned`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: int,
        hubs: Sequence[tuple[int, list[int]]],
        count: int,
        metrics: Mapping[str, Any],
    ) -> None:
        self._salting = Salting(hubs=dict(hubs))
        self._sharded = bool(hubs)
        self._keys = ["src", _SHARD] if hubs else ["src"]
        self._partitioning = Partitioning(spark, count, buckets)
        self._arranged = read_bucketed_table(spark, path, schema, self._keys, buckets)
        self.edges = MaterializedTable(
            path, self._arranged.filter(~is_anchor()), count, dict(metrics)
        )

    def pinned(self, scratch: ScratchSpace, *properties: Column | str) -> EdgeLayout:
        """Return a layout with the given edge `properties`, cached per bucket to avoid a shuffle."""
        layout = copy(self)
        layout.edges = self.edges.derive(
            lambda df: df.select("src", "dst", *properties)
        )
        projected = self._arranged.select(
            *self._keys, "dst", ANCHOR_COLUMN, *properties
        )
        layout._place(scratch, projected, self._partitioning)
        return layout

    def in_blocks(
        self, scratch: ScratchSpace, *weights: str
    ) -> tuple[VertexBlocks, EdgeBlocks]:
        """Build vertex and edge blocks with `weights`, one per bucket to avoid shuffling edges."""

        def hash_vertex(id_column: str) -> Column:
            return F.hash(id_column, lit(0)) if self._sharded else F.hash(id_column)

        projected = self._arranged.select(*self._keys, "dst", ANCHOR_COLUMN, *weights)
        pinned = self._partitioning.pin(scratch, projected, self._keys)
        hubs = sorted(
            hub for (hub,) in self.ids.filter(self._salting.shards("id") > 1).collect()
        )
        blocks = VertexBlocks(
            scratch, self.ids, self._partitioning.count, hubs, hash_vertex
        )
        edge_blocks = blocks.link(pinned.filter(~is_anchor()), weights, in_place=True)
        scratch.uncache(pinned)
        return blocks, edge_blocks


def is_anchor() -> Column:
    """Return whether a row from `EdgeLayout.send` is a vertex's own state rather than a message."""
    return col(ANCHOR_COLUMN)


def destination_key() -> Column:
    """Return the key that groups the rows from `EdgeLayout.send` by destination vertex."""
    return col("dst").alias("id")


def own(value: Column | str) -> Column:
    """Return an aggregate that selects the receiving vertex's own `value` from its anchor row."""
    return F.max(when(is_anchor(), col(value) if isinstance(value, str) else value))
