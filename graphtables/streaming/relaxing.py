"""Streaming jobs that incrementally maintain a fixpoint.

New edges can only decrease costs, and new readings can only increase maxima. Each batch therefore
activates only the affected vertices, and shuffles and publishes only improved values. Edges and
vertex state are partitioned when a job starts and reused across batches.

When updates propagate along a long chain, the batch computes shortcut edges and publishes them with
its result. Edges are never removed, so shortcuts stay valid for later batches and across restarts.
"""

from abc import abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from graphtables.graph import Graph, VertexId
from graphtables.operators.paths import (
    cost_type,
    initial_cost_and_hops,
    next_cost_and_hops,
    resolve_source,
    build_seed_state,
    drop_invalid_weight_edges,
)
from graphtables.operators.relaxation import Relaxation, single_hop
from graphtables.operators.shortcuts import find_shortcuts
from graphtables.operators.structure import get_endpoint_ids, simple_edges
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.loops import ACTIVE_COLUMN
from graphtables.plans.packed import choose_block_count
from graphtables.plans.partitioning import get_shuffle_partitions
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import union_all
from graphtables.plans.state import HELD, VertexState
from graphtables.session import overridden
from graphtables.sources.snapshots import Snapshot
from graphtables.streaming.job import IncrementalTable, StreamJob

_SHORTCUTS = "shortcuts"


class RelaxationJob(StreamJob):
    """Base class for jobs that cache an edge layout and vertex state until closed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._resident = ScratchSpace(spark)
        self._layout: EdgeLayout | None = None
        self._state_scratch = ScratchSpace(spark)
        self._state: VertexState | None = None
        self._state_draft: Snapshot | None = None
        self._partitions: int | None = None

    def close(self) -> None:
        super().close()
        self._drop_layout()
        self._state_scratch.release()

    @abstractmethod
    def _edges_so_far(
        self, scratch: ScratchSpace, draft: Snapshot
    ) -> MaterializedTable:
        """Return all edges as of this batch, excluding shortcuts."""

    def _sized_for(self, rows: int) -> AbstractContextManager[None]:
        """Return a context manager that caps shuffle partitions to fit `rows` vertices and edges.

        A batch runs many steps that each process few rows. Every step still launches one task per
        partition, and every task reports the metrics of its whole plan to the driver.
        """
        required = max(
            self.spark.sparkContext.defaultParallelism,
            choose_block_count(self.spark, rows),
        )
        configured = get_shuffle_partitions(self.spark)
        if (partitions := min(required, configured)) != self._partitions:
            self._drop_layout()
            self._partitions, self._state_draft = partitions, None
        overrides = (
            {"spark.sql.shuffle.partitions": str(partitions)}
            if partitions < configured
            else {}
        )
        return overridden(self.spark, overrides)

    def _lay_out(self, draft: Snapshot, ids: DataFrame) -> EdgeLayout:
        """Rebuild the cached layout from all edges and the published shortcuts."""
        self._drop_layout()
        edges = self._edges_so_far(self._resident, draft)
        if _SHORTCUTS in draft.parts:
            shortcuts = IncrementalTable(
                self.store, _SHORTCUTS, edges.rows.schema
            ).read(draft)
            edges = edges.plus(self._resident.store(shortcuts))
        self._layout = EdgeLayout(self._resident, edges, ids)
        return self._layout

    def _shorten(
        self, draft: Snapshot, scratch: ScratchSpace, _: MaterializedTable
    ) -> MaterializedTable:
        """Return all edges plus new shortcuts, saving the shortcuts for the next batch's layout."""
        edges, self._layout = self._edges_so_far(scratch, draft), None
        shortcuts = find_shortcuts(scratch, edges)
        IncrementalTable(self.store, _SHORTCUTS, edges.rows.schema).replace(
            draft, shortcuts.rows
        )
        return edges.plus(shortcuts)

    def _state_for(self, draft: Snapshot, table: IncrementalTable) -> VertexState:
        """Return the vertex state to update, reloading it unless its last batch was published."""
        if self._published is None or self._published is not self._state_draft:
            self._state_scratch.release()
            stored_state = self._state_scratch.store(table.read(draft))
            self._state = VertexState(self._state_scratch, stored_state)
        self._state_draft = draft
        return self._state

    def _drop_layout(self) -> None:
        self._resident.release()
        self._layout = None


class ShortestCostStream(RelaxationJob):
    """Maintains `id, cost, hops` for vertices reachable from the source as weighted edges arrive.

    `vertices` is static. Orphan edges and edges with invalid weights are ignored. All other edges
    are stored because their source may become reachable later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vertices: DataFrame,
        source: VertexId | None = None,
        weight_type: str = "int",
    ) -> None:
        super().__init__(spark, folder)
        id_type = vertices.schema["id"].dataType.simpleString()
        self.edges = IncrementalTable(
            self.store,
            "edges",
            f"src {id_type}, dst {id_type}, weight {weight_type}",
            _make_aggregator(["src", "dst"], F.min, "weight"),
        )
        self._ids = self.fixed("ids", vertices.select("id"))
        self._graph = graph = Graph(self._ids.rows, self.edges.read())
        source = resolve_source(graph, source)
        self._start = build_seed_state(
            graph, source, best=initial_cost_and_hops(graph)
        ).drop(ACTIVE_COLUMN)
        self._costs = IncrementalTable(
            self.store,
            "costs",
            self._start.schema,
            _make_aggregator(["id"], F.min, "best"),
        )
        self._appended, self._allowance = None, 0

    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        with ScratchSpace(self.spark) as scratch:
            valid_graph = drop_invalid_weight_edges(self._graph.with_edges(batch))
            new_edges = scratch.store(simple_edges(valid_graph, weight=F.min("weight")))
            self.edges.add(draft, new_edges.rows)
            with self._sized_for(self._ids.count + self.edges.stored_rows(draft)):
                self._lower_costs(new_edges.rows, draft, scratch)

    def result(self) -> DataFrame:
        return self._costs.read().select("id", "best.cost", "best.hops")

    def _lower_costs(
        self, new_edges: DataFrame, draft: Snapshot, scratch: ScratchSpace
    ) -> None:
        state = self._state_for(draft, self._costs)
        src_states = state.look_up(
            new_edges.select("src").toDF("id").distinct(), maybe_few=True
        )
        frontier = src_states.dropna(subset=HELD).select(f"{HELD}.*")
        start_step = state.step
        layout = self._layout_with(new_edges, draft, scratch)
        # Shortcuts would round fractional costs differently and change which paths tie.
        relaxation = Relaxation(
            layout,
            {"best": next_cost_and_hops()},
            shortcuts=cost_type(new_edges) == "bigint",
            shorten=partial(self._shorten, draft),
        )
        relaxation.improve(scratch, state, frontier if draft.number else self._start)
        self._costs.add(draft, state.changed(start_step))

    def _edges_so_far(
        self, scratch: ScratchSpace, draft: Snapshot
    ) -> MaterializedTable:
        return scratch.store(self.edges.read(draft)).derive(_prepare_cost_edges)

    def _layout_with(
        self, new_edges: DataFrame, draft: Snapshot, scratch: ScratchSpace
    ) -> EdgeLayout:
        """Append to the cached layout, or rebuild it once appends have cost as much as a rebuild."""
        if self._layout and self._allowance > 0:
            appended = (
                union_all([self._appended.rows, new_edges])
                if self._appended
                else new_edges
            )
            self._appended = self._resident.store(appended, replaces=self._appended)
            self._allowance -= self._appended.count
            return self._layout.with_edges(
                scratch, _prepare_cost_edges(self._appended.rows)
            )
        layout = self._lay_out(draft, self._graph.ids())
        self._appended, self._allowance = None, layout.edges.count
        return layout


class MaxPropagationStream(RelaxationJob):
    """Maintains `id, value`: the maximum at or upstream of each id, as `id, value` rows arrive.

    `edges` is static. Null values are ignored, and ids do not need a matching vertex row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        edges: DataFrame,
        value_type: str = "int",
    ) -> None:
        super().__init__(spark, folder)
        non_loop_edges = edges.select("src", "dst").filter(col("src") != col("dst"))
        self._edges = self.fixed("edges", non_loop_edges.distinct())
        self._ids = self.fixed("ids", get_endpoint_ids(self._edges.rows))
        schema = f"id {edges.schema['src'].dataType.simpleString()}, value {value_type}"
        self._largest = _make_aggregator(["id"], F.max, "value")
        self._values = IncrementalTable(self.store, "values", schema, self._largest)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", "value").dropna()

    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        with self._sized_for(self._ids.count + self._edges.count):
            self._raise_values(batch, draft)

    def _raise_values(self, batch: DataFrame, draft: Snapshot) -> None:
        relaxation = Relaxation(
            self._layout or self._lay_out(draft, self._ids.rows),
            {"value": col("value")},
            largest=True,
            shortcuts=_SHORTCUTS not in draft.parts,
            shorten=partial(self._shorten, draft),
        )
        state = self._state_for(draft, self._values)
        current_max = col(HELD)["value"]
        candidates = state.look_up(self._largest(batch), maybe_few=True)
        start_step = state.step
        updated = state.change(
            candidates.filter(current_max.isNull() | (col("value") > current_max))
        )
        with ScratchSpace(self.spark) as scratch:
            relaxation.improve(scratch, state, updated.rows)
        self._values.add(draft, state.changed(start_step))

    def result(self) -> DataFrame:
        return self._values.read()

    def _edges_so_far(
        self, scratch: ScratchSpace, draft: Snapshot
    ) -> MaterializedTable:
        return self._edges


def _prepare_cost_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        "src", "dst", col("weight").cast(cost_type(edges)), single_hop()
    )


def _make_aggregator(
    keys: list[str], best: Callable[[str], Column], column: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(best(column).alias(column))
