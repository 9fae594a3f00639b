"""Message passing for algorithms in which each vertex keeps the best value it has received.

Shortest paths, max-value propagation and reachability all have this form. A sender need not know
the receiver's state, so a step is one join against pre-partitioned edges and one shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from graphtables.functions.scalars import any_of
from graphtables.graph import Graph
from graphtables.operators.shortcuts import with_shortcuts
from graphtables.operators.structure import simple_edges
from graphtables.plans.layout import EdgeLayout, is_anchor, destination_key
from graphtables.plans.loops import (
    ACTIVE_COLUMN,
    CONVERGENCE_CHECKPOINT_INTERVAL,
    run_until_converged,
)
from graphtables.plans.partitioning import get_task_rows
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.state import HELD, VertexState

# Most of a search's steps run while less than this fraction of its rows is still active.
_STRAGGLER_FRACTION = 0.15

# Minimum steps before a search adds shortcuts, since computing them costs about this many steps.
PATIENCE = 36

# Edge column with the number of original edges a row represents: more than 1 for a shortcut.
HOP_COUNT_COLUMN = "legs"


def single_hop() -> Column:
    """Return the `HOP_COUNT_COLUMN` literal for a regular, non-shortcut edge."""
    return lit(1).cast("bigint").alias(HOP_COUNT_COLUMN)


def build_hop_layout(scratch: ScratchSpace, graph: Graph) -> EdgeLayout:
    """Build the edge layout for a relaxation whose only edge property is `HOP_COUNT_COLUMN`."""
    if graph.saved_layout:
        return graph.saved_layout.pinned(scratch, single_hop())
    edges = scratch.store(simple_edges(graph)).derive(
        lambda df: df.select("*", single_hop())
    )
    return EdgeLayout(scratch, edges, graph.ids())


class Relaxation:
    """Relaxes vertex state along the edges of `layout`, which must have an anchor row per vertex.

    `messages` maps each state column to the value an edge sends to its `dst`, as an expression
    over the sender's state and the edge's columns; nulls are ignored. The minimum is kept, or the
    maximum if `largest` is set. Columns are updated independently, so several searches can share
    one pass over the edges. With `keys`, a vertex holds separate state for each key, such as the
    origin of a search. `where` prunes the search: only edges that satisfy it send messages.

    The state has rows only for vertices that were reached, and only rows that improved in the
    previous step send messages.

    Enable `shortcuts` only if two consecutive edges produce the same message as one edge with
    their properties summed. A long-running search then adds such edges along chains and cycles.
    `shorten` overrides how the replacement edges are built.
    """

    def __init__(
        self,
        layout: EdgeLayout,
        messages: Mapping[str, Column],
        largest: bool = False,
        keys: Sequence[str] = (),
        where: Column | None = None,
        shortcuts: bool = False,
        shorten: Callable[
            [ScratchSpace, MaterializedTable], MaterializedTable
        ] = with_shortcuts,
    ) -> None:
        agg_func, self._better = (F.max, greatest) if largest else (F.min, least)
        self._layout = layout
        self._names = list(messages)
        self._keys = keys
        self._where = where
        self._shorten = shorten if shortcuts else None
        self._steps = 0
        self._active = 0
        self._merged, improved_flags = [], []
        for name, message in messages.items():
            current = when(is_anchor(), col(name))
            self._merged.append(agg_func(current.otherwise(message)).alias(name))
            improved_flags.append(
                ~agg_func(current.otherwise(message)).eqNullSafe(agg_func(current))
            )
        self._merged.append(any_of(improved_flags).alias(ACTIVE_COLUMN))

    def step(self, state: DataFrame) -> DataFrame:
        """Send messages from every active row once and merge them into the state."""
        return self._merge(self._layout.send(state, col(ACTIVE_COLUMN)))

    def settle(self, scratch: ScratchSpace, seeds: DataFrame) -> MaterializedTable:
        """Iterate until convergence. If `seeds` has no `ACTIVE_COLUMN`, all rows start active."""

        def is_nearly_converged(state: MaterializedTable) -> bool:
            active_count = state.metrics["active"]
            is_large = state.count > get_task_rows(scratch.spark)
            self.after_steps(scratch, active_count)
            has_stragglers = (
                is_large and active_count < _STRAGGLER_FRACTION * state.count
            )
            return has_stragglers or active_count <= self._layout.few

        if ACTIVE_COLUMN not in seeds.columns:
            seeds = seeds.withColumn(ACTIVE_COLUMN, lit(True))
        checkpoint = run_until_converged(
            scratch, seeds, self.step, or_until=is_nearly_converged
        )
        return (
            self._settle_stragglers(scratch, checkpoint)
            if checkpoint.metrics["active"]
            else checkpoint
        )

    def run(self, scratch: ScratchSpace, seeds: DataFrame) -> DataFrame:
        """Return the converged state, which remains available after `scratch` is closed."""
        return scratch.keep(self.settle(scratch, seeds)).drop(ACTIVE_COLUMN)

    def improve(
        self, scratch: ScratchSpace, state: VertexState, woken: DataFrame
    ) -> None:
        """Propagate messages from the initial frontier `woken`; upsert improvements into `state`.

        Only improvements are shuffled and saved. In a small graph, several steps share a query. In
        a large one it is cheaper to materialize each step's frontier and read only what it needs.
        """
        best_values = {
            name: self._better(name, col(HELD)[name]) for name in self._names
        }
        is_improved = any_of(
            ~best.eqNullSafe(col(HELD)[name]) for name, best in best_values.items()
        )

        def filter_improvements(
            candidates: DataFrame, maybe_small: bool = False
        ) -> DataFrame:
            improved = state.look_up(candidates, maybe_small).filter(is_improved)
            return improved.withColumns(best_values).select(*candidates.columns)

        if self._layout.few:
            frontier, steps = scratch.store(woken), 0
            while frontier.count:
                candidates = self._merge(self._layout.leaving(frontier))
                frontier = state.change(
                    filter_improvements(candidates, frontier.count <= self._layout.few)
                )
                if (steps := steps + 1) % CONVERGENCE_CHECKPOINT_INTERVAL == 0:
                    self.after_steps(scratch, frontier.count)
        else:
            updates = run_until_converged(
                scratch,
                woken.withColumn(ACTIVE_COLUMN, lit(True)),
                lambda df: filter_improvements(self.step(df)),
                lambda checkpoint: self.after_steps(
                    scratch, checkpoint.metrics["active"]
                ),
            )
            state.change(updates.rows)

    def after_steps(
        self,
        scratch: ScratchSpace,
        active_count: int,
        steps: int = CONVERGENCE_CHECKPOINT_INTERVAL,
    ) -> None:
        """Add shortcuts, at most once, to a long-running search that is converging slowly.

        Callers that run `step` directly report their `active_count` here after `steps` more steps.
        """
        is_converging_slowly = 2 * active_count > self._active
        self._steps, self._active = self._steps + steps, active_count
        if self._shorten and is_converging_slowly and self._steps >= PATIENCE:
            self._shorten, edges = None, self._shorten(scratch, self._layout.edges)
            if edges is not self._layout.edges:
                self._layout = EdgeLayout(scratch, edges, self._layout.ids)

    def _merge(self, messages: DataFrame) -> DataFrame:
        if self._where is not None:
            messages = messages.filter(is_anchor() | self._where)
        return messages.groupBy(*self._keys, destination_key()).agg(*self._merged)

    def _settle_stragglers(
        self, scratch: ScratchSpace, checkpoint: MaterializedTable
    ) -> MaterializedTable:
        state = VertexState(
            scratch, checkpoint.derive(lambda df: df.drop(ACTIVE_COLUMN)), self._keys
        )
        self.improve(scratch, state, checkpoint.rows.filter(ACTIVE_COLUMN))
        return scratch.store(
            state.current().withColumn(ACTIVE_COLUMN, lit(False)), checkpoint
        )
