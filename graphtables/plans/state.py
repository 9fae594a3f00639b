"""Incremental vertex state, where each step shuffles and writes only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
)

from graphtables.plans.blocks import RangePartitionedLookup
from graphtables.plans.partitioning import Partitioning, get_task_rows
from graphtables.plans.salting import Salting
from graphtables.plans.scratch import ScratchSpace, MaterializedTable

# Lookup output columns: the vertex's current row as a struct, and whether the last step wrote it.
HELD, FRESH = "_held", "_fresh"

# Compact this many small deltas into one to bound the number of files that a step opens.
MAX_DELTAS = 24

_STEP, _COPY = "_step", "_copy"


class VertexState:
    """Rows uniquely keyed by `keys` and `id`, stored as a cached base table plus per-step deltas.

    A lookup shuffles the deltas but not the base. Once the number of rows re-read from old deltas
    exceeds the base's row count, they are compacted into a new base. The base and deltas are
    materialized, so partitions lost with an executor are re-read without recomputing any step.

    `salting` identifies hot vertices with too many lookups for one task. Their rows are replicated.
    `step` counts the updates applied so far.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        base: MaterializedTable,
        keys: Sequence[str] = (),
        salting: Salting = Salting(),
    ) -> None:
        self._scratch, self._salting = scratch, salting
        self._columns = base.rows.columns
        self._key = [*keys, "id"]
        self._join_key = [*self._key, _COPY] if salting.hubs else self._key
        self.step = 0
        self._deltas = []
        self._folded = None
        self._folded_up_to = 0
        self._rest_on(base.derive(lambda rows: rows.withColumn(_STEP, lit(0))))

    def look_up(self, rows: DataFrame, maybe_few: bool = False) -> DataFrame:
        """Left-join `rows` to the state, adding `HELD` and `FRESH` (both null for unmatched keys).

        Initially, all rows count as fresh. With `maybe_few`, the input is counted first, and if it
        is small, only the relevant part of the base is read.
        """
        pruned_base = self._blocks.read(rows.select("id")) if maybe_few else None
        layers = {
            "_base": self._pinned if pruned_base is None else self._aligned(pruned_base)
        }
        if self._deltas:
            # Use a sort-merge join: a broadcast would collect all deltas on the driver every step.
            layers = {"_delta": self._aligned(self._latest()).hint("merge"), **layers}
        joined = (
            rows.withColumn(_COPY, self._salting.shard("id"))
            if self._salting.hubs
            else rows
        )
        joined = self._partitioning.align(joined, self._join_key)
        entry = struct(struct(*self._columns).alias("row"), _STEP)
        for name, layer in reversed(layers.items()):
            entries = layer.select(*self._join_key, entry.alias(name))
            joined = joined.join(entries, self._join_key, "left")
        latest_entry = coalesce(*layers)
        # Wrapping the step number in an array keeps it out of codegen, so steps reuse the code.
        is_fresh = array_contains(array(lit(self.step)), latest_entry[_STEP])
        return joined.select(
            *rows.columns, latest_entry["row"].alias(HELD), is_fresh.alias(FRESH)
        )

    def change(self, rows: DataFrame) -> MaterializedTable:
        """Upsert `rows` by key and return the materialized delta. Column types may widen."""
        self.step += 1
        delta = self._scratch.store(
            rows.select(*self._columns, lit(self.step).alias(_STEP))
        )
        self._reread += sum(old_delta.count for old_delta in self._deltas)
        schema_changed = (
            self._deltas and self._deltas[-1].rows.dtypes != delta.rows.dtypes
        )
        if schema_changed or self._reread > max(
            self._base.count, get_task_rows(self._scratch.spark)
        ):
            self._fold()
        elif len(self._deltas) >= MAX_DELTAS:
            self._replace_deltas(self._scratch.store(self._latest()))
        self._deltas.append(delta)
        return delta.derive(lambda df: df.drop(_STEP))

    def current(self) -> DataFrame:
        """Return the current snapshot of the state."""
        return self._merged().drop(_STEP)

    def changed(self, since_step: int = 0) -> DataFrame:
        """Return the current rows that were written after `since_step`."""
        rows = (
            self._latest()
            if self._deltas and since_step >= self._folded_up_to
            else self._merged()
        )
        return rows.filter(col(_STEP) > since_step).select(*self._columns)

    def _rest_on(self, base: MaterializedTable) -> None:
        self._base, self._reread = base, 0
        self._partitioning = Partitioning(self._scratch.spark, base.count)
        replicated = self._copies(base.rows)
        self._pinned = self._partitioning.pin(self._scratch, replicated, self._join_key)
        self._blocks = RangePartitionedLookup(
            self._scratch, base.rows, ["id"], base.count
        )

    def _fold(self) -> None:
        self._folded = self._scratch.store(self._merged(), replaces=self._folded)
        self._folded_up_to = self.step - 1
        self._replace_deltas()
        self._scratch.uncache(self._pinned)
        self._blocks.release()
        self._rest_on(self._folded)

    def _replace_deltas(self, *deltas: MaterializedTable) -> None:
        for old_delta in self._deltas:
            self._scratch.discard(old_delta.path)
        self._deltas = list(deltas)

    def _latest(self) -> DataFrame:
        if len(self._deltas) == 1:
            return self._deltas[0].rows
        value_cols = [name for name in [*self._columns, _STEP] if name not in self._key]
        latest_values = (max_by(name, _STEP).alias(name) for name in value_cols)
        return (
            self._scratch.read_all(self._deltas).groupBy(*self._key).agg(*latest_values)
        )

    def _merged(self) -> DataFrame:
        if not self._deltas:
            return self._base.rows
        latest = self._latest()
        unchanged = self._base.rows.join(latest.hint("merge"), self._key, "left_anti")
        return unchanged.unionByName(latest).select(*self._columns, _STEP)

    def _copies(self, rows: DataFrame) -> DataFrame:
        shard_index = explode(sequence(lit(0), self._salting.shards("id") - 1))
        return rows.withColumn(_COPY, shard_index) if self._salting.hubs else rows

    def _aligned(self, rows: DataFrame) -> DataFrame:
        return self._partitioning.align(self._copies(rows), self._join_key)
