"""A graph partitioned into bounded-size blocks, for loops where row-level shuffles cost too much.

Vertices are hash-partitioned into blocks, and each edge is stored with its source. A block is one
partition of several co-partitioned RDDs, so edges and vertex state are joined without a shuffle.
A step shuffles one array of combined messages for each pair of blocks.

Every block holds a replica of each hub and a subset of its edges, and receives all messages for it.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphtables.arrays import blocks as tasks
from graphtables.arrays.blocks import Block, Messages, Parts, assemble_block
from graphtables.arrays.parcels import serialize_table, packed_by_block, unpacked
from graphtables.plans.partitioning import get_task_rows
from graphtables.plans.scratch import ScratchSpace, MaterializedTable

# Maximum planned number of vertices and edges per block.
BLOCK_ROWS = 2_000_000

# State is checkpointed to shared storage after this many updates, which also truncates its lineage.
CHECKPOINT_INTERVAL = 32

# Hub detection samples about this many edges of the smallest hub. It does not affect results.
_HUB_SAMPLE_SIZE = 100


def choose_block_count(spark: SparkSession, rows: int) -> int:
    """Choose a block count for this many rows that gives full waves of reasonably sized tasks."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / cores / BLOCK_ROWS)
    return max(1, min(math.ceil(rows / get_task_rows(spark)), waves * cores))


class EdgeBlocks(NamedTuple):
    """Each block's outgoing edges (`leaving`) and the slots its incoming edges target (`arriving`)."""

    leaving: RDD
    arriving: RDD


class VertexBlocks:
    """Vertex `ids` partitioned into `count` blocks by `hash_func`. The order of `hubs` is preserved."""

    def __init__(
        self,
        scratch: ScratchSpace,
        ids: DataFrame,
        count: int,
        hubs: Sequence,
        hash_func: Callable[[str], Column] = F.hash,
    ) -> None:
        self.scratch = scratch
        self.count = count
        self.hubs = list(hubs)
        self._hashed = hash_func
        self._id_type = ids.schema["id"].dataType.simpleString()
        non_hubs = ids.select("id").dropna().where(~self._is_hub("id"))
        vertex_task = partial(tasks.list_vertices, hubs=self.hubs)
        self.ids = scratch.hold(
            self.map(vertex_task, self._deal(non_hubs, self.home("id")))
        )

    @classmethod
    def of(
        cls,
        scratch: ScratchSpace,
        ids: DataFrame,
        edges: MaterializedTable,
        sources: Sequence[str] = ("src",),
        hubs: Sequence = (),
    ) -> Self:
        """Create blocks sized for `edges`. Hot keys in `sources` that exceed a block extend `hubs`."""
        vertices = scratch.store(ids.select("id"))
        spark = scratch.spark
        count = choose_block_count(spark, vertices.count + edges.count)
        threshold = max(get_task_rows(spark), edges.count / count)
        detected_hubs = []
        if edges.count > threshold:
            fraction = min(1.0, _HUB_SAMPLE_SIZE / threshold)
            endpoints = edges.rows.sample(fraction, seed=0).select(
                explode(array(*sources)).alias("id")
            )
            hot_keys = (
                endpoints.groupBy("id")
                .count()
                .where(col("count") > fraction * threshold)
            )
            if candidates := {vertex for vertex, _ in hot_keys.collect()} - {
                *hubs,
                None,
            }:
                matched = vertices.rows.where(col("id").isin(candidates))
                detected_hubs = sorted({vertex for (vertex,) in matched.collect()})
        return cls(scratch, vertices.rows, count, [*hubs, *detected_hubs])

    def link(
        self,
        edges: DataFrame,
        weights: Sequence[str] = (),
        merge: np.ufunc = np.add,
        two_way: bool = False,
        in_place: bool = False,
    ) -> EdgeBlocks:
        """Build edge blocks over these vertices, reducing parallel edges' `weights` with `merge`.

        With `two_way`, a `forward` column separates each source's edges by direction. `in_place`
        requires that the partitions of `edges` already match these blocks.
        """
        partitioned = self.deal_edges(edges, weights, two_way, in_place)
        persist = self.scratch.hold
        count = self.count
        hub_count = len(self.hubs)
        edge_lists = persist(
            self.map(
                partial(tasks.list_edges, lanes=1 + two_way), partitioned, self.ids
            )
        )
        incoming = self.ask(edge_lists)
        link_task = partial(tasks.link_edges, count=count, hubs=hub_count, merge=merge)
        outgoing = persist(
            self.map(link_task, edge_lists, self.exchange(tasks.tell_slots, incoming))
        )
        outgoing.count()
        self.scratch.let_go(edge_lists)
        return EdgeBlocks(outgoing, incoming)

    def deal_edges(
        self,
        edges: DataFrame,
        columns: Sequence[str],
        two_way: bool = False,
        in_place: bool = False,
    ) -> RDD:
        """Partition edges and their `columns` by source block, as the `rows` part. See `link`."""
        direction = (
            (~col("forward") if two_way else lit(False)).cast("tinyint").alias("_lane")
        )
        rows = edges.dropna(subset=["src", "dst"])
        rows = rows.select(
            "src", "dst", self.home("dst").alias("_home"), direction, *columns
        )
        salted_block = pmod(F.hash(monotonically_increasing_id()), lit(self.count))
        block_id = when(self._is_hub("src"), salted_block).otherwise(self.home("src"))
        return self._deal(rows, None if in_place else block_id)

    def deal_vertices(self, rows: DataFrame) -> RDD:
        """Partition rows by `id` as the `rows` part, replicating hub rows to every block."""
        all_blocks = sequence(lit(0), lit(self.count - 1))
        block_ids = when(self._is_hub("id"), all_blocks).otherwise(
            array(self.home("id"))
        )
        return self._deal(rows, explode(block_ids))

    def ask(self, edge_lists: RDD) -> RDD:
        """Resolve each block's `wanted` ids to slots in the owning blocks, as the `asked` part."""
        requests = self.exchange(
            partial(tasks.ask_for_slots, count=self.count), edge_lists
        )
        lookup_task = partial(tasks.find_slots, hubs=len(self.hubs))
        return self.scratch.hold(self.map(lookup_task, requests, self.ids))

    def place(self, rows: DataFrame) -> RDD:
        """Align rows of `id` and numeric columns with their vertices, as the `placed` part."""
        return self.map(tasks.place_rows, self.deal_vertices(rows), self.ids)

    def rows(
        self, task: Callable[[Block], Sequence], columns: str, *parts: RDD
    ) -> DataFrame:
        """Build a DataFrame of `id` and the DDL `columns` from a task returning slots and values."""
        schema = StructType.fromDDL(f"id {self._id_type}, {columns}")
        kwargs = {
            "task": task,
            "hubs": len(self.hubs),
            "schema": to_arrow_schema(schema),
        }
        return self.unpack(
            partial(tasks.named_rows, **kwargs), schema, self.ids, *parts
        )

    def unpack(
        self,
        task: Callable[[Block], Iterable[tuple[bytes]]],
        schema: StructType,
        *parts: RDD,
    ) -> DataFrame:
        """Run `task` on each block's `parts` and deserialize its payloads into a DataFrame."""
        payloads = self.scratch.spark.createDataFrame(
            _map_blocks(task, parts), "parcel binary"
        )
        return payloads.mapInArrow(unpacked, schema)

    def map(self, task: Callable[[Block], Any], *parts: RDD) -> RDD:
        """Run `task` on each block's `parts` and return (block number, result) pairs."""
        return _map_blocks(
            lambda block: [(block.number, task(block))], parts, stays=True
        )

    def exchange(self, send: Callable[[Block], Messages], *parts: RDD) -> RDD:
        """Shuffle the messages from `send` into each target block's `inbox`, ordered by sender."""
        messages = _map_blocks(
            lambda block: ((dst, (block.number, msg)) for dst, msg in send(block)),
            parts,
        )
        return _collapse_partitions(
            messages.partitionBy(self.count),
            lambda values: {"inbox": dict(sorted(values))},
        )

    def home(self, id_column: str) -> Column:
        """Return the block number of the vertex in `id_column`."""
        return pmod(self._hashed(id_column), lit(self.count))

    def _deal(self, rows: DataFrame, block_id: Column | None) -> RDD:
        """Serialize `rows` into per-block payloads. If `block_id` is None, skip the shuffle."""
        empty_payloads = [serialize_table(to_arrow_schema(rows.schema).empty_table())]
        keyed = rows.select(
            (lit(0) if block_id is None else block_id).alias("_block"), "*"
        )
        payloads = keyed.mapInArrow(
            packed_by_block, "block int, parcel binary"
        ).rdd.map(tuple)
        if block_id is not None:
            payloads = payloads.partitionBy(self.count)
        return _collapse_partitions(
            payloads, lambda values: {"rows": values or empty_payloads}
        )

    def _is_hub(self, id_column: str) -> Column:
        return col(id_column).isin(self.hubs) if self.hubs else lit(False)


class BlockState:
    """The per-block `parts` that a loop updates, initialized by the `start` task.

    Parts are cached in place. A lost executor's partitions are recomputed from the last checkpoint.
    `reports` holds the small `report` part of every block, collected to the driver.
    """

    def __init__(
        self, blocks: VertexBlocks, start: Callable[[Block], Parts], *given: RDD
    ) -> None:
        self._blocks = blocks
        self._scratch = blocks.scratch
        self._changes = 0
        self._saved = None
        self._load(blocks.map(start, *given))

    def step(
        self,
        edge_blocks: EdgeBlocks,
        send: Callable[[Block], Messages],
        receive: Callable[[Block], Parts],
        *given: RDD,
    ) -> None:
        """Exchange messages along the edges, deleting their shuffle files once they are read."""
        self.change(
            receive,
            *given,
            inbox=self._blocks.exchange(send, edge_blocks.leaving, self.parts),
        )

    def change(
        self, task: Callable[[Block], Parts], *given: RDD, inbox: RDD | None = None
    ) -> None:
        """Replace the state by running `task` on the current parts, `given` parts and `inbox`."""
        previous = self.parts
        inboxes = [] if inbox is None else [inbox]
        parts = self._blocks.map(task, *given, *inboxes, previous)
        self._changes += 1
        self._load(
            parts
            if self._changes % CHECKPOINT_INTERVAL
            else self._through_storage(parts)
        )
        # Shuffle cleanup stops at cached RDDs, so it must run before unpersisting the previous parts.
        for consumed in inboxes:
            consumed.cleanShuffleDependencies()
        self._scratch.let_go(previous)

    def _load(self, parts: RDD) -> None:
        self.parts = self._scratch.hold(parts)
        self.reports = parts.map(lambda record: record[1].get("report")).collect()

    def _through_storage(self, parts: RDD) -> RDD:
        previous_path, self._saved = self._saved, self._scratch.new_path()
        parts.saveAsPickleFile(self._saved, batchSize=1)
        self._scratch.discard(previous_path)
        return parts.context.pickleFile(self._saved).partitionBy(self._blocks.count)


def _map_blocks(
    task: Callable[[Block], Any], parts: Sequence[RDD], stays: bool = False
) -> RDD:
    combined = reduce(_union_copartitioned, parts)
    return combined.mapPartitionsWithIndex(
        lambda *args: task(assemble_block(*args)), stays
    )


def _union_copartitioned(some: RDD, others: RDD) -> RDD:
    """Concatenate two RDDs partition by partition. `union` does this if both have a partitioner."""
    if some.partitioner and others.partitioner:
        return some.union(others)
    return some.glom().zip(others.glom()).flatMap(lambda pair: pair[0] + pair[1])


def _collapse_partitions(records: RDD, to_parts: Callable[[list], Parts]) -> RDD:
    return records.mapPartitionsWithIndex(
        lambda index, partition: [(index, to_parts([value for _, value in partition]))],
        True,
    )
