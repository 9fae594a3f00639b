"""Run large batches of shortest-path searches on a block-partitioned graph.

Unlike in `Relaxation`, each step shuffles only the frontier's messages, not the converged state.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    zip_with,
)

from graphtables.arrays import costs
from graphtables.arrays.costs import AcceptanceRule
from graphtables.graph import Graph, VertexId
from graphtables.operators import relaxation
from graphtables.operators.paths import cost_type
from graphtables.operators.shortcuts import with_shortcuts
from graphtables.operators.structure import both_ways, get_endpoint_ids
from graphtables.plans.loops import ACTIVE_COLUMN, CONVERGENCE_CHECKPOINT_INTERVAL
from graphtables.plans.packed import VertexBlocks, BlockState, EdgeBlocks
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join

# A batch of searches that can be split is stopped once any block exceeds this many labels.
BLOCK_LABELS = 4_000_000


class BidirectionalSearch:
    """Runs forward and backward searches over materialized `edges`, summing `weight` if present.

    `hubs` are assigned the first slots so that acceptance rules can identify them by index.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        ids: DataFrame,
        edges: MaterializedTable,
        hubs: Sequence[VertexId] = (),
    ) -> None:
        self._scratch = scratch
        self._edges = edges
        self._has_shortcuts = False
        self.blocks = VertexBlocks.of(
            scratch, ids, edges.derive(both_ways, growth=2), hubs=hubs
        )
        self._links = self._linked(edges)

    def run(
        self,
        seeds: DataFrame,
        width: int,
        sends: AcceptanceRule | None = None,
        keeps: AcceptanceRule | None = None,
        given: Sequence[RDD] = (),
        max_steps: float = math.inf,
        max_labels: float = math.inf,
    ) -> BlockState:
        """Run until the search converges, reaches `max_steps` or exceeds `max_labels` in a block.

        Seeds have `id, forward, search, cost` and optional metadata columns, with `search` below
        `width`. Messages are filtered by `sends` at the sender and by `keeps` at the receiver.
        `keeps` can also read the side inputs in `given`.
        """
        state = BlockState(
            self.blocks, partial(costs.start, width=width), self.blocks.place(seeds)
        )
        send = partial(costs.offer, width=width, rule=sends)
        receive = partial(costs.accept, width=width, rule=keeps)
        # The larger the graph, the more steps it takes to match the cost of computing shortcuts.
        shortcut_threshold = max(
            CONVERGENCE_CHECKPOINT_INTERVAL,
            relaxation.PATIENCE * self.blocks.count.bit_length(),
        )
        step_count = 0
        while (
            step_count < max_steps
            and _is_active(state)
            and _max_label_count(state) <= max_labels
        ):
            if step_count >= shortcut_threshold and not self._has_shortcuts:
                self._scratch.let_go(self._links.leaving)
                self._links = self._linked(with_shortcuts(self._scratch, self._edges))
                self._has_shortcuts = True
            state.step(self._links, send, receive, *given)
            step_count += 1
        return state

    def finish(self, state: BlockState, width: int, kind: str) -> MaterializedTable:
        """Materialize `id, forward, search, cost` and `ACTIVE_COLUMN`, counting the active rows."""
        schema = f"forward boolean, search bigint, cost {kind}, {ACTIVE_COLUMN} boolean"
        labels = self.blocks.rows(
            partial(costs.list_labels, width=width), schema, state.parts
        )
        materialized = self._scratch.store(labels, active=count_if(ACTIVE_COLUMN))
        self._scratch.let_go(state.parts)
        return materialized

    def _linked(self, edges: MaterializedTable) -> EdgeBlocks:
        weight_columns = edges.rows.drop("src", "dst").columns
        edge_blocks = self.blocks.link(
            both_ways(edges.rows), weight_columns, np.minimum, two_way=True
        )
        self._scratch.let_go(edge_blocks.arriving)
        return edge_blocks


class HubCosts:
    """Exact shortest-path costs between every vertex and a few `hubs`, in both directions.

    A vertex stores a cost only if the path contains no other hub and no other hub gives a cheaper
    path. The rest are derived from hub-to-hub costs (the highway cover of Farhan et al., 2019).
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        graph: Graph,
        edges: MaterializedTable,
        hubs: Sequence[VertexId],
    ) -> None:
        self.ids = array(*map(graph.id_literal, hubs or [None]))
        self._scratch = scratch
        self._kind = cost_type(edges.rows)
        self._width = max(1, len(hubs))
        self._searches = BidirectionalSearch(scratch, graph.ids(), edges, hubs)
        hub_id = get(self.ids, col("id").cast("int"))
        direction = explode(lit([True, False]))
        seeds = graph.spark.range(len(hubs), numPartitions=1)
        seeds = seeds.select(hub_id, direction, "id", lit(0).cast(self._kind))
        state = self._searches.run(
            seeds.toDF("id", "forward", "search", "cost"),
            self._width,
            sends=partial(costs.leaves_no_other_hub, hubs=self._width),
            keeps=partial(costs.no_hub_is_better, hubs=self._width),
        )
        state.change(partial(costs.keep_marks, hubs=self._width))
        self._marks = state.parts

    def marked(self, pairs: DataFrame) -> DataFrame:
        """Add cost arrays indexed by hub to `src, dst` rows, with null where no path exists.

        `from_src` and `from_dst` hold the costs from each hub to that endpoint, `to_src` and
        `to_dst` from that endpoint to each hub, and `through` from `src` to `dst` via each hub.
        """
        blocks = self._searches.blocks
        array_type = f"array<{self._kind}>"
        endpoints = blocks.place(get_endpoint_ids(pairs))
        schema = f"from_hubs {array_type}, to_hubs {array_type}"
        hub_costs = self._scratch.store(
            blocks.rows(costs.list_marks, schema, endpoints, self._marks)
        ).rows
        for endpoint in ("src", "dst"):
            pairs = skew_join(
                pairs,
                hub_costs.toDF(endpoint, f"from_{endpoint}", f"to_{endpoint}"),
                endpoint,
                "left",
            )
        return pairs.withColumn(
            "through", zip_with("to_src", "from_dst", lambda a, b: a + b)
        )

    def search_around(
        self, searches: MaterializedTable, max_steps: int
    ) -> tuple[MaterializedTable, bool]:
        """Run hub-avoiding searches; return the results and whether the label limit was exceeded.

        Each search has an `origin`, a 1-based `search` index and limits (null means unbounded). A
        vertex is pruned if its cost exceeds `best_cost`, its cost minus the cost from hub `behind`
        exceeds `behind_limit`, or its cost plus the cost to hub `ahead` exceeds `ahead_limit`.
        """
        pruning_columns = (
            "best_cost",
            "behind",
            "ahead",
            "behind_limit",
            "ahead_limit",
        )
        seeds = searches.rows.select(
            col("origin").alias("id"),
            lit(True).alias("forward"),
            "search",
            lit(0).cast(self._kind).alias("cost"),
            *(col(name).cast("double") for name in pruning_columns),
        )
        width = searches.count + 1
        max_labels = BLOCK_LABELS if searches.count > 1 else math.inf
        send_rule = partial(costs.is_affordable_without_hubs, hubs=self._width)
        state = self._searches.run(
            seeds,
            width,
            send_rule,
            costs.is_hopeful,
            [self._marks],
            max_steps,
            max_labels,
        )
        return (
            self._searches.finish(state, width, self._kind),
            _max_label_count(state) > max_labels,
        )

    def on_routes(self, pairs: DataFrame) -> DataFrame:
        """Return `origin, forward, id, cost` for the vertices on shortest paths through a hub.

        `pairs` must have the columns added by `marked` and an integer `best_cost`. `cost` is
        measured from the hub `origin` if `forward` is true, and to that hub otherwise.
        """
        hub_routes = pairs.select("*", posexplode("through").alias("hub", "by_hub"))
        endpoint_seeds = [
            struct(
                col(endpoint).alias("id"),
                lit(endpoint == "src").alias("forward"),
                col("hub").cast("bigint").alias("search"),
                (-get(cost_column, "hub")).alias("cost"),
            )
            for endpoint, cost_column in (("src", "to_src"), ("dst", "from_dst"))
        ]
        seeds = hub_routes.filter(col("by_hub") == col("best_cost")).select(
            inline(array(*endpoint_seeds))
        )
        state = self._searches.run(
            seeds.distinct(),
            self._width,
            keeps=costs.heads_for_its_hub,
            given=[self._marks],
        )
        reached = self._searches.finish(state, self._width, self._kind).rows
        origin = get(self.ids, col("search").cast("int"))
        path_vertices = reached.select(origin, ~col("forward"), "id", -col("cost"))
        return path_vertices.toDF("origin", "forward", "id", "cost")


def _is_active(state: BlockState) -> bool:
    return any(active for active, _ in state.reports)


def _max_label_count(state: BlockState) -> int:
    return max(label_count for _, label_count in state.reports)
