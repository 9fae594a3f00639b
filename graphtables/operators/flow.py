"""The PageRank iteration: propagate ranks along the edges of a block-partitioned graph."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from graphtables.arrays import scores
from graphtables.arrays.blocks import Block, Parts
from graphtables.graph import Graph, VertexId
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.paths import is_valid_weight
from graphtables.operators.transitions import UNIFORM_SHARE_COLUMN
from graphtables.plans.packed import VertexBlocks, BlockState, EdgeBlocks
from graphtables.plans.scratch import ScratchSpace


class PageRankSolver:
    """Computes one rank vector per entry in `weights`: an edge column, or None for uniform weights.

    `start` provides the initial ranks as `id` plus one column per rank vector; they default to 1.
    If `source` is given, only that vertex starts at 1 and receives the reset term.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        graph: Graph,
        weights: Sequence[str | None] = (None,),
        start: DataFrame | None = None,
        source: VertexId | None = None,
    ) -> None:
        self._numbering = None
        if (
            graph.prepared
            and graph.prepared.layout.edges.count
            and list(weights) == [None]
        ):
            self._numbering = VertexIndexer(graph)
            blocks, edge_blocks = graph.prepared.layout.in_blocks(
                scratch, UNIFORM_SHARE_COLUMN
            )
            start = None if start is None else self._numbering.encode(start)
            source = None if source is None else self._numbering.number_of(source)
        else:
            blocks, edge_blocks = _build_transition_blocks(scratch, graph, weights)
        self.blocks, self._links = blocks, edge_blocks
        initial_ranks = [] if start is None else [blocks.place(start)]
        initialize = partial(scores.start_ranks, rows=len(weights), source=source)
        self.state = BlockState(blocks, initialize, blocks.ids, *initial_ranks)

    def step(
        self,
        reset_prob: float,
        then: Callable[[Block], Parts] | None = None,
        rough: bool = False,
    ) -> None:
        """Run one iteration, after which the `then` callback may add parts to each block's state.

        With `rough`, the shuffle size is halved and each rank delta is accurate to seven digits.
        It cannot be used for the first iteration.
        """
        send = partial(scores.send_ranks, rough=rough)
        receive = partial(
            scores.receive_ranks, reset_prob=reset_prob, rough=rough, then=then
        )
        self.state.step(self._links, send, receive, self._links.arriving)

    def rows(self, *names: str, part: str = "ranks") -> DataFrame:
        """Return `id` and the ranks, or another state `part`. Valid only until the next step."""
        schema = ", ".join(f"_{index} double" for index in range(len(names)))
        df = self.blocks.rows(
            partial(scores.list_scores, part=part), schema, self.state.parts
        )
        df = df.toDF("id", *names)
        return self._numbering.decode(df) if self._numbering else df


def _build_transition_blocks(
    scratch: ScratchSpace, graph: Graph, weights: Sequence[str | None]
) -> tuple[VertexBlocks, EdgeBlocks]:
    """Partition the graph into blocks and compute each edge's transition probability."""
    share_columns = [f"share_{index}" for index in range(len(weights))]
    edges = graph.edges.select("src", "dst", *map(_weight_or_nan, weights)).toDF(
        "src", "dst", *share_columns
    )
    edges = scratch.store(edges)
    blocks = VertexBlocks.of(scratch, graph.ids(), edges)
    edge_blocks = blocks.link(edges.rows, share_columns)
    weight_stats = blocks.map(
        partial(scores.weigh_hubs, hubs=len(blocks.hubs)), edge_blocks.leaving
    )
    hub_totals, invalid_per_block = zip(*weight_stats.values().collect(), strict=True)
    if any(invalid_per_block):
        raise ValueError("some edges have a null, NaN or negative weight")
    transitions = blocks.map(
        partial(scores.as_shares, hub_totals=sum(hub_totals)), edge_blocks.leaving
    )
    scratch.hold(transitions).count()
    scratch.let_go(edge_blocks.leaving)
    return blocks, EdgeBlocks(transitions, edge_blocks.arriving)


def _weight_or_nan(weight: str | None) -> Column:
    """Return the edge weight, or NaN if it is invalid."""
    if weight is None:
        return lit(1.0)
    return when(is_valid_weight(weight), col(weight).cast("double")).otherwise(math.nan)
