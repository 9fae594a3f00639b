"""Hub and authority scores using HITS (Hyperlink-Induced Topic Search)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from graphtables.arrays.scores import (
    list_scores,
    receive_newest,
    send_newest,
    start_ranks,
)
from graphtables.graph import Graph, reverse
from graphtables.operators.transitions import scale_to_total
from graphtables.plans.packed import VertexBlocks, BlockState
from graphtables.plans.scratch import ScratchSpace

_SCORE_COLUMNS = ("hub", "authority")


def hubs_and_authorities(graph: Graph, max_iter: int = 10) -> DataFrame:
    """Return HITS scores (Kleinberg, 1999) as `id, hub, authority`.

    Each score column sums to 1, or to 0 if the graph has no edges.

    Hub scores start at 1. Each iteration sums them into their destinations' authority scores, then
    sums those back into hub scores. Scaling commutes with the sums, so intermediate normalization
    only has to keep the values in range.
    """
    if max_iter < 1:
        raise ValueError(f"there must be at least one iteration, not {max_iter}")
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(
            graph.edges.select("src", "dst", lit(1.0).alias("copies"))
        )
        blocks = VertexBlocks.of(scratch, graph.ids(), edges, sources=["src", "dst"])
        edges_by_direction = [
            blocks.link(df, ["copies"]) for df in (edges.rows, reverse(edges.rows))
        ]
        state, total = (
            BlockState(blocks, partial(start_ranks, rows=2, source=None), blocks.ids),
            1,
        )
        for edge_blocks in edges_by_direction * max_iter:
            state.step(
                edge_blocks,
                send_newest,
                partial(receive_newest, unit=total),
                edge_blocks.arriving,
            )
            total = sum(state.reports) or 1
        extract_scores = partial(list_scores, part="ranks")
        raw_scores = blocks.rows(
            extract_scores, "hub double, authority double", state.parts
        )
        scores = scratch.store(
            raw_scores, **{name: F.sum(name) for name in _SCORE_COLUMNS}
        )
        normalized = {
            name: scale_to_total(scores, name, to=1) for name in _SCORE_COLUMNS
        }
        return scratch.keep(scores).withColumns(normalized)
