"""Find each vertex's root in a forest of any depth, using a few small messages per vertex."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from graphtables.arrays import jumps
from graphtables.plans.packed import VertexBlocks, BlockState, choose_block_count
from graphtables.plans.scratch import ScratchSpace

_ROOTS_SCHEMA = "id bigint, root bigint, depth bigint"


def find_roots(scratch: ScratchSpace, links: DataFrame, count: int) -> DataFrame:
    """Return `id, root, depth` for each vertex in a forest.

    `links` has approximately `count` rows of integer `id, parent`, with a null parent for roots.

    Pointer jumping doubles each pointer's distance per round (Wyllie, 1979), but pointers stop at
    pseudo-randomly sampled vertices. Only the sampled vertices continue to the root; the others
    then resolve their root with a single lookup.
    """
    with ScratchSpace(scratch.spark) as loop_scratch:
        blocks = VertexBlocks(
            loop_scratch,
            links.limit(0),
            choose_block_count(scratch.spark, count),
            hubs=(),
        )
        links = links.select("id", coalesce("parent", "id").alias("parent"))
        partitioned_links = blocks.deal_vertices(
            links.withColumn("home", blocks.home("parent"))
        )
        state = BlockState(blocks, jumps.start_pointers, partitioned_links)
        while any(unresolved for _, unresolved in state.reports):
            include_all = not any(active for active, _ in state.reports)
            requests = blocks.exchange(
                partial(jumps.ask_ahead, everyone=include_all), state.parts
            )
            responses = blocks.exchange(jumps.tell_ahead, requests, state.parts)
            state.change(partial(jumps.jump, everyone=include_all), inbox=responses)
        roots = blocks.unpack(
            jumps.list_pointers, StructType.fromDDL(_ROOTS_SCHEMA), state.parts
        )
        id_casts = {
            name: col(name).cast(links.schema["id"].dataType) for name in ("id", "root")
        }
        return scratch.store(roots.withColumns(id_casts)).rows
