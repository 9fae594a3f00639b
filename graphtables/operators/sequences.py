"""Rank items by PageRank over their transitions in sequences, such as order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from graphtables.operators.ranking import MAX_ITER, RESET_PROB, validate_pagerank_params
from graphtables.operators.transitions import propagate_scores, scale_to_total
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.loops import FIXED_CHECKPOINT_INTERVAL, run_iterations
from graphtables.plans.scratch import ScratchSpace, materialize
from graphtables.plans.skew import skew_join

_POSITION_KEYS = ["sequence", "place"]


def rank_successors(
    items: DataFrame,
    entries: DataFrame,
    reset_prob: float = RESET_PROB,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Return `id, in_degree, pagerank` for the graph linking each item to its direct successors.

    `items` has a unique `id`, and `entries` has `sequence, place, id`. Every entry links to every
    entry at the next position in its sequence. The edge count could be quadratic, so rank is routed
    through intermediate position vertices, which gives the same sums with two edges per entry.
    """
    validate_pagerank_params([reset_prob], [max_iter])
    ids = items.select("id")
    entries = entries.select("sequence", col("place").cast("bigint"), "id").dropna()
    valid_entries = skew_join(entries, ids, "id", "left_semi")
    entry_counts = materialize(
        valid_entries.groupBy(*_POSITION_KEYS, "id").agg(count("*").alias("copies"))
    )
    position_sizes = entry_counts.groupBy(*_POSITION_KEYS).agg(
        F.sum("copies").alias("size")
    )
    ranks = _compute_two_hop_pagerank(
        ids, entry_counts, position_sizes, reset_prob, max_iter
    )
    incoming = skew_join(
        entry_counts, _increment_position(position_sizes), _POSITION_KEYS
    )
    in_degrees = incoming.groupBy("id").agg(
        F.sum(col("copies") * col("size")).alias("edges")
    )
    return ranks.join(in_degrees, "id", "left").select(
        "id", zeroifnull("edges").alias("in_degree"), "pagerank"
    )


def _increment_position(rows: DataFrame) -> DataFrame:
    return rows.withColumn("place", col("place") + 1)


def _compute_two_hop_pagerank(
    ids: DataFrame,
    entry_counts: DataFrame,
    position_sizes: DataFrame,
    reset_prob: float,
    max_iter: int,
) -> DataFrame:
    position = struct(*_POSITION_KEYS)
    entry_count = col("copies").cast("double")
    outgoing = skew_join(
        _increment_position(entry_counts), position_sizes, _POSITION_KEYS
    )
    bipartite_edges = (
        outgoing.select("id", position, entry_count * col("size")),
        entry_counts.select(position, "id", entry_count),
    )
    rank = reset_prob + (1 - reset_prob) * zeroifnull("score")
    with ScratchSpace(ids.sparkSession) as scratch:
        edge_tables = [
            scratch.store(edges.toDF("src", "dst", "share"))
            for edges in bipartite_edges
        ]
        to_positions, to_items = (
            EdgeLayout(scratch, edges, normalize=["share"]) for edges in edge_tables
        )

        def update_ranks(ranks: DataFrame) -> DataFrame:
            contributions = propagate_scores(
                to_items, propagate_scores(to_positions, ranks)
            )
            return ids.join(contributions, "id", "left").select(
                "id", rank.alias("score")
            )

        initial_ranks = ids.withColumn("score", lit(1.0))
        ranks = run_iterations(
            scratch,
            initial_ranks,
            update_ranks,
            max_iter,
            FIXED_CHECKPOINT_INTERVAL // 2,
            score=F.sum("score"),
        )
        return scratch.keep(ranks).select(
            "id", scale_to_total(ranks, "score").alias("pagerank")
        )
