"""Fixed-iteration PageRank: unweighted, weighted, personalized and parameter sweeps.

Ranks start at 1, and with reset probability p each iteration sets

    rank(v) = p + (1 - p) * sum of rank(u) * share(u, v) over the edges u -> v

Parallel edges and self-loops count. The rank of dangling vertices (no outgoing edges) is not
redistributed between iterations; the final ranks are normalized to sum to the vertex count.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from graphtables.arrays.scores import add_to_mixes
from graphtables.functions.scalars import round_score
from graphtables.graph import Graph, VertexId
from graphtables.operators.degrees import find_max_degree_vertex
from graphtables.operators.flow import PageRankSolver
from graphtables.operators.structure import drop_orphan_edges, require_vertex
from graphtables.operators.transitions import scale_to_total
from graphtables.plans.scratch import ScratchSpace, materialize
from graphtables.plans.skew import skew_join, top_k

RESET_PROB = 0.15
MAX_ITER = 10

# Default sweep grid: every combination of reset probability and iteration count.
SWEEP_RESET_PROBS = (0.15, 0.30, 0.45)
SWEEP_MAX_ITERS = (5, 10, 15)

# Hash buckets per requested top-k row, enough that few top rows collide in the same bucket.
_BUCKETS_PER_TOP_ROW = 8


def validate_pagerank_params(
    reset_probs: Sequence[float], max_iters: Sequence[int]
) -> None:
    """Raise `ValueError` for a reset probability outside (0, 1] or fewer than one iteration."""
    if not reset_probs or not all(0 < p <= 1 for p in reset_probs):
        raise ValueError(
            f"reset probabilities must lie in (0, 1], not {list(reset_probs)}"
        )
    if not max_iters or min(max_iters) < 1:
        raise ValueError(f"there must be at least one iteration, not {list(max_iters)}")


def transition_probabilities(graph: Graph) -> DataFrame:
    """Return `src, dst, share` per non-orphan edge, where `share` is 1 / out-degree of `src`."""
    # The count and the final join read the same rows and columns, so Spark reuses one shuffle.
    # This requires a non-nullable `src`; otherwise only one branch would get a null filter on it.
    edges = graph.edges.filter(col("src").isNotNull() & col("dst").isNotNull())
    edges = edges.select(coalesce("src", graph.id_literal(0)).alias("src"), "dst")
    valid_edges = drop_orphan_edges(graph.map_edges(lambda _: edges)).edges
    probabilities = valid_edges.groupBy("src").agg((1 / count("dst")).alias("share"))
    # Only known vertices have a `share`, so the final join already drops unknown sources.
    if not graph.ends_known:
        edges = skew_join(edges, graph.ids().distinct().toDF("dst"), "dst", "left_semi")
    # Use the same join keys as `skew_join`, so a skewed partition can be split. Calling it would
    # rename `src`, and Spark does not reuse a shuffle between a renamed column and the original.
    join_condition = [col("src") == col("id"), F.hash("src") == F.hash("id")]
    return edges.join(probabilities.toDF("id", "share"), join_condition).select(
        "src", "dst", "share"
    )


def pagerank(
    graph: Graph,
    reset_prob: float = RESET_PROB,
    max_iter: int = MAX_ITER,
    weight: str | None = None,
) -> DataFrame:
    """Return `id, pagerank` after exactly `max_iter` iterations.

    With `weight`, a vertex divides its rank in proportion to that edge column instead of evenly.
    """
    return pageranks(graph, {"pagerank": weight}, reset_prob, max_iter)


def pageranks(
    graph: Graph,
    weights: Mapping[str, str | None],
    reset_prob: float = RESET_PROB,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Return `id` and one rank column per entry of `weights`, sharing the passes over the edges.

    A zero-weight edge is treated as absent, so this can rank several versions of one graph.
    """
    validate_pagerank_params([reset_prob], [max_iter])
    sums = {name: F.sum(name) for name in weights}
    with ScratchSpace(graph.spark) as scratch:
        solver = PageRankSolver(scratch, graph, list(weights.values()))
        for _ in range(max_iter):
            solver.step(reset_prob)
        ranks = scratch.store(solver.rows(*weights), **sums)
        return scratch.keep(ranks).withColumns(
            {name: scale_to_total(ranks, name) for name in weights}
        )


def top_ranked(ranks: DataFrame, k: int = 10, per: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rows by `pagerank` with their `position`, breaking ties by lowest id."""
    scored = ranks.withColumn("_score", round_score("pagerank"))
    if per and k > 0:
        scored = _prefilter_top_k(scored, k, per)
    return top_k(scored, [desc("_score"), "id"], k, per).drop("_score")


def _prefilter_top_k(scored: DataFrame, k: int, per: Sequence[str]) -> DataFrame:
    """Filter to the candidates for each group's top `k` to avoid sorting the remaining rows.

    Rows are hashed into buckets. The `k`-th highest bucket maximum is a lower bound on the top
    `k` scores.
    """
    group_key = struct(*per)
    bucket = pmod(xxhash64("id"), lit(_BUCKETS_PER_TOP_ROW * k))
    bucket_maxima = scored.groupBy(*per, bucket).agg(F.max("_score").alias("_bar"))
    thresholds = top_k(
        bucket_maxima.select(group_key.alias("_of"), "_bar"), [desc("_bar")], k, ["_of"]
    )
    thresholds = materialize(
        thresholds.filter(col("position") == k).select("_of", "_bar")
    )
    is_pruned = (col("_score") < col("_bar")).eqNullSafe(True)
    return (
        scored.join(thresholds, group_key == col("_of"), "left")
        .filter(~is_pruned)
        .drop("_of", "_bar")
    )


def pagerank_sweep(
    graph: Graph,
    reset_probs: Sequence[float] = SWEEP_RESET_PROBS,
    max_iters: Sequence[int] = SWEEP_MAX_ITERS,
) -> DataFrame:
    """Return `setting, reset_prob, max_iter, id, pagerank` for every parameter combination.

    Settings are numbered from 1, by reset probability and then by iterations, both ascending.
    All are derived from one run without resets. If that gives x(i) after i iterations, the ranks
    after k iterations with p are (1 - p)^k * x(k) plus the sum of p * (1 - p)^i * x(i) over i < k.
    The default sweep therefore sends 15 values along each edge instead of 90.
    """
    validate_pagerank_params(reset_probs, max_iters)
    settings = list(
        product(sorted(set(map(float, reset_probs))), sorted(set(max_iters)))
    )
    rank_columns = [f"rank_{index}" for index in range(len(settings))]

    def compute_factors(i: int) -> list[float]:
        return [(1 - p) ** i * (p if i < k else float(i == k)) for p, k in settings]

    with ScratchSpace(graph.spark) as scratch:
        solver = PageRankSolver(scratch, graph)
        for iteration in range(1, max(max_iters) + 1):
            solver.step(
                0.0,
                partial(
                    add_to_mixes,
                    factors=compute_factors(iteration),
                    initial=compute_factors(0),
                ),
            )
        sums = {name: F.sum(name) for name in rank_columns}
        ranks = scratch.store(solver.rows(*rank_columns, part="mixes"), **sums)
        scratch.keep(ranks)
    result_structs = [
        struct(
            lit(index + 1).alias("setting"),
            lit(p).alias("reset_prob"),
            lit(k).alias("max_iter"),
            "id",
            scale_to_total(ranks, rank_columns[index]).alias("pagerank"),
        )
        for index, (p, k) in enumerate(settings)
    ]
    return ranks.rows.select(inline(array(*result_structs)))


def personalized_pagerank(
    graph: Graph,
    source: VertexId | None = None,
    reset_prob: float = RESET_PROB,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Return `id, score` with all rank starting at, and resetting to, `source`. Scores sum to 1.

    The source defaults to the vertex with the highest in-degree.
    """
    validate_pagerank_params([reset_prob], [max_iter])
    if source is None:
        source = find_max_degree_vertex(
            graph.ids(), drop_orphan_edges(graph).edges, "dst", lit(1)
        )
    else:
        require_vertex(graph, source)
        source = graph.spark.range(1).select(graph.id_literal(source)).first()[0]
    with ScratchSpace(graph.spark) as scratch:
        solver = PageRankSolver(scratch, graph, source=source)
        for _ in range(max_iter):
            solver.step(reset_prob)
        ranks = scratch.store(solver.rows("rank"), rank=F.sum("rank"))
        return scratch.keep(ranks).select(
            "id", scale_to_total(ranks, "rank", to=1).alias("score")
        )
