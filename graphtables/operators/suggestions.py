"""Exact friend-of-friend suggestions that avoid enumerating all pairs of a hub's friends.

Mutual non-hub friends are counted with a join that excludes high-degree vertices (hubs). For hubs,
each vertex instead holds a list of its adjacent hubs in descending order of degree, and the number
of hubs two vertices share is the size of their lists' intersection. There may be any number of
hubs.

Candidate pairs far outnumber edges, so they are shuffled once and never joined. The number of
aggregation tasks scales with the pair count, which is known in advance from the degrees.

Candidates that share only hubs are handled separately. Such a candidate is adjacent to the
lowest-degree shared hub, and is scored against the prefix of the hub list that ends at that hub.
All vertices with the same prefix rank that hub's friends identically, so they share one ranking,
and each reads only enough entries to skip its existing friends. The largest hub therefore has one
ranking, and the next has at most two.

Heavily overlapping hubs produce many rankings. These are joined to a hub's friends in tiles, and
each tile emits only the top candidates per ranking. Full hub lists are processed first, which gives
each vertex a score threshold (`bar`): the score of its current k-th suggestion. Rankings and
friends whose prefix is shorter than that threshold are pruned.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from graphtables.functions.scalars import digest
from graphtables.graph import Graph
from graphtables.operators.cohesion import neighbour_counts
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.structure import undirected_edges
from graphtables.plans.partitioning import get_shuffle_partitions
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import join_top_n_per_key, skew_join, top_k, union_all

HUB_DEGREE_THRESHOLD = 128

# Approximate tile size: rankings per tile, and total prefix entries per page of friends.
TILE_RANKINGS, PAGE_ENTRIES = 256, 2**15

# Pairs per task when aggregating and when only generating them; about 100 MB of memory either way.
PAIRS_COUNTED, PAIRS_MADE = 300_000, 1_500_000


def suggest_friends(
    graph: Graph, k: int = 10, hub_threshold: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return `id, position, candidate, shared_friends` for each vertex's top `k` non-neighbours.

    Candidates are ranked by shared neighbours, then by id; edge direction is ignored. Vertices with
    a degree above `hub_threshold` are treated as hubs. This affects performance, not the result.
    """
    indexer = VertexIndexer(graph, ordered=True)
    with ScratchSpace(graph.spark) as scratch:
        edges = scratch.store(undirected_edges(indexer.graph)).rows
        degree = col("neighbours")
        is_hub = degree > hub_threshold
        # Pairs per vertex: those among its friends, its own friendships and its top-k candidates.
        pairs_per_vertex = when(is_hub, 0).otherwise(degree * degree) + degree + k
        degree_table = scratch.store(
            neighbour_counts(edges), pairs=F.sum(pairs_per_vertex)
        )
        degrees = degree_table.rows
        num_pairs = degree_table.metrics["pairs"] or 0
        hubs = scratch.store(degrees.filter(is_hub).withColumnRenamed("id", "src")).rows
        hubs_by_degree = sort_array(collect_list(struct(-degree, "src")))
        hub_lists = skew_join(edges, hubs, "src").groupBy(col("dst").alias("id"))
        hub_lists = scratch.store(
            hub_lists.agg(hubs_by_degree["src"].alias("hubs"))
        ).rows
        hub_positions = hub_lists.select("*", posexplode("hubs").alias("place", "hub"))
        prefixes = hub_positions.withColumn(
            "prefix", F.slice("hubs", 1, col("place") + 1)
        )
        pages = scratch.store(_paginate_hub_friends(prefixes)).rows
        requests = prefixes.join(degrees, "id").withColumn("depth", degree + k + 1)
        is_full_list = size("prefix") == size("hubs")

        non_hub_edges = skew_join(edges, hubs, "src", "left_anti")
        friends = edges.toDF("id", "candidate")
        hub_candidates = _generate_hub_candidates(
            scratch, requests.filter(is_full_list).withColumn("bar", lit(1)), pages
        )
        pair_sources = [
            _find_mutual_friend_pairs(
                _mark_hubs(non_hub_edges.toDF("via", "id"), hubs), hub_lists, num_pairs
            ),
            _mark_hubs(friends, hubs).withColumn("are_friends", lit(True)),
            _mark_hubs(hub_candidates, hubs).withColumnRenamed(
                "shared_friends", "shared_hubs"
            ),
        ]
        suggestions = scratch.store(
            _leaders(
                _add_shared_hubs(_score_non_friend_pairs(pair_sources, num_pairs)), k
            )
        )

        score_thresholds = suggestions.rows.filter(col("position") == k).select(
            "id", "shared_friends"
        )
        requests = requests.join(
            score_thresholds.toDF("id", "bar"), "id", "left"
        ).fillna(1, "bar")
        requests = requests.filter(~is_full_list & (size("prefix") >= col("bar")))
        requests = scratch.store(requests.drop("hubs"))
        if requests.count:
            prefix_candidates = _generate_hub_candidates(scratch, requests.rows, pages)
            prefix_candidates = prefix_candidates.join(
                friends, friends.columns, "left_anti"
            )
            prefix_candidates = scratch.store(
                prefix_candidates.filter(col("id") != col("candidate"))
            )
            prefix_candidates = scratch.store(
                _get_distinct_top_k(prefix_candidates.rows, k),
                replaces=prefix_candidates,
            )
            suggestions = scratch.store(_merge_top_k(suggestions, prefix_candidates, k))
        return indexer.decode(scratch.keep(suggestions), "id", "candidate")


def _leaders(scored: DataFrame, k: int) -> DataFrame:
    top_candidates = top_k(scored, [desc("shared_friends"), "candidate"], k, per=["id"])
    return top_candidates.select("id", "position", "candidate", "shared_friends")


def _get_distinct_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs by keeping the highest score, then return the top `k` per `id`."""
    score = F.max("shared_friends").alias("shared_friends")
    return _leaders(scored.groupBy("id", "candidate").agg(score), k)


def _merge_top_k(
    current: MaterializedTable, additional: MaterializedTable, k: int
) -> DataFrame:
    """Merge two top-k tables with a single shuffle into partitions of bounded size.

    Each `id` has at most `2 * k` rows across both tables, so there are no hot keys.
    """
    combined = current.plus(additional)
    return _get_distinct_top_k(
        _repartition_by_keys(combined.rows, combined.count / PAIRS_COUNTED, "id"), k
    )


def _mark_hubs(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add `is_hub`: true where `id` is a hub, else null."""
    return skew_join(
        rows, hubs.select("src", lit(True)).toDF("id", "is_hub"), "id", "left"
    )


def _repartition_by_keys(
    rows: DataFrame, min_partitions: float, *keys: str
) -> DataFrame:
    """Repartition by `keys` into at least `min_partitions`, which Spark will not coalesce."""
    return rows.repartition(
        max(math.ceil(min_partitions), get_shuffle_partitions(rows.sparkSession)), *keys
    )


def _find_mutual_friend_pairs(
    non_hub_edges: DataFrame, hub_lists: DataFrame, num_pairs: int
) -> DataFrame:
    """Return one row per pair and mutual non-hub friend (`via`), with the pair's `shared_hubs`."""
    # `via` is never a hub, so the join has no hot keys.
    left = _repartition_by_keys(
        skew_join(non_hub_edges, hub_lists, "id", "left"), num_pairs / PAIRS_MADE, "via"
    )
    right = left.select("via", "id", "hubs").toDF("via", "candidate", "other_hubs")
    shared_hubs = _intersection_size("hubs", "other_hubs").alias("shared_hubs")
    is_path = lit(True).alias("is_path")
    return left.join(right, "via").select(
        "id", "candidate", "is_hub", is_path, shared_hubs
    )


def _score_non_friend_pairs(pair_sources: list[DataFrame], num_pairs: int) -> DataFrame:
    """Return non-friend pairs with their counts of mutual non-hub friends and shared hubs.

    A non-hub vertex's candidates are co-located in one partition, so only the top ones are shuffled
    further. A hub's candidates are salted across all partitions.
    """
    rows = union_all(pair_sources).filter(col("id") != col("candidate"))
    rows = rows.withColumn("salt", when(col("is_hub"), col("candidate")))
    return (
        _repartition_by_keys(
            rows.drop("is_hub"), num_pairs / PAIRS_COUNTED, "id", "salt"
        )
        .groupBy("id", "salt", "candidate")
        .agg(
            count("is_path").alias("shared_friends"),
            F.max("shared_hubs").alias("shared_hubs"),
            count("are_friends").alias("are_friends"),
        )
        .filter(col("are_friends") == 0)
    )


def _paginate_hub_friends(prefixes: DataFrame) -> DataFrame:
    """Return `hub, page, listed`: each hub's friends and their prefixes, in size-bounded pages."""
    page_counts = prefixes.groupBy("hub").agg(
        ceil(F.sum(size("prefix")) / PAGE_ENTRIES).alias("n")
    )
    page = pmod(xxhash64("id"), "n").alias("page")
    page_entries = collect_list(struct(col("id").alias("candidate"), "prefix")).alias(
        "listed"
    )
    return (
        skew_join(prefixes, page_counts, "hub").groupBy("hub", page).agg(page_entries)
    )


def _generate_hub_candidates(
    scratch: ScratchSpace, requests: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return `id, candidate, shared_friends` for each request's top candidates.

    Candidates are scored against the request's prefix and must meet its score threshold (`bar`).
    """
    keyed_requests = requests.withColumn("ranking", digest("prefix"))
    rankings = keyed_requests.groupBy("ranking", "hub", "prefix")
    rankings = rankings.agg(F.max("depth").alias("depth"), F.min("bar").alias("bar"))
    rankings = scratch.store(rankings).rows
    band_counts = rankings.groupBy("hub").agg(
        ceil(count("*") / TILE_RANKINGS).alias("n")
    )
    bands = skew_join(rankings, band_counts, "hub").withColumn(
        "band", pmod(F.hash("ranking"), "n")
    )
    replicated_pages = skew_join(pages, band_counts, "hub")
    replicated_pages = replicated_pages.withColumn(
        "band", explode(sequence(lit(0), col("n") - 1))
    ).drop("n")
    # Tiles are small but expensive to process, so fix the partition count to prevent coalescing.
    tile_keys = ["hub", "band", "page"]
    num_partitions = get_shuffle_partitions(scratch.spark)
    tiled = skew_join(
        bands, replicated_pages.select(*tile_keys), ["hub", "band"]
    ).repartition(num_partitions, *tile_keys)

    def score_candidate(friend: Column) -> Column:
        negated_score = -_intersection_size("prefix", friend["prefix"])
        return struct(
            negated_score.alias("lack"), friend["candidate"].alias("candidate")
        )

    eligible_friends = F.filter(
        "listed", lambda friend: size(friend["prefix"]) >= col("bar")
    )
    qualifying = F.filter(
        transform(eligible_friends, score_candidate),
        lambda entry: -entry["lack"] >= col("bar"),
    )
    top_per_tile = F.slice(
        sort_array(qualifying), 1, least("depth", size("listed")).cast("int")
    )
    entries = scratch.store(
        tiled.join(replicated_pages, tile_keys).select("ranking", inline(top_per_tile))
    ).rows
    keyed_requests = keyed_requests.select("id", "ranking", "depth")
    top_candidates = join_top_n_per_key(
        keyed_requests, entries, ["ranking"], ["lack", "candidate"], "depth"
    )
    return top_candidates.select(
        "id", "candidate", (-col("lack")).alias("shared_friends")
    )


def _add_shared_hubs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "shared_friends", col("shared_friends") + zeroifnull("shared_hubs")
    )


def _intersection_size(hubs: str, other_hubs: Column | str) -> Column:
    return array_size(array_intersect(hubs, other_hubs))
