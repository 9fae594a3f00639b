"""Classify relationships as friend or follow using graph structure and age features."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    log1p,
    struct,
    when,
    zeroifnull,
)

from graphtables.graph import Graph
from graphtables.learning.regression import LinearModels, each_model_but, fold_of
from graphtables.operators.cohesion import find_triangles
from graphtables.operators.numbering import VertexIndexer
from graphtables.operators.social import FOLLOW, FRIEND, known_age
from graphtables.operators.structure import both_ways, simple_edges
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join


def predict_relationships(graph: Graph, num_folds: int = 2) -> DataFrame:
    """Return `src, dst, known, friend_score` for each distinct directed edge, excluding self-loops.

    `known` is "friend" or "follow" if exactly one of the two was recorded. The score is the
    friendship probability from a logistic regression that uses no relationship value as a feature.
    Both directions of a pair share a fold, which is held out from the model that scores them.
    """
    features = {
        "returned": col("returned"),
        "shared_contacts": log1p(zeroifnull("shared")),
        "src_out_degree": log1p("src_out_degree"),
        "dst_in_degree": log1p("dst_in_degree"),
        "ages_known": col("age_gap").isNotNull(),
        "age_gap": log1p(zeroifnull("age_gap")),
    }
    fold = fold_of(num_folds, least("src", "dst"), greatest("src", "dst"))
    pairs = _build_pair_features(graph)
    training_df = pairs.filter(col("known").isNotNull())
    models = LinearModels(features, num_folds, logistic=True)
    models.fit(
        training_df.withColumn("model", each_model_but(fold, num_folds)),
        (col("known") == FRIEND).cast("double"),
    )
    scoring_df = pairs.withColumn("model", fold)
    return scoring_df.select(
        "src", "dst", "known", models.predict().alias("friend_score")
    )


def _build_pair_features(graph: Graph) -> DataFrame:
    is_forward = col("forward")
    is_friend, is_follow = (
        bool_or(is_forward & col("relationship").eqNullSafe(kind))
        for kind in (FRIEND, FOLLOW)
    )
    indexer = VertexIndexer(graph)
    ages = indexer.encode(graph.vertices.select("id", known_age().alias("age")))
    with ScratchSpace(graph.spark) as scratch:
        edges = simple_edges(
            indexer.graph.map_edges(both_ways),
            recorded=bool_or(is_forward),
            returned=bool_or(~is_forward),
            known=when(is_friend & ~is_follow, FRIEND).when(
                is_follow & ~is_friend, FOLLOW
            ),
        )
        edges = scratch.store(edges).rows
        vertex_features = (
            edges.groupBy(col("src").alias("id"))
            .agg(count_if("recorded"), count_if("returned"))
            .join(ages, "id")
        )
        pairs = edges.filter("recorded").join(
            _count_common_neighbours(edges), ["src", "dst"], "left"
        )
        for endpoint in ("src", "dst"):
            endpoint_features = vertex_features.toDF(
                endpoint,
                f"{endpoint}_out_degree",
                f"{endpoint}_in_degree",
                f"{endpoint}_age",
            )
            pairs = skew_join(pairs, endpoint_features, endpoint)
        pairs = pairs.withColumn("age_gap", F.abs(col("src_age") - col("dst_age")))
        return scratch.result(indexer.decode(pairs, "src", "dst"))


def _count_common_neighbours(edges: DataFrame) -> DataFrame:
    """Count the triangles containing each edge; return `src, dst, shared` in both directions."""
    edge_structs = [
        struct(col(src).alias("src"), col(dst).alias("dst"))
        for src, dst in combinations("abc", 2)
    ]
    triangle_edges = find_triangles(edges.select("src", "dst")).select(
        inline(array(*edge_structs))
    )
    counts = triangle_edges.groupBy("src", "dst").agg(count("*").alias("shared"))
    return both_ways(counts).drop("forward")
