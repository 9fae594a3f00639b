"""The models are accurate on held-out data, deterministic, and free of target leakage."""

import math
import random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from graphtables.datasets import read_social_graph
from graphtables.learning.ages import predict_ages
from graphtables.learning.embeddings import embed_vertices
from graphtables.learning.relationships import predict_relationships
from graphtables.operators.social import friendship_subgraph
from graphtables.operators.structure import undirected_edges
from tests import brute_force
from tests.support import LINKS_SCHEMA, collect_by_id, table


@pytest.fixture(scope="module")
def social(spark, data_dir):
    return read_social_graph(spark, data_dir)


def test_age_predictions_beat_median_baseline_without_target_leakage(social):
    predictions = collect_by_id(predict_ages(social), "known_age", "predicted_age")
    labeled = {
        person: ages for person, ages in predictions.items() if ages[0] is not None
    }
    median_age = median(age for age, _ in labeled.values())
    mae = mean(abs(age - estimate) for age, estimate in labeled.values())
    assert mae <= 0.85 * mean(abs(age - median_age) for age, _ in labeled.values())
    assert len(predictions) == social.vertices.count()
    assert all(0 <= estimate <= 120 for _, estimate in predictions.values())

    person = min(labeled)
    modified_age = when(col("id") == person, 120).otherwise(col("age"))
    people_df = social.vertices.withColumn("age", modified_age).repartition(3)
    rerun_df = predict_ages(social.with_vertices(people_df))
    assert collect_by_id(rerun_df, "known_age", "predicted_age")[person] == (
        120,
        labeled[person][1],
    )


def test_friendships_score_above_follows_without_target_leakage(social):
    def collect_scores(graph):
        rows = predict_relationships(graph).collect()
        return {(src, dst): (label, score) for src, dst, label, score in rows}

    scores = collect_scores(social)
    friend_scores = [score for label, score in scores.values() if label == "friend"]
    follow_scores = [score for label, score in scores.values() if label == "follow"]
    assert brute_force.area_under_curve(friend_scores, follow_scores) >= 0.75
    assert all(0 <= score <= 1 for _, score in scores.values())

    pair = min(
        pair for pair in scores if scores[pair][0] == "friend" and pair[::-1] in scores
    )
    within_pair = col("src").isin(*pair) & col("dst").isin(*pair)
    modified_label = when(within_pair, "follow").otherwise(col("relationship"))
    relationships_df = social.edges.withColumn(
        "relationship", modified_label
    ).repartition(3)
    rerun_scores = collect_scores(social.with_edges(relationships_df))
    assert rerun_scores[pair] == ("follow", scores[pair][1])


def test_embedding_similarity_predicts_held_out_friendships(spark, social):
    rng = random.Random(15)
    edges = undirected_edges(friendship_subgraph(social)).collect()
    friend_pairs = sorted((a, b) for a, b in edges if a < b)
    held_out = set(rng.sample(friend_pairs, len(friend_pairs) // 10))
    train_graph = social.with_edges(
        table(spark, sorted(set(friend_pairs) - held_out), LINKS_SCHEMA)
    )
    vectors = collect_by_id(embed_vertices(train_graph), "embedding")
    assert all(
        len(v) == 16 and math.hypot(*v) == pytest.approx(1) for v in vectors.values()
    )

    def compute_similarities(pairs):
        return [
            np.dot(vectors[a], vectors[b])
            for a, b in pairs
            if a in vectors and b in vectors
        ]

    sampled_pairs = {tuple(sorted(rng.sample(sorted(vectors), 2))) for _ in range(3000)}
    negative_scores = compute_similarities(sampled_pairs - set(friend_pairs))
    assert (
        brute_force.area_under_curve(
            compute_similarities(friend_pairs), negative_scores
        )
        >= 0.9
    )
    assert (
        brute_force.area_under_curve(compute_similarities(held_out), negative_scores)
        >= 0.75
    )
    assert (
        collect_by_id(
            embed_vertices(train_graph.with_edges(train_graph.edges.repartition(5))),
            "embedding",
        )
        == vectors
    )
