"""Tests for the k-means tree and nearest neighbour search against a brute-force reference."""

import math
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from graphtables.llm import neighbours, queries
from graphtables.llm.kmeans_tree import fit_tree
from graphtables.llm.neighbours import build_index, calibrate, search
from tests.llm.support import documents, read_stored_rows
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_knn(rows, query_ids, k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(np.float64)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        nearest = [
            idx for idx in np.lexsort([ids, distances])[: k + 1] if ids[idx] != query_id
        ][:k]
        for rank, idx in enumerate(nearest, start=1):
            yield query_id, rank, int(ids[idx]), float(distances[idx])


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = {
        (q, vec_id): score
        for q, _, vec_id, score in actual
        if (q, vec_id) in ground_truth
    }
    assert len(actual) == len(ground_truth)
    assert hits == pytest.approx({key: ground_truth[key] for key in hits}, rel=1e-12)
    return len(hits) / len(ground_truth)


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(2000, 8))
    tree = fit_tree(np.vstack([points, np.ones((1000, 8))]), branching=4, leaf_size=20)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(
        points[:20], tree.leaves_of(points[:20]), strict=True
    ):
        order = list(tree.best_bins(point))
        assert order[0] == assigned_leaf and sorted(order) == leaves


def test_recall_on_stored_embeddings(spark, large_corpus_dir):
    rows = read_stored_rows(large_corpus_dir, "embeddings", "vec_id", "embedding")
    expected = reference_knn(rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0])
    assert (
        recall(queries.nearest_neighbours(spark, large_corpus_dir).collect(), expected)
        >= 0.9
    )


def test_calibration_generalises_to_other_queries_and_skewed_leaf_is_split(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=30_000)] * 2
    points += rng.normal(size=points.shape)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = documents(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors, sample_rows=8000, leaf_size=16)
    visits = calibrate(index, vectors.filter("vec_id % 100 = 1"), k=10).visits
    assert visits < len(index.leaf_sizes) / 4
    assert sum(index.leaf_sizes.values()) == len(rows)

    rows_per_cell = Counter()
    for leaf, cells in neighbours._assign_cells(index.leaf_sizes).items():
        rows_per_cell.update(dict.fromkeys(cells, index.leaf_sizes[leaf] / len(cells)))
    assert (
        max(rows_per_cell.values())
        <= neighbours.CELL_ROWS
        < max(index.leaf_sizes.values())
    )

    result = search(index, vectors.filter("vec_id % 100 = 0"), 10, visits).collect()
    assert recall(result, reference_knn(rows, range(0, 30_000, 100))) >= 0.9
    assert sorted(row["vec_id"] for row in result if row["query_id"] == 300) == list(
        range(0, 30, 3)
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (-100, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [1.0, 0.0]),
        (9, [3e38, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (5, [7.0, 7.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors = documents(spark, rows, VECTORS_SCHEMA)
    result = search(
        build_index(vectors, branching=2, leaf_size=1), vectors, k=10, visits=1
    )
    assert_same_rows(
        result, reference_knn(valid_rows, [vec_id for vec_id, _ in valid_rows])
    )


def test_single_vector_has_no_neighbours(spark):
    vectors = documents(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    index = build_index(vectors)
    assert (
        search(index, vectors, 10, calibrate(index, vectors, 10).visits).collect() == []
    )


def test_each_dimensionality_is_searched_separately_even_if_missing_from_sample(spark):
    rng = np.random.default_rng(3)
    rows_per_dim = {2: 300, 3: 40, 7: 3, 9: 1}
    groups = [
        list(enumerate(rng.normal(size=(rows_per_dim[dim], dim)).tolist(), 1000 * dim))
        for dim in rows_per_dim
    ]
    vectors = documents(
        spark, [row for group in groups for row in group], VECTORS_SCHEMA
    )
    index = build_index(vectors, sample_rows=4, branching=4, leaf_size=8)
    assert calibrate(index, vectors, k=10).recall >= 0.95
    expected = [row for group in groups for row in reference_knn(group, dict(group))]
    assert_same_rows(search(index, vectors, k=10, visits=1000), expected)


def test_rows_scanned_per_query_stay_roughly_constant_as_table_grows(spark):
    rng = np.random.default_rng(4)
    avg_rows_scanned = []
    for size in (5000, 80_000):
        points = rng.normal(size=(size, 3)) + 20 * rng.integers(3, size=(size, 3))
        vectors = documents(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
        index = build_index(vectors, sample_rows=500)
        visits = calibrate(index, vectors.filter("vec_id < 100"), k=10).visits
        bins = [
            list(islice(index.forest.best_bins(point), visits))
            for point in points[:100]
        ]
        avg_rows_scanned.append(
            sum(index.leaf_sizes.get(leaf, 0) for leaves in bins for leaf in leaves)
            / 100
        )
    assert avg_rows_scanned[1] < 3 * avg_rows_scanned[0]
