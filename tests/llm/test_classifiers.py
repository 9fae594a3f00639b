"""Tests for toxicity scoring and quality grading. The toxic words are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit

from graphtables.llm import queries
from graphtables.llm.common.arrays import lengths_to_offsets
from graphtables.llm.common.fitting import ScaledBinaryMatrix, CsrMatrix
from graphtables.llm.quality import fit_cumulative_link, fit_quality, grade_quality
from graphtables.llm.tables import read_table
from graphtables.llm.toxicity import fit_toxicity, score_toxicity
from tests.brute_force import area_under_curve
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words, read_stored_rows
from tests.support import collect_by_id, table

LABELS = "doc_id bigint, toxic int"
RATINGS = "doc_id bigint, grade int"


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        " ".join(random_words(i, 30) + ["zorkling"] * (i % 4 == 0)) for i in range(200)
    ]
    labels = table(
        spark, [(i, int(i % 4 == 0)) for i in range(200)] + [(1, None)], LABELS
    )
    return fit_toxicity(documents(spark, enumerate(texts)), labels)


def test_detects_held_out_toxic_documents(spark, large_corpus_dir):
    result = queries.toxicity_scores(spark, large_corpus_dir).filter("held_out")
    scores = collect_by_id(result, "score", key="doc_id")
    labels = dict(read_stored_rows(large_corpus_dir, "labels", "doc_id", "toxic"))
    non_toxic, toxic = (
        np.array([scores[i] for i in scores if labels.get(i) == c]) for c in (0, 1)
    )
    assert area_under_curve(toxic, non_toxic) >= 0.97
    assert np.mean(toxic >= 0.5) >= 0.85 and np.mean(non_toxic >= 0.5) <= 0.01


@pytest.mark.parametrize("copies", [50, 2000])
def test_held_out_recall_is_robust_to_duplicates_of_long_toxic_text(
    spark, large_corpus_dir, copies
):
    docs = read_table(spark, large_corpus_dir, "documents")
    labeled_df = docs.join(read_table(spark, large_corpus_dir, "labels"), "doc_id")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_df = labeled_df.filter(~held_out).select("doc_id", "text", "toxic")
    (long_text,) = train_df.filter("doc_id = 7517 AND toxic = 1").select("text").first()
    train_df = train_df.union(
        spark.range(-copies, 0).select("id", lit(long_text), lit(1))
    )
    scored = score_toxicity(
        labeled_df.filter(held_out), fit_toxicity(train_df, train_df), ["toxic"]
    ).collect()
    non_toxic, toxic = (
        [score >= 0.5 for label, score in scored if label == c] for c in (0, 1)
    )
    assert np.mean(toxic) >= 0.85 and np.mean(non_toxic) <= 0.01


def test_detects_toxic_word_among_many_more_significant_ngrams(spark):
    toxic_passage = random_words(0, 500, vocabulary=10**9)
    suffixes = [toxic_passage] * 40 + [["zorkling"]] * 15 + [[]] * 145
    docs = documents(
        spark,
        [
            (i, " ".join(random_words(i, 30) + suffix))
            for i, suffix in enumerate(suffixes)
        ],
    )
    labels = table(
        spark, [(i, int(bool(suffix))) for i, suffix in enumerate(suffixes)], LABELS
    )
    model = fit_toxicity(docs, labels)
    toxic_score, non_toxic_score = model.score(pa.array(["zorkling", "calm"]))
    assert toxic_score > 0.5 > non_toxic_score
    assert len(model.buckets) > 10_000


def test_obfuscated_word_scores_match_reference_naive_bayes_logistic_regression(spark):
    def char_ngrams(text):
        words = [f" {word} " for word in text.split()]
        return {
            w[pos : pos + n]
            for w in words
            for n in range(3, 8)
            for pos in range(len(w) + 1 - n)
        }

    toxic = np.arange(120) % 4 == 0
    texts = [
        " ".join(random_words(i, 6, 20) + ["@$$ 5#!7"] * int(label))
        for i, label in enumerate(toxic)
    ]
    doc_ngrams = list(map(char_ngrams, texts))
    doc_freq = Counter(
        (ngram, label)
        for ngrams, label in zip(doc_ngrams, toxic, strict=True)
        for ngram in ngrams
    )
    columns = [np.ones(len(texts))]
    for ngram in set().union(*doc_ngrams):
        n_toxic = doc_freq[ngram, True] + 1
        n_non_toxic = doc_freq[ngram, False] + 3
        if abs(log_ratio := math.log(3 * n_toxic / n_non_toxic)) > 2 * math.sqrt(
            1 / n_toxic + 1 / n_non_toxic
        ):
            columns.append([log_ratio * (ngram in ngrams) for ngrams in doc_ngrams])
    features = np.array(columns).T
    weights = np.zeros(len(columns))
    penalty = np.diag(np.arange(len(columns)) > 0)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probs * (1 - probs) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - toxic) + penalty @ weights
        )

    docs = documents(spark, enumerate(texts))
    labels = enumerate(map(int, toxic))
    scores = fit_toxicity(docs, table(spark, labels, LABELS)).score(pa.array(texts))
    assert list(scores > 0.5) == list(toxic)
    assert scores == pytest.approx(probs, abs=0.02)


def test_scaled_binary_matrix_products_match_dense_matrix():
    rng = np.random.default_rng(2)
    mask = rng.random((7, 300_000)) < np.array([0, 0.4, 0.3, 1, 0, 0.6, 0])[:, None]
    (scales, weights), row_weights = rng.normal(size=(2, 300_000)), rng.normal(size=7)
    matrix = ScaledBinaryMatrix(
        lengths_to_offsets(mask.sum(axis=1)), mask.nonzero()[1], scales
    )
    assert np.allclose(matrix.times(weights), (mask * scales) @ weights)
    assert np.allclose(
        matrix.transposed_times(row_weights), row_weights @ (mask * scales)
    )


def test_features_are_scaled_by_their_log_count_ratios(toxicity):
    (features,) = toxicity.present(pa.array(["Zorkling, zorkling!"])).to_pylist()
    assert len(features) == sum(len(" zorkling ") - size + 1 for size in range(3, 8))
    assert toxicity.ratios[features] == pytest.approx(math.log((51 / 50) / (3 / 150)))


def test_detects_toxic_word_in_variant_form_and_at_end_of_long_text(spark, toxicity):
    rows = [
        (1, "ZORKLINGS!!"),
        (2, "calm " * 500_000 + "zorkling"),
        (3, "calm " * 500_000),
    ]
    scores = collect_by_id(
        score_toxicity(documents(spark, rows), toxicity), "score", key="doc_id"
    )
    assert min(scores[1], scores[2]) > 0.5 > scores[3]


def test_edge_case_rows_are_scored_as_non_toxic(spark, toxicity):
    scores = [
        row[1]
        for row in score_toxicity(documents(spark, EDGE_CASE_ROWS), toxicity).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (4, 1)], 5 / 6)])
def test_scores_equal_base_rate_with_fewer_than_two_classes(spark, labels, expected):
    docs = documents(spark, EDGE_CASE_ROWS[:6])
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, labels, LABELS)))
    assert [row["score"] for row in scored.collect()] == pytest.approx(
        [expected] * 6, abs=1e-3
    )


def test_rejects_held_out_low_quality_documents(spark, large_corpus_dir):
    result = queries.quality_grades(spark, large_corpus_dir).filter("held_out")
    keep = collect_by_id(result, "keep", key="doc_id")
    labels = read_stored_rows(large_corpus_dir, "labels", "doc_id", "quality")
    low_quality, high_quality = (
        [keep[i] for i, label in labels if label == c and i in keep] for c in (0, 1)
    )
    assert np.mean(high_quality) >= 0.99 and np.mean(low_quality) <= 0.05

    # A single score must rank toxic text between low-quality and clean text, so that grade has the largest error.
    expected = collect_by_id(result, "expected_grade", key="doc_id")
    errors = {0: [], 1: [], 2: []}
    for doc_id, quality, toxic in read_stored_rows(
        large_corpus_dir, "labels", "doc_id", "quality", "toxic"
    ):
        if doc_id in expected:
            errors[quality * (2 - toxic)].append(
                abs(expected[doc_id] - quality * (2 - toxic))
            )
    assert np.less(
        [np.mean(grade_errors) for grade_errors in errors.values()], [0.1, 0.6, 0.1]
    ).all()


def test_cumulative_link_fit_recovers_weights_and_thresholds():
    rng, count = np.random.default_rng(1), 20_000
    inputs = rng.normal(size=(count, 2))
    levels = np.searchsorted(
        [-1.0, 0.5, 3.0], inputs @ [2.0, -1.0] + rng.logistic(size=count)
    )
    features = CsrMatrix(
        np.arange(0, 2 * count + 1, 2), np.tile([0, 1], count), inputs.ravel(), 2
    )
    weights, thresholds = fit_cumulative_link(features, levels, l2=0.01)
    assert [*weights, *thresholds] == pytest.approx([2, -1, -1, 0.5, 3], abs=0.1)


def make_graded_text(grade, seed):
    """Generate text with more words uppercased and suffixed with "!!" as the grade drops from 10 to 2."""
    rng = random.Random(seed)
    return " ".join(
        w if rng.random() < grade / 10 else f"{w.upper()}!!"
        for w in random_words(seed, 200)
    )


def test_predicts_five_grades_on_held_out_texts_and_edge_cases_stay_in_range(spark):
    grades = {i: 2 + 2 * (i % 5) for i in range(100, 500)}
    rows = [(i, make_graded_text(grade, i)) for i, grade in grades.items()]
    ratings = [(i, grade) for i, grade in grades.items() if i < 400] + [
        (1, 2),
        (2, None),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    graded = grade_quality(
        docs, fit_quality(docs, table(spark, ratings, RATINGS)), 7
    ).collect()
    assert len(graded) == len(rows + EDGE_CASE_ROWS)
    assert all(
        2 - 1e-9 <= expected <= 10 + 1e-9 and 0 <= tail_prob <= 1
        for _, expected, tail_prob in graded
    )
    held_out = [
        (grades[i], *prediction) for i, *prediction in graded if i in range(400, 500)
    ]
    assert np.mean([abs(grade - expected) for grade, expected, _ in held_out]) < 0.5
    assert (
        np.mean(
            [(grade >= 7) == (tail_prob >= 0.5) for grade, _, tail_prob in held_out]
        )
        >= 0.95
    )


def plain_features(text):
    words = text.split()
    lowered = text.lower().split()
    last_pos = {}
    counts = Counter()
    shapes = [re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word)) for word in words]
    for pos, word in enumerate(lowered):
        bigram = tuple(lowered[pos : pos + 2])
        distance, last_pos[bigram] = pos - last_pos.get(bigram, pos), pos
        counts.update([("word", word), ("shapes", *shapes[pos : pos + 2])])
        counts.update(
            [("repeat", distance.bit_length()), ("length", len(words).bit_length())]
        )
    return {name: math.sqrt(count / len(words)) for name, count in counts.items()}


def test_grades_match_reference_gradient_descent_on_unhashed_features(spark):
    levels = np.arange(120) % 3
    train_idx = np.arange(90)
    texts = [
        " ".join(
            w.upper() if pos % 4 > level else w
            for pos, w in enumerate(random_words(i, 5 + i % 19, 9))
        )
        for i, level in enumerate(levels)
    ]
    doc_features = list(map(plain_features, texts))
    features = np.array(
        [
            [doc.get(name, 0) for doc in doc_features]
            for name in set().union(*doc_features)
        ]
    ).T
    weights = np.zeros(features.shape[1])
    thresholds = np.array([-np.inf, -1, 1, np.inf])
    for _ in range(20_000):
        prob_at_least = 1 / (1 + np.exp(thresholds - (features @ weights)[:, None]))
        probs = -np.diff(prob_at_least)
        gradients = np.zeros_like(prob_at_least)
        gradients[train_idx, levels[train_idx]] = (
            1 / probs[train_idx, levels[train_idx]]
        )
        gradients = (
            (gradients - np.roll(gradients, 1, axis=1))
            * prob_at_least
            * (1 - prob_at_least)
        )
        weights += 0.004 * (gradients.sum(axis=1) @ features - weights)
        thresholds -= 0.004 * gradients.sum(axis=0)

    docs = documents(spark, enumerate(texts))
    ratings = enumerate(levels[train_idx].tolist())
    graded = grade_quality(
        docs, fit_quality(docs, table(spark, ratings, RATINGS), l2=1.0), 2
    )
    _, expected_grades, tail_probs = np.array(sorted(graded.collect())).T
    assert expected_grades == pytest.approx(probs @ [0, 1, 2], abs=0.01)
    assert tail_probs == pytest.approx(probs[:, 2], abs=0.01)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (0, 0)), ([(4, 3), (5, 3)], (3, 1))]
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, EDGE_CASE_ROWS[:6])
    graded = grade_quality(
        docs, fit_quality(docs, table(spark, ratings, RATINGS)), min_grade=1
    )
    assert {tuple(row[1:]) for row in graded.collect()} == {expected}
