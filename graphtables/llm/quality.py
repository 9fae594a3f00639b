"""Document quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector scores a document's hashed features. Ordered thresholds convert the score to
`P(grade >= g) = sigmoid(score - threshold[g])` for every grade above the lowest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from graphtables.llm.common.arrays import (
    from_list_array,
    mix64,
    offsets_to_segment_ids,
    segment_value_counts,
    to_list_array,
)
from graphtables.llm.common.batches import MEGABYTE, annotate
from graphtables.llm.common.fitting import (
    SampleLimits,
    CsrMatrix,
    sample_labelled_docs,
    minimize,
    deduplicate_labels,
    sigmoid,
    join_labels,
)
from graphtables.llm.common.words import TokenizedTexts, split_words

# Number of hash buckets reserved for each feature family: words, word-shape bigrams, repeat
# distances, and document lengths.
_FAMILY_BUCKETS = (2**16, 2**12, 2**5, 2**5)
BUCKETS = sum(_FAMILY_BUCKETS)

# Word shapes keep punctuation and map each run of capitals, other letters or digits to one symbol.
_SHAPES = {r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\pN+": "9"}

# Approximate second derivative of a well-fitted document's loss with respect to its score.
_CURVATURE = 0.002


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ascending `grades`, shared `weights`, and `thresholds` between grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return grade probabilities as an array of shape (texts, grades)."""
        scores = extract_text_features(texts).times(self.weights)
        tail_probs = sigmoid(scores[:, None] - _pad_thresholds(self.thresholds))
        return tail_probs[:, :-1] - tail_probs[:, 1:]


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    l2: float = 0.1,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model on a sample of `ratings` (`doc_id` and an integer `grade`; higher is better).

    Null grades are ignored, and duplicate ratings resolve to the document's highest grade. With
    only one distinct grade the model always predicts that grade; with none, it predicts grade 0.
    """

    def featurize(texts: pa.Array) -> Sequence:
        matrix = extract_text_features(texts)
        return to_list_array(matrix.offsets, matrix.columns), to_list_array(
            matrix.offsets, matrix.values
        )

    train_df = sample_labelled_docs(
        join_labels(docs, deduplicate_labels(ratings, "grade")), limits
    )
    schema = "columns array<int>, values array<float>"
    examples = (
        annotate(train_df, featurize, schema, ["label", "draw"])
        .toArrow()
        .sort_by("draw")
    )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.zeros(BUCKETS), np.zeros(0)
        )
    offsets, columns = from_list_array(examples["columns"])
    features = CsrMatrix(
        offsets,
        columns.astype(np.intp),
        from_list_array(examples["values"])[1],
        BUCKETS,
    )
    return QualityModel(grades, *fit_cumulative_link(features, levels, l2))


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `expected_grade`, and `tail_probability` = P(grade >= min_grade).

    Every row, including duplicates, is graded on its full text. Null text is treated as empty.
    """

    def predict(texts: pa.Array) -> Sequence:
        probs = model.probabilities(texts)
        return probs @ model.grades, np.clip(probs @ (model.grades >= min_grade), 0, 1)

    schema = "expected_grade double, tail_probability double"
    return annotate(docs, predict, schema, keep, MEGABYTE)


def fit_cumulative_link(
    rows: CsrMatrix, levels: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds for `levels`, which must be contiguous from 0.

    Thresholds are parameterized by the first threshold and the log gaps to keep them ordered.
    """
    num_thresholds = int(levels.max())

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(params[rows.width + 1 :])
        return params[: rows.width], np.cumsum([params[rows.width], *gaps])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = rows.times(weights)
        bounds = _pad_thresholds(thresholds)
        low, high = bounds[levels], bounds[levels + 1]
        gap_term = -np.expm1(low - high)
        losses = (
            np.logaddexp(0, low - scores)
            + np.logaddexp(0, scores - high)
            - np.log(gap_term)
        )
        p_below = sigmoid(low - scores)
        p_above = sigmoid(scores - high)
        barrier_grad = 1 / gap_term - 1
        threshold_grad = np.bincount(levels, p_below + barrier_grad)[1:]
        threshold_grad -= np.bincount(levels, p_above + barrier_grad)[:-1]
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = rows.transposed_times(p_above - p_below) + l2 * weights
        return losses.sum() + l2 / 2 * weights @ weights, np.append(
            weight_grad, gap_grad
        )

    sum_squares = np.append(
        np.bincount(rows.columns, rows.values**2, rows.width),
        [len(levels)] * num_thresholds,
    )
    return unpack(
        minimize(objective, np.zeros(len(sum_squares)), l2 + _CURVATURE * sum_squares)
    )


def extract_text_features(texts: pa.Array) -> CsrMatrix:
    """Return hashed features: the square root of the fraction of a text's words in each bucket.

    Each word maps to one bucket per feature family, so each family has unit L2 norm per text.
    """
    words = split_words(texts)
    text_indices = offsets_to_segment_ids(words.offsets)
    shapes = words.distinct
    for pattern, symbol in _SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    lowercased = TokenizedTexts(
        pc.utf8_lower(words.distinct), words.codes, words.offsets
    )
    families = [
        lowercased.shingles(1),
        TokenizedTexts(shapes, words.codes, words.offsets).shingles(2),
        _log2_bucket(
            _repeat_distances(
                mix64(lowercased.shingles(2) + text_indices.astype(np.uint64))
            )
        ),
        _log2_bucket(words.counts)[text_indices],
    ]
    family_starts = np.cumsum([0, *_FAMILY_BUCKETS[:-1]])
    buckets = [
        start + (family % np.uint64(size)).astype(np.int64)
        for family, start, size in zip(
            families, family_starts, _FAMILY_BUCKETS, strict=True
        )
    ]
    row_indices = np.tile(text_indices, len(families))
    offsets, columns, counts = segment_value_counts(
        row_indices, np.concatenate(buckets), len(texts)
    )
    frequencies = counts / np.repeat(words.counts, np.diff(offsets))
    return CsrMatrix(offsets, columns, np.sqrt(frequencies).astype(np.float32), BUCKETS)


def _repeat_distances(keys: np.ndarray) -> np.ndarray:
    """Return the distance to each key's previous occurrence, or 0 for its first occurrence."""
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(keys), np.int64)
    distances[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)
    return distances


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(counts + 1)).astype(np.uint64)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
