"""Toxicity scoring with naive Bayes-weighted character n-grams (Wang and Manning, 2012).

Each feature is a binary indicator for a hashed character n-gram, scaled by its log-count ratio
between toxic and non-toxic documents. A logistic regression is fitted on these features.
N-grams come from lower-cased words. Digits and symbols are kept, as they often obfuscate profanity.
"""

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, sqrt

from graphtables.llm.common.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_value_counts,
    to_list_array,
)
from graphtables.llm.common.batches import MEGABYTE, annotate, map_text_batches
from graphtables.llm.common.fitting import (
    ScaledBinaryMatrix,
    SampleLimits,
    fit_logistic,
    sample_labelled_docs,
    deduplicate_labels,
    sigmoid,
    join_labels,
)
from graphtables.llm.common.words import TokenizedTexts, hash_char_ngrams, split_words
from graphtables.plans.scratch import ScratchSpace

NUM_BUCKETS = 2**22

_NGRAM_SIZES = range(3, 8)

# Trimmed from both ends of a word, unless the word consists only of these characters.
_PUNCTUATION = ".,;:!?\"'()"

# Extra bucket that stores the document count alongside the n-gram counts.
_DOC_COUNT_BUCKET = NUM_BUCKETS

# An n-gram is selected only if its log-count ratio is over this many standard errors from zero.
_MIN_Z_SCORE = 2.0

_FETCH_PARTITIONS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram `buckets`, their log-count `ratios`, and the regression coefficients."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def present(self, texts: pa.Array) -> pa.ListArray:
        """Return the indices of the features present in each text."""
        bucket_to_feature = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        words, ngrams = _extract_word_ngrams(texts)
        offsets, buckets = from_list_array(ngrams)
        features = bucket_to_feature[buckets]
        is_selected = features >= 0
        return _deduplicate_lists(
            words.expand(
                to_list_array(
                    lengths_to_offsets(is_selected)[offsets], features[is_selected]
                )
            )
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_matrix = ScaledBinaryMatrix(
            *from_list_array(self.present(texts)), self.ratios
        )
        return sigmoid(feature_matrix.times(self.weights) + self.bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    l2: float = 1.0,
    sample_limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a toxicity model on `labels` (`doc_id`, and `toxic` as 0 or 1).

    Log-count ratios are computed over all labelled texts and kept if significantly different from
    zero. Texts are deduplicated per label, since duplicates would make ordinary n-grams look
    predictive. Only the regression is fitted on a sample, bounded by `sample_limits`. Null labels
    are ignored, and a document with both labels is toxic. Without labels every score is 0.5.
    """
    labelled_docs = join_labels(
        docs, deduplicate_labels(labels, "toxic").filter(col("label").isin(0, 1))
    )
    buckets, ratios = _log_count_ratios(labelled_docs)
    model = ToxicityModel(buckets, ratios, np.zeros(len(ratios)))
    weights, bias = fit_logistic(
        *_collect_training_data(
            sample_labelled_docs(labelled_docs, sample_limits), model
        ),
        l2,
    )
    return replace(model, weights=weights, bias=bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a `score` from 0 to 1 for every row, including duplicates.

    Texts are not truncated. A null or empty text scores the same as one with no selected n-grams.
    """
    return annotate(docs, lambda texts: [model.score(texts)], "score double", keep)


def _collect_training_data(
    sample: DataFrame, model: ToxicityModel
) -> tuple[ScaledBinaryMatrix, np.ndarray]:
    """Collect the feature matrix and labels one partition at a time to avoid a second copy."""

    def serialize_features(texts: pa.Array) -> Sequence:
        return [[row.values.to_numpy().tobytes() for row in model.present(texts)]]

    offsets = [0]
    column_indices = array("i")
    labels = []
    with ScratchSpace(sample.sparkSession) as scratch:
        feature_rows = scratch.store(
            annotate(sample, serialize_features, "features binary", ["label", "draw"])
        ).rows
        sorted_rows = feature_rows.repartitionByRange(
            _FETCH_PARTITIONS, "draw"
        ).sortWithinPartitions("draw")
        for label, _, features in sorted_rows.toLocalIterator():
            column_indices.frombytes(features)
            offsets.append(len(column_indices))
            labels.append(label)
    return ScaledBinaryMatrix(
        np.array(offsets), np.asarray(column_indices), model.ratios
    ), np.array(labels)


def _log_count_ratios(labelled_docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    schema = "bucket int, other long, toxic long"
    texts = labelled_docs.select("text", "label").distinct()
    partial_counts = map_text_batches(
        texts, _count_document_frequencies, schema, ["label"], MEGABYTE // 2
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("other", "toxic")]
    with ScratchSpace(labelled_docs.sparkSession) as scratch:
        counts = scratch.store(partial_counts.groupBy("bucket").agg(*sum_exprs)).rows
        doc_counts = counts.filter(col("bucket") == _DOC_COUNT_BUCKET).first()
        if not (doc_counts and doc_counts["toxic"] and doc_counts["other"]):
            return np.zeros(0, np.int32), np.zeros(0)
        # Smooth in proportion to class size so that an unseen n-gram has a log ratio of zero.
        prior_odds = doc_counts["toxic"] / doc_counts["other"]
        toxic_count = col("toxic") + 1
        other_count = col("other") + 1 / prior_odds
        log_ratio = log(toxic_count / other_count / prior_odds)
        significance_margin = F.abs(log_ratio) - _MIN_Z_SCORE * sqrt(
            1 / toxic_count + 1 / other_count
        )
        selected = counts.filter(significance_margin > 0).select(
            "bucket", log_ratio.alias("ratio")
        )
        selected = selected.toArrow().sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(slices: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Count each n-gram's document frequency per class within one task."""
    counts = np.zeros((2, NUM_BUCKETS + 1), np.int32)
    for batch in slices:
        words, ngrams = _extract_word_ngrams(batch["text"])
        doc_ngrams = _deduplicate_lists(words.expand(ngrams))
        for label, class_counts in enumerate(counts):
            class_ngrams = doc_ngrams.filter(batch["label"].to_numpy() == label)
            np.add.at(class_counts, class_ngrams.flatten().to_numpy(), np.int32(1))
            class_counts[_DOC_COUNT_BUCKET] += len(class_ngrams)
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield nonzero_buckets, *counts.take(nonzero_buckets, axis=1)


def _extract_word_ngrams(texts: pa.Array) -> tuple[TokenizedTexts, pa.ListArray]:
    """Return each text's distinct normalized words and each word's hashed n-grams."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.distinct)
    trimmed = pc.ascii_trim(lowercased, _PUNCTUATION)
    normalized = pc.if_else(
        pc.equal(trimmed, ""), lowercased, trimmed
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    offsets, codes, _ = segment_value_counts(
        offsets_to_segment_ids(words.offsets), codes, len(texts)
    )
    ngrams = hash_char_ngrams(normalized.dictionary, _NGRAM_SIZES, NUM_BUCKETS)
    return TokenizedTexts(normalized.dictionary, codes, offsets), ngrams


def _deduplicate_lists(lists: pa.ListArray) -> pa.ListArray:
    offsets, values = from_list_array(lists)
    return to_list_array(
        *segment_value_counts(offsets_to_segment_ids(offsets), values, len(lists))[:2]
    )
