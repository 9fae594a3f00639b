"""Language identification for documents that may mix languages.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates a document's language proportions, and a language is selected
only if it raises the likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).

Long tokens without spaces are split into word-sized chunks, each of which counts as a word. This
gives scripts that use no spaces the same weight as other scripts.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, struct

from graphtables.llm.common.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_value_counts,
    segment_sums,
    to_list_array,
)
from graphtables.llm.common.batches import MEGABYTE, annotate, column, map_text_batches
from graphtables.llm.common.words import (
    hash_char_ngrams,
    normalize_letters,
    split_words,
)

UNDETERMINED = "und"

# N-grams are hashed into this many buckets, which bounds the model at 1 MB per language.
BUCKETS = 2**17

# Bytes of letters per word when splitting long tokens. Shorter tokens still count as one word.
_WORD_BYTES = 8

# A task flushes its counts whenever it holds more than this many per-language tables.
_TABLES = 32

_NGRAM_SIZES = range(1, 5)

# Fraction of each language's probability mass spread uniformly over all n-grams, seen or not.
_SMOOTHING = 0.01

# Minimum word likelihood relative to its best language, since any text may contain proper names.
_FLOOR = 1e-4

_CONVERGENCE_TOLERANCE = 1e-3
_OUTPUT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and each language's observed n-gram `buckets`, sliced by `offsets`.

    `gains` are log-probabilities relative to an unseen bucket, a baseline shared by all languages.
    """

    languages: list[str]
    offsets: np.ndarray
    buckets: np.ndarray
    gains: np.ndarray

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense array of bucket gains for each language."""
        for start, stop in pairwise(self.offsets):
            table = np.zeros(BUCKETS, np.float32)
            table[self.buckets[start:stop]] = self.gains[start:stop]
            yield table


@dataclass(frozen=True)
class _WordLikelihoods:
    """Word `likelihoods` (languages by words) for a batch of documents.

    `repeats` holds term frequencies and `sizes` holds the number of distinct words per document.
    """

    likelihoods: np.ndarray
    repeats: np.ndarray
    sizes: np.ndarray

    def of(self, doc_mask: np.ndarray) -> Self:
        word_mask = np.repeat(doc_mask, self.sizes)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _WordLikelihoods(
            likelihoods, self.repeats[word_mask], self.sizes[doc_mask]
        )

    def weighed(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.sizes, axis=1)

    def totals(self, per_word: np.ndarray | float) -> np.ndarray:
        return segment_sums(per_word * self.repeats, lengths_to_offsets(self.sizes))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on documents with a non-null `lang` and at least one letter in `text`.

    Any number of labels is supported. Counts are stored sparsely, so a rare or misspelt label
    costs little. Each task pre-aggregates its counts before the shuffle.
    """
    labeled_docs = docs.select(col("lang").cast("string"), "text").dropna()
    schema = "lang string, bucket int, n double"
    partial_counts = map_text_batches(
        labeled_docs, _count_ngrams, schema, ["lang"], 4 * MEGABYTE
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("lang")
    )
    labels = totals["lang"].combine_chunks().dictionary_encode()
    counts = totals["n"].to_numpy()
    lang_ids = labels.indices.to_numpy()
    probabilities = counts / np.bincount(lang_ids, counts)[lang_ids]
    gains = np.log1p((1 - _SMOOTHING) / _SMOOTHING * BUCKETS * probabilities).astype(
        np.float32
    )
    offsets = lengths_to_offsets(np.bincount(lang_ids))
    return LanguageModel(
        labels.dictionary.to_pylist(), offsets, totals["bucket"].to_numpy(), gains
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 2.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and `lang_pred, score, mixture` per row, including duplicates.

    `mixture` lists the selected languages by name with their shares of the words. `lang_pred` has
    the largest share, with ties broken by name. `score` is that share times the language's
    probability against all unselected languages. Each additional language must add
    `penalty * log(1 + words)` to the log-likelihood. A null text, a text without letters, or an
    empty model gives `und`, score 0 and an empty mixture.
    """
    # Limit the batch size, since likelihoods take one value per distinct word and language.
    batch_bytes = 16 * MEGABYTE // max(len(model.languages), 4)
    return annotate(
        docs,
        lambda texts: _identify_batch(texts, model, penalty),
        _OUTPUT_SCHEMA,
        keep,
        batch_bytes,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose identified language scores at least `min_score`, with all columns.

    A null `lang` is filled with the `identify_languages` prediction. An empty model cannot make
    predictions, so it drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    other_columns = [column(name) for name in docs.columns if name != "text"]
    packed = docs.select("text", struct(*other_columns).alias("row"))
    predictions = identify_languages(packed, model, keep=packed.columns)
    identified = predictions.filter((col("score") >= min_score) & (size("mixture") > 0))
    row_with_lang = (
        col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
    )
    return (
        identified.select("text", row_with_lang)
        .select("text", "row.*")
        .select(*map(column, docs.columns))
    )


def _extract_word_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return per-text offsets, dictionary codes and per-code n-grams for words with a letter."""
    tokens = split_words(texts)
    normalized = normalize_letters(tokens.distinct).dictionary_encode()
    ngram_offsets, buckets = from_list_array(
        hash_char_ngrams(normalized.dictionary, _NGRAM_SIZES, BUCKETS)
    )
    byte_lengths = pc.binary_length(normalized.dictionary).to_numpy()
    chunk_counts = np.maximum(byte_lengths // _WORD_BYTES, byte_lengths > 0)
    ngram_counts = np.diff(ngram_offsets)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    token_ids = offsets_to_segment_ids(chunk_offsets)
    codes = np.arange(chunk_offsets[-1], dtype=np.int32)
    split_points = lengths_to_offsets(ngram_counts * (chunk_counts > 0))[token_ids]
    split_points += (
        (codes - chunk_offsets[token_ids])
        * ngram_counts[token_ids]
        // chunk_counts[token_ids]
    )
    buckets = buckets[np.repeat(chunk_counts > 0, ngram_counts)]
    words = tokens.expand(to_list_array(chunk_offsets, codes).take(normalized.indices))
    return *from_list_array(words), to_list_array(
        np.append(split_points, len(buckets)), buckets
    )


def _count_ngrams(slices: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    def flush_counts() -> Iterator[Sequence]:
        while counts:
            language, table = counts.popitem()
            nonzero_buckets = np.flatnonzero(table)
            yield pa.repeat(language, len(nonzero_buckets)), nonzero_buckets, table[
                nonzero_buckets
            ]

    counts = defaultdict(lambda: np.zeros(BUCKETS))
    for batch in slices:
        for language in batch["lang"].unique():
            _, codes, ngrams = _extract_word_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            offsets, buckets = from_list_array(ngrams)
            frequencies = np.repeat(
                np.bincount(codes, minlength=len(ngrams)), np.diff(offsets)
            )
            counts[language.as_py()] += np.bincount(buckets, frequencies, BUCKETS)
            if len(counts) > _TABLES:
                yield from flush_counts()
    yield from flush_counts()


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> Sequence:
    offsets, codes, ngrams = _extract_word_ngrams(texts)
    offsets, codes, frequencies = segment_value_counts(
        offsets_to_segment_ids(offsets), codes, len(texts)
    )
    sizes = np.diff(offsets)
    labels = pa.array([*model.languages, UNDETERMINED])
    predicted_ids = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(model.languages)))
    if len(codes) and model.languages:
        has_words = sizes > 0
        likelihoods = _compute_word_likelihoods(ngrams, model).take(codes, axis=1)
        word_stats = _WordLikelihoods(
            likelihoods, frequencies.astype(np.float32), sizes[has_words]
        )
        fitted_shares, confidence = _select_languages(word_stats, penalty)
        shares[has_words], predicted_ids[has_words] = (
            fitted_shares.T,
            fitted_shares.argmax(axis=0),
        )
        score[has_words] = np.clip(fitted_shares.max(axis=0) * confidence, 0, 1)
    is_selected = shares > 0
    fields = [labels.take(np.nonzero(is_selected)[1]), pa.array(shares[is_selected])]
    mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
    return (
        labels.take(predicted_ids),
        score,
        to_list_array(lengths_to_offsets(is_selected.sum(axis=1)), mixture),
    )


def _compute_word_likelihoods(ngrams: pa.ListArray, model: LanguageModel) -> np.ndarray:
    """Return relative likelihoods (languages by words).

    Each n-gram size covers the word once, so log-likelihoods are averaged across sizes.
    """
    offsets, buckets = from_list_array(ngrams)
    gain_sums = [segment_sums(table[buckets], offsets) for table in model.tables()]
    loglik = np.array(gain_sums) / len(_NGRAM_SIZES)
    return np.exp(loglik - loglik.max(axis=0)) + np.float32(_FLOOR)


def _select_languages(
    word_stats: _WordLikelihoods, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return best-subset shares (languages by documents) and the confidence in each top language.

    Languages are added in descending order of unconstrained share. The unconstrained likelihood is
    an upper bound for every subset, so a document is skipped once even that bound cannot offset the
    penalty for another language.
    """
    monolingual_loglik = word_stats.totals(np.log(word_stats.likelihoods)).astype(
        np.float64
    )
    lang_penalty = penalty * np.log1p(word_stats.totals(1))
    unconstrained_shares, max_loglik = _estimate_shares(
        word_stats, np.ones(monolingual_loglik.shape, bool)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    shares = np.zeros(monolingual_loglik.shape)
    best_score = monolingual_loglik.max(axis=0) - lang_penalty
    np.put_along_axis(shares, monolingual_loglik.argmax(axis=0)[None], 1, axis=0)
    for num_langs in range(2, len(monolingual_loglik) + 1):
        can_improve = max_loglik - num_langs * lang_penalty > best_score
        if not can_improve.any():
            break
        candidate_shares, loglik = _estimate_shares(
            word_stats.of(can_improve), ranks[:, can_improve] < num_langs
        )
        candidate_score = loglik - num_langs * lang_penalty[can_improve]
        is_better = candidate_score > best_score[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        shares[:, improved], best_score[improved] = (
            candidate_shares[:, is_better],
            candidate_score[is_better],
        )
    top_loglik = np.take_along_axis(
        monolingual_loglik, shares.argmax(axis=0)[None], axis=0
    )
    unselected_odds = np.where(
        shares > 0, 0, np.exp(np.minimum(monolingual_loglik - top_loglik, 0))
    )
    return shares / shares.sum(axis=0), 1 / (1 + unselected_odds.sum(axis=0))


def _estimate_shares(
    word_stats: _WordLikelihoods, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM to convergence over the `allowed` languages and return shares and log-likelihoods."""
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    active_docs = np.arange(len(word_stats.sizes))
    active_stats = word_stats
    while len(active_docs):
        responsibility = active_stats.weighed(shares[:, active_docs])
        responsibility /= responsibility.sum(axis=0)
        new_shares = active_stats.totals(responsibility)
        new_shares /= new_shares.sum(axis=0)
        not_converged = (
            np.abs(new_shares - shares[:, active_docs]).max(axis=0)
            > _CONVERGENCE_TOLERANCE
        )
        shares[:, active_docs] = new_shares
        if not not_converged.all():
            active_docs = active_docs[not_converged]
            active_stats = active_stats.of(not_converged)
    return shares, word_stats.totals(np.log(word_stats.weighed(shares).sum(axis=0)))
