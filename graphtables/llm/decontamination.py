"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, represented as sets of word shingles with their
offsets. A document that meets the containment threshold must contain at least one of the window's
rarest shingles (its prefix), so only prefix shingles are joined. Length and position filters prune
candidates where the window cannot fit, and the rest are verified against the actual words.

Both sides stay distributed, so the benchmark can be any size. Finding matches scans the corpus
twice without shuffling it, because size-bounded Bloom filters pass only candidate shingles to the
join. A third scan counts the words in each document. Dropping contaminated documents replaces that
scan with two others, and shuffles only the texts that match an additional Bloom filter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from graphtables.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    remaining_lengths,
    to_list_array,
)
from graphtables.llm.common.batches import annotate, map_text_batches
from graphtables.llm.common.bloom import BloomFilter, build_bloom_filter, without_keys
from graphtables.llm.common.words import TokenizedTexts, split_words
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Words per shingle; a shorter item is a single shingle.
_SHINGLE_SIZE = 3


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for detecting overlap with a benchmark.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches an equal-length document span if at least a `containment` fraction of its shingles
    appear at the same offsets; 1 requires an exact match. A document is contaminated if matches
    cover at least a `max_share` fraction of its words.
    """

    window_words: int = 13
    containment: Fraction = Fraction(1)
    max_share: Fraction = Fraction(1, 20)

    def __post_init__(self) -> None:
        if self.window_words < _SHINGLE_SIZE or not 0 < self.containment <= 1:
            raise ValueError(
                f"windows need {_SHINGLE_SIZE} words or more, and a containment in (0, 1]"
            )


def find_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, item_ids, contaminated` for every row, including duplicates.

    `benchmark_df` must have `item_id` and `text` columns. Matching ignores ASCII case. `n_hit` is
    the number of words covered by matching windows, and `item_ids` lists the distinct matching
    items in ascending order. Null or empty text in either input has no words. Items with a null
    ID still count as matches but are omitted from `item_ids`.
    """
    keyed_df = docs_df.select("doc_id", "text", _text_key())
    word_counts_df = annotate(
        keyed_df,
        lambda texts: [_tokenize(texts).counts],
        "n_words long",
        ["doc_id", "text_key"],
    )
    joined_df = skew_join(
        word_counts_df,
        _find_matching_texts(docs_df, benchmark_df, rule),
        "text_key",
        "left",
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `find_overlap` would flag as contaminated, preserving all columns."""
    contaminated_df = (
        _find_matching_texts(docs_df, benchmark_df, rule)
        .filter("contaminated")
        .select("text_key")
    )
    keyed_df = docs_df.select(struct("*").alias("row"), _text_key())
    return without_keys(keyed_df, contaminated_df, "text_key").select("row.*")


def _find_matching_texts(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return `text_key, n_hit, contaminated, item_ids` for each distinct text matching a window."""
    with ScratchSpace(docs_df.sparkSession) as scratch:
        stored_windows = scratch.store(
            _build_windows(benchmark_df, rule), sizes=collect_set("shingle_size")
        )
        windows_df = stored_windows.rows.drop("item_id").dropDuplicates(["window"])
        sizes = sorted(stored_windows.metrics["sizes"])
        shingles_df = windows_df.select(
            "window", posexplode("shingles").alias("offset", "shingle")
        )
        bloom_filter = build_bloom_filter(
            shingles_df, "shingle", 2 * stored_windows.count
        )
        frequencies_df = _count_corpus_shingles(docs_df, bloom_filter, sizes)
        prefixes = scratch.store(
            _build_prefixes(shingles_df, frequencies_df, rule).join(
                windows_df, "window"
            )
        )
        probes_df = _build_probes(
            docs_df,
            build_bloom_filter(prefixes.rows, "shingle", prefixes.count),
            sizes,
            rule,
        )
        matches_df = scratch.store(
            _find_occurrences(probes_df, prefixes.rows, rule)
        ).rows

        matched_windows_df = matches_df.select("text_key", "window").distinct()
        items_df = skew_join(
            matched_windows_df,
            stored_windows.rows.select("window", "item_id").distinct(),
            "window",
        )
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        items_by_text_df = items_df.groupBy("text_key").agg(item_ids)
        return scratch.result(
            _compute_coverage(matches_df, rule).join(items_by_text_df, "text_key")
        )


def _text_key() -> Column:
    """Return a content hash join key, so texts are deduplicated early and IDs need not be unique."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("text_key")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _min_matching_shingles(num_shingles: Column, rule: OverlapRule) -> Column:
    return ceil(
        num_shingles * rule.containment.numerator / rule.containment.denominator
    ).cast("int")


def _build_windows(benchmark_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return `item_id, words, shingles, shingle_size, window`, where `window` is a hash of `words`."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            words = _tokenize(batch["text"])
            for size in range(1, _SHINGLE_SIZE + 1):
                item_indices = np.flatnonzero(
                    np.minimum(words.counts, _SHINGLE_SIZE) == size
                )
                window_length = np.minimum(
                    words.counts[item_indices], rule.window_words
                )
                num_windows = words.counts[item_indices] - window_length + 1
                starts = concat_ranges(words.offsets[item_indices], num_windows)
                lengths = np.repeat(window_length, num_windows)
                hashes = words.shingles(size).view(np.int64)[
                    concat_ranges(starts, lengths - size + 1)
                ]
                yield (
                    batch["item_id"].take(np.repeat(item_indices, num_windows)),
                    _extract_word_spans(words, starts, lengths),
                    to_list_array(lengths_to_offsets(lengths - size + 1), hashes),
                    np.full(len(starts), size),
                )

    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, words array<string>, shingles array<long>, shingle_size int"
    windows_df = map_text_batches(benchmark_df, generate_windows, schema, ["item_id"])
    return windows_df.withColumn("window", unhex(sha2(array_join("words", " "), 256)))


def _extract_word_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(lengths),
        words.distinct.take(words.codes[concat_ranges(starts, lengths)]),
    )


def _filter_shingles(
    words: TokenizedTexts, size: int, bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the full-length shingles that pass the Bloom filter."""
    hashes = words.shingles(size)
    positions = np.flatnonzero(
        bloom_filter.may_hold(hashes) & (remaining_lengths(words.offsets) >= size)
    )
    return positions, hashes[positions].view(np.int64)


def _count_corpus_shingles(
    docs_df: DataFrame, bloom_filter: BloomFilter, sizes: list[int]
) -> DataFrame:
    """Return corpus-wide `shingle, frequency` counts for shingles that pass the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            words = _tokenize(batch["text"])
            for size in sizes:
                yield np.unique(
                    _filter_shingles(words, size, bloom_filter)[1], return_counts=True
                )

    partial_counts_df = map_text_batches(
        docs_df, count_shingles, "shingle long, frequency long"
    )
    return partial_counts_df.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )


def _build_prefixes(
    shingles_df: DataFrame, frequencies_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return `window, shingle, offset` for the rarest shingles in each window.

    The prefix length is one more than the number of shingles allowed to mismatch.
    """
    entry = struct(zeroifnull("frequency").alias("frequency"), "shingle", "offset")
    joined_df = skew_join(shingles_df, frequencies_df, "shingle", "left")
    sorted_shingles_df = joined_df.groupBy("window").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    prefix_length = (
        F.size("entries") - _min_matching_shingles(F.size("entries"), rule) + 1
    )
    return sorted_shingles_df.select(
        "window", inline(F.slice("entries", 1, prefix_length))
    ).drop("frequency")


def _build_probes(
    docs_df: DataFrame, bloom_filter: BloomFilter, sizes: list[int], rule: OverlapRule
) -> DataFrame:
    """Return each document shingle that may match a prefix, with context words for verification."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            words = _tokenize(batch["text"])
            for size in sizes:
                positions, hashes = _filter_shingles(words, size, bloom_filter)
                doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
                doc_starts = words.offsets[doc_indices]
                word_counts = words.counts[doc_indices]
                context_radius = (
                    rule.window_words - size if size == _SHINGLE_SIZE else 0
                )
                start = np.maximum(positions - context_radius, doc_starts)
                stop = np.minimum(
                    positions + size + context_radius, doc_starts + word_counts
                )
                context = _extract_word_spans(words, start, stop - start)
                text_keys = batch["text_key"].take(doc_indices)
                yield text_keys, word_counts, hashes, positions - doc_starts, start - doc_starts, context

    schema = (
        "text_key binary, n_words long, shingle long, position int, context_start int, "
        "context array<string>"
    )
    return map_text_batches(
        docs_df.select("text", _text_key()), generate_probes, schema, ["text_key"]
    )


def _find_occurrences(
    probes_df: DataFrame, prefixes_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return `text_key, n_words, window, start, stop` for every verified window match."""
    window_length = F.size("words")
    shingle_size = col("shingle_size")
    start = col("position") - col("offset")
    context_offset = start - col("context_start")
    fits_document = col("n_words") >= window_length
    fits_context = (context_offset >= 0) & (
        context_offset + window_length <= F.size("context")
    )
    matching_positions = F.filter(
        sequence(lit(1), window_length - shingle_size + 1),
        lambda pos: F.slice("words", pos, shingle_size)
        == F.slice("context", context_offset + pos, shingle_size),
    )
    meets_containment = F.size(matching_positions) >= _min_matching_shingles(
        window_length - shingle_size + 1, rule
    )
    candidates_df = skew_join(probes_df, prefixes_df, "shingle")
    verified_df = candidates_df.filter(
        when(fits_document & fits_context, meets_containment)
    )
    span_cols = [start.alias("start"), (start + window_length).alias("stop")]
    return verified_df.select("text_key", "n_words", "window", *span_cols)


def _compute_coverage(matches_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Merge overlapping match spans and return `text_key, n_hit, contaminated`.

    The number of distinct spans collected for a text is bounded by its length.
    """

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["stop"])
        covered_words = acc["covered"] + end - greatest(acc["end"], span["start"])
        return struct(covered_words.alias("covered"), end.alias("end"))

    spans = sort_array(collect_set(struct("start", "stop")))
    initial_value = struct(lit(0).alias("covered"), lit(0).alias("end"))
    covered_words = aggregate(spans, initial_value, merge_span)["covered"].cast("long")
    n_hit, threshold = col("n_hit"), rule.max_share
    is_contaminated = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    coverage_df = matches_df.groupBy("text_key", "n_words").agg(
        covered_words.alias("n_hit")
    )
    return coverage_df.select("text_key", n_hit, is_contaminated.alias("contaminated"))
