"""BM25 ranking of a corpus against a table of query items, without indexing the documents.

Query terms are compiled into an Aho-Corasick automaton, wrapped in delimiters so that only whole
terms match. Each task scans its texts twice: once for corpus statistics and once for scoring.
Document text is never shuffled: tasks emit only partial counts and their top documents per item.

A term is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
lowercased.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.types import StructType

from graphtables.llm.common.arrays import (
    chunk_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_value_counts,
    segment_sums,
)
from graphtables.llm.common.batches import MEGABYTE, map_text_batches
from graphtables.llm.common.sharing import BroadcastValue
from graphtables.llm.common.words import to_utf8_buffer
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, top_k, union_all, with_running_total

# Bytes of item text per block, exceeded by at most one item. A block's automaton uses up to 100 MB.
BLOCK_BYTES = 2 * MEGABYTE

# Normalization lowercases A-Z and replaces every non-term byte with the delimiter.
_TERM_DELIMITER = " "
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(_TERM_DELIMITER) for b in range(256)
).lower()

# Maximum automaton depth. Longer terms are matched by prefix, then resolved in a lookup table.
_DEPTH, _LONG_TERM = 256, -1

# Indices of the two totals after the document frequencies: documents with any term, and all terms.
_DOCUMENTS, _OCCURRENCES = -2, -1

_SCORE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores do not depend on summation order.

    Each term contributes `floor(1000 * idf)` times its saturated term frequency in millionths.
    The standard parameters are specified as `k1` in tenths and `b` in hundredths.
    """

    k1_tenths: int = 8
    b_hundredths: int = 75

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return each term's IDF weight in thousandths, given its document frequency."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def damping(
        self, lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length norm: its half-saturation term frequency in thousandths."""
        b = self.b_hundredths
        scaled_lengths = [
            b * length * num_docs // total_terms for length in lengths.tolist()
        ]
        return self.k1_tenths * (100 - b + np.array(scaled_lengths, np.int64))


class ItemTermIndex:
    """Aho-Corasick automaton and term-to-item inverted index for one block of items."""

    def __init__(self, items: pa.Table) -> None:
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        vocab, term_freqs = {}, Counter()
        for item, text in zip(
            encoded_ids.indices.to_pylist(), items["text"].to_pylist(), strict=True
        ):
            terms = filter(None, _folded(text.encode()).split(_TERM_DELIMITER))
            term_freqs.update(
                (vocab.setdefault(term, len(vocab)), item) for term in terms
            )
        postings = np.array(
            sorted((*pair, n) for pair, n in term_freqs.items()), np.int64
        )
        term_ids, self._items, self._repeats = postings.reshape(-1, 3).T.copy()
        self._starts = np.searchsorted(term_ids, np.arange(len(vocab) + 1))
        self.item_ids = encoded_ids.dictionary
        self.term_count = len(vocab)
        self._long_terms = {
            term: term_id for term, term_id in vocab.items() if len(term) > _DEPTH
        }
        self._automaton = ahocorasick.Automaton()
        for term, term_id in vocab.items():
            if term in self._long_terms:
                self._automaton.add_word(_TERM_DELIMITER + term[:_DEPTH], _LONG_TERM)
            else:
                self._automaton.add_word(
                    _TERM_DELIMITER + term + _TERM_DELIMITER, term_id
                )
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return text lengths in terms, then CSR offsets, ids and counts of the matched terms."""
        data, offsets = to_utf8_buffer(texts)
        haystack = _folded(np.insert(data, offsets, ord(_TERM_DELIMITER)).tobytes())
        boundaries = offsets + np.arange(len(offsets))
        in_term = np.frombuffer(haystack.encode("latin-1"), np.uint8) != ord(
            _TERM_DELIMITER
        )
        lengths = np.diff(
            np.searchsorted(np.flatnonzero(in_term[:-1] & ~in_term[1:]), boundaries)
        )
        matches = chain.from_iterable(
            self._automaton.iter(haystack) if self.term_count else ()
        )
        ends, term_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        for i in np.flatnonzero(term_ids == _LONG_TERM):
            full_term = haystack[
                ends[i] + 1 - _DEPTH : haystack.index(_TERM_DELIMITER, ends[i])
            ]
            term_ids[i] = self._long_terms.get(full_term, _LONG_TERM)
        is_known = term_ids != _LONG_TERM
        text_indices = np.searchsorted(boundaries, ends[is_known]) - 1
        return lengths, *segment_value_counts(
            text_indices, term_ids[is_known], len(texts)
        )

    def scores(
        self, offsets: np.ndarray, term_ids: np.ndarray, term_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum `term_scores` in chunks, yielding each start index and its (texts, items) matrix."""
        fanouts = np.diff(self._starts)[term_ids]
        num_items = len(self.item_ids)
        row_starts = offsets_to_segment_ids(offsets) * num_items
        for start, stop in chunk_by_size(
            segment_sums(fanouts, offsets) + num_items, _SCORE_BATCH_SIZE
        ):
            chunk = slice(offsets[start], offsets[stop])
            postings = concat_ranges(self._starts[term_ids[chunk]], fanouts[chunk])
            indices = (
                np.repeat(row_starts[chunk] - start * num_items, fanouts[chunk])
                + self._items[postings]
            )
            sums = np.zeros((stop - start) * num_items, np.int64)
            np.add.at(
                sums,
                indices,
                np.repeat(term_scores[chunk], fanouts[chunk]) * self._repeats[postings],
            )
            yield start, sums.reshape(stop - start, num_items)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `item_id, rank, doc_id, score` for each item's top `k` documents scoring above zero.

    Query terms are weighted by their frequency in the item, and ties are broken by `doc_id`. Texts
    are never truncated; null or empty texts have no terms. Rows with a null id are dropped. `docs`
    is not deduplicated, while the distinct texts of an `item_id` are combined into one item. Each
    block of items requires two corpus scans; `block_bytes` does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    items = items.select("item_id", text).dropna().filter(col("text") != "").distinct()
    schema = (
        StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    )
    sizes = items.groupBy("item_id").agg(F.sum(octet_length("text")).alias("size"))
    item_blocks = with_running_total(sizes, ["item_id"], col("size"), "total")
    item_blocks = item_blocks.select(
        "item_id", expr(f"(total - size) div {block_bytes}").alias("block")
    )
    rankings = []
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.store(
            skew_join(items, item_blocks, "item_id"), blocks=collect_set("block")
        )
        for block in sorted(items.metrics["blocks"]) or [0]:
            term_index = ItemTermIndex(
                items.rows.filter(col("block") == block).toArrow()
            )
            with BroadcastValue(docs.sparkSession, term_index) as index_bc:
                stats = _compute_corpus_stats(docs, index_bc, term_index.term_count)
                candidates = _top_k_per_partition(
                    docs, index_bc, stats, bm25, k, schema
                )
                top_docs = top_k(
                    candidates, [desc("score"), "doc_id"], k, per=["item_id"]
                )
                rankings.append(scratch.result(top_docs))
    return union_all(rankings).select(
        "item_id", col("position").alias("rank"), "doc_id", "score"
    )


def _folded(data: bytes) -> str:
    return data.translate(_NORMALIZATION_TABLE).decode("latin-1")


def _compute_corpus_stats(
    docs: DataFrame, index_bc: BroadcastValue, term_count: int
) -> np.ndarray:
    """Return document frequencies, followed by the `_DOCUMENTS` and `_OCCURRENCES` totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        term_index = index_bc.open()
        counts = np.zeros(term_count + 2, np.int64)
        for batch in batches:
            lengths, _, term_ids, _ = term_index.scan(batch["text"])
            np.add.at(counts, term_ids, 1)
            counts[_DOCUMENTS] += np.count_nonzero(lengths)
            counts[_OCCURRENCES] += lengths.sum()
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_text_batches(docs, count_partition, "term long, n long")
    merged_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(term_count + 2, np.int64)
    totals[merged_counts["term"].to_numpy()] = merged_counts["n"].to_numpy()
    return totals


def _top_k_per_partition(
    docs: DataFrame,
    index_bc: BroadcastValue,
    stats: np.ndarray,
    bm25: Bm25,
    k: int,
    schema: StructType,
) -> DataFrame:
    num_docs = int(stats[_DOCUMENTS])
    total_terms = max(int(stats[_OCCURRENCES]), 1)
    idf = bm25.weights(stats[:_DOCUMENTS], num_docs)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        term_index = index_bc.open()
        collector = _TopKCollector(len(term_index.item_ids), k)
        for batch in batches:
            lengths, offsets, term_ids, tf = term_index.scan(batch["text"])
            length_norms = np.repeat(
                bm25.damping(lengths, num_docs, total_terms), np.diff(offsets)
            )
            term_scores = idf[term_ids] * (10**9 * tf // (1000 * tf + length_norms))
            for start, scores in term_index.scores(offsets, term_ids, term_scores):
                collector.offer(batch["doc_id"].to_numpy()[start:], scores)
        items, doc_ids, scores = collector.best()
        yield term_index.item_ids.take(items), doc_ids, scores

    return map_text_batches(docs, score_partition, schema, ["doc_id"])


class _TopKCollector:
    """Track the top `k` documents per item, buffering only scores that meet its current cutoff."""

    def __init__(self, num_items: int, k: int) -> None:
        self._k = k
        self._bars = np.ones(num_items, np.int64)
        self._listed = [np.zeros((3, 0), np.int64)]
        self._unsorted = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self._bars)
        self._listed.append(np.stack([items, doc_ids[rows], scores[rows, items]]))
        self._unsorted += len(rows) + 1
        if self._unsorted > self._k * len(self._bars):
            self.best()

    def best(self) -> np.ndarray:
        """Prune to the top `k` and return three rows: item indices, document ids and scores."""
        items, doc_ids, scores = candidates = np.hstack(self._listed)
        items, _, scores = candidates = candidates[
            :, np.lexsort([doc_ids, -scores, items])
        ]
        ranks = np.arange(len(items)) - lengths_to_offsets(np.bincount(items))[items]
        is_kth = ranks == self._k - 1
        self._bars[items[is_kth]] = scores[is_kth]
        self._listed, self._unsorted = [candidates[:, ranks < self._k]], 0
        return self._listed[0]
