"""Alignment of two tokenizers over a corpus to learn a mapping between their vocabularies.

Two tokens are linked if their byte ranges overlap, and each id pair is counted once per document.
The first pass finds the distinct pairs and indexes them with a minimal perfect hash, so counts can
be summed as dense vectors by tree reduction. The second pass realigns the documents and looks up
their links, which is cheaper than storing or shuffling several links per word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, monotonically_increasing_id, shiftright

from graphtables.llm.common.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    segment_value_counts,
    to_list_array,
)
from graphtables.llm.common.batches import (
    MEGABYTE,
    annotate_with_setup,
    map_batches,
    map_text_batches,
)
from graphtables.llm.common.perfect_hash import NOT_FOUND, PerfectHash
from graphtables.llm.common.sharing import BroadcastValue
from graphtables.llm.tokens.aligner import ID_BITS, Aligner, Alignment, TokenizerPair
from graphtables.plans.scratch import ScratchSpace, materialize
from graphtables.plans.skew import skew_join

# Hashed counts use 18 bytes per pair. Above this limit, use a join instead of a broadcast.
MAX_BROADCAST_PAIRS = 4_000_000

_SLICE_BYTES = 8 * MEGABYTE

_STATS_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string"
_OUTPUT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@dataclass(frozen=True)
class LinkCounts:
    """Corpus link counts for a pair of `tokenizers`, stored as per-batch `pair, documents` rows."""

    tokenizers: TokenizerPair
    partial: DataFrame

    def table(self) -> DataFrame:
        """Return `a_id, b_id, documents, best`, where `best` marks the highest count per `a_id`.

        The best pairs, including ties, map one vocabulary to the other.
        """
        a_id = shiftright("pair", ID_BITS)
        b_id = col("pair") % 2**ID_BITS
        totals = self.partial.groupBy(a_id.alias("a_id"), b_id.alias("b_id"))
        totals = totals.agg(F.sum("documents").alias("documents"))
        # Each window partition is bounded by B's vocabulary size.
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        return totals.withColumn("best", col("documents") == max_count)


class HashedCounts:
    """Document counts per id pair, indexed by a perfect hash of the pairs."""

    def __init__(self, pairs: PerfectHash, documents: np.ndarray) -> None:
        a_ids = pairs.keys >> ID_BITS
        max_counts = np.zeros(a_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, a_ids, documents)
        self._pairs = pairs
        self._documents = documents
        self._best = documents == max_counts[a_ids]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's `best` flag and document count; unseen pairs have a count of 0."""
        slots = self._pairs.slots(pairs)
        found = slots != NOT_FOUND
        is_best = np.zeros(len(pairs), bool)
        doc_counts = np.zeros(len(pairs), np.int64)
        is_best[found], doc_counts[found] = (
            self._best[slots[found]],
            self._documents[slots[found]],
        )
        return is_best, doc_counts


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count the rows of `docs`, including duplicates, in which each id pair is linked."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        aligner = Aligner(tokenizers)
        for batch in batches:
            pairs, _, pair_indices, _ = _distinct_links(aligner.align(batch["text"]))
            doc_counts = np.bincount(pair_indices, minlength=len(pairs))
            yield pairs[doc_counts > 0], doc_counts[doc_counts > 0]

    partial_counts = map_text_batches(
        docs, count_partition, "pair long, documents long", slice_bytes=_SLICE_BYTES
    )
    return LinkCounts(tokenizers, materialize(partial_counts))


def align_tokens(
    docs: DataFrame, counts: LinkCounts, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Return `doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups` for every row.

    Both tokenizers encode the full text with a prefix space and no special tokens. Shared token
    boundaries split the tokens into `groups`, formatted as `a1,a2|b1;a3|b2,b3`. `count_sum` is the
    sum of `counts` over all links, and `n_best` is the number of links with the highest count for
    their A id, including ties.

    Texts that are null, empty, or fail a byte-exact round trip in either tokenizer get zeros and
    empty `groups`. Duplicate rows are preserved; `max_broadcast_pairs` does not affect the result.
    """
    distinct_pairs = counts.partial.select("pair").distinct()
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_pairs = scratch.store(distinct_pairs)
        if distinct_pairs.count > max_broadcast_pairs:
            return _align_by_join(docs, counts).select(*_OUTPUT_COLUMNS)
        pairs = PerfectHash(distinct_pairs.rows.toArrow()["pair"].to_numpy())
    counts_bc = BroadcastValue(
        docs.sparkSession, HashedCounts(pairs, _tree_sum(counts.partial, pairs))
    )
    tokenizers = counts.tokenizers

    def align_batch(
        task_state: tuple[Aligner, HashedCounts], texts: pa.Array
    ) -> Sequence:
        aligner, hashed_counts = task_state
        alignment = aligner.align(texts)
        links = pa.array(alignment.pairs).dictionary_encode()
        pair_stats = hashed_counts.look_up(links.dictionary.to_numpy())
        return *_alignment_stats(alignment), *(
            alignment.per_text(stat[links.indices]) for stat in pair_stats
        )

    def setup_task() -> tuple[Aligner, HashedCounts]:
        return Aligner(tokenizers), counts_bc.open()

    schema = f"{_STATS_SCHEMA}, n_best long, count_sum long"
    aligned_df = annotate_with_setup(
        docs, setup_task, align_batch, schema, ["doc_id"], _SLICE_BYTES
    )
    return aligned_df.select(*_OUTPUT_COLUMNS)


def _alignment_stats(alignment: Alignment) -> Sequence:
    a, b = alignment.ends_a, alignment.ends_b
    return *map(alignment.per_text, (a, b, a & b, a | b)), alignment.groups()


def _distinct_links(alignment: Alignment) -> tuple[np.ndarray, ...]:
    """Return the batch's distinct pairs, then per-text CSR offsets, pair indices and counts."""
    links = pa.array(alignment.pairs).dictionary_encode()
    offsets, pair_indices = from_list_array(
        alignment.words.expand(to_list_array(alignment.offsets, links.indices))
    )
    per_text = segment_value_counts(
        offsets_to_segment_ids(offsets), pair_indices, len(offsets) - 1
    )
    return links.dictionary.to_numpy(), *per_text


def _tree_sum(partial_counts: DataFrame, pairs: PerfectHash) -> np.ndarray:
    """Build a dense count vector per task and tree-reduce them on executors before collecting."""
    if not len(pairs):
        return np.zeros(0, np.int64)

    def build_count_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pair_hash = pairs_bc.open()
        vector = np.zeros(len(pair_hash), np.int64)
        for batch in batches:
            np.add.at(
                vector,
                pair_hash.slots(batch["pair"].to_numpy()),
                batch["documents"].to_numpy(),
            )
        yield [[vector.tobytes()]]

    with BroadcastValue(partial_counts.sparkSession, pairs) as pairs_bc:
        vectors_df = map_batches(partial_counts, build_count_vector, "vector binary")
        vectors = vectors_df.rdd.map(lambda row: np.frombuffer(row["vector"], np.int64))
        # This depth limits the fan-in to about four vectors per task.
        depth = max(2, vectors.getNumPartitions().bit_length() // 2)
        return vectors.treeReduce(np.add, depth)


def _align_by_join(docs: DataFrame, counts: LinkCounts) -> DataFrame:
    tokenizers = counts.tokenizers

    def align_batch(aligner: Aligner, texts: pa.Array) -> Sequence:
        alignment = aligner.align(texts)
        pairs, offsets, pair_indices, pair_counts = _distinct_links(alignment)
        fields = [*np.divmod(pairs[pair_indices], 2**ID_BITS), pair_counts]
        links = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "repeats"])
        return *_alignment_stats(alignment), to_list_array(offsets, links)

    schema = (
        f"{_STATS_SCHEMA}, links array<struct<a_id: long, b_id: long, repeats: long>>"
    )
    aligned_df = annotate_with_setup(
        docs, lambda: Aligner(tokenizers), align_batch, schema, ["doc_id"], _SLICE_BYTES
    )
    aligned_df = materialize(
        aligned_df.withColumn("row", monotonically_increasing_id())
    )
    links = skew_join(
        aligned_df.select("row", inline("links")), counts.table(), ["a_id", "b_id"]
    )
    row_totals = links.groupBy("row").agg(
        F.sum(col("repeats") * col("best").cast("long")).alias("n_best"),
        F.sum(col("repeats") * col("documents")).alias("count_sum"),
    )
    return aligned_df.join(row_totals, "row", "left").fillna(0, ["n_best", "count_sum"])
