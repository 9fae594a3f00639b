"""Near-duplicate detection using an exact Jaccard join with multiple prefix filters.

Two sets with Jaccard similarity of at least `t` share a token among the first `n - ceil(t * n) + 1`
of each, under any global token ordering. Each ordering therefore gives a separate prefix filter,
and a pair is verified only if it passes all of them (Rong et al., 2013). The steps:

1. Prune documents with too many globally unique shingles to match any other document.
2. Deduplicate identical shingle sets, and sort each set under each ordering.
3. Compare the documents that share a prefix token against two pivots chosen among them. This
   connects a group of near-duplicates with work linear in its size.
4. Compare the pairs that share a prefix token but are still in different components. A skipped pair
   is either filtered out or already connected, so the groups are exact. Bitmap Hamming distance is
   a lower bound on the symmetric difference of two sets, which prunes most pairs during the join.

Pairs are compared in tiles, so that a set is shuffled once per tile rather than once per pair.
`similarity_join` returns every similar pair, so it skips step 3.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from graphtables.functions.scalars import sum_of
from graphtables.graph import Graph
from graphtables.llm.common.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    to_list_array,
)
from graphtables.llm.common.batches import annotate, map_batches, map_text_batches
from graphtables.llm.common.bloom import build_bloom_filter, with_keys, without_keys
from graphtables.llm.common.tiles import (
    TileRow,
    partition_into_tiles,
    iter_probe_matches,
)
from graphtables.llm.common.words import split_words
from graphtables.operators.components import connected_components
from graphtables.operators.structure import get_endpoint_ids, remap_endpoints
from graphtables.plans.scratch import ScratchSpace, MaterializedTable
from graphtables.plans.skew import skew_join, top_k

# One global ordering per entry. Tokens are ranked by the logarithm of their document frequency to
# this base, rounded down, and then by ordering-specific hashes of the frequency and the token.
# Tokens from the same passage share a frequency, so each ordering ranks different passages first.
# The first ordering is the most fine-grained and generates the candidates; the others filter them.
_RARITY_BASES = (1.1, 4.0, 64.0)

# Number of 64-bit words in a set's bitmap. Each shared token flips one bit.
_BITMAP_WORDS = 8

# Target number of documents per tile when comparing documents that share a prefix token.
_TILE_SIZE = 512

# A pivot has all the edges of its group, so salt it as soon as it exceeds a partition's size.
_MIN_HUB_SIZE = 64

_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )

    def slack(self, size):
        """Return how many of a set's `size` tokens a matching set may lack, without rounding."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) / denominator

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes with `overlap` common tokens meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * denominator
            >= (size + other_size - overlap) * numerator
        )


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result, in which exact duplicates are not expanded into pairs.

    `members` has `doc_id, representative`: the minimum id among documents with the same set.
    `links` has `src, dst, jaccard` for each pair of similar representatives, with `src < dst`.
    """

    members: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, with their Jaccard similarity.

    Texts are tokenized as in `find_similarity_groups`, which is far cheaper when many
    near-duplicates all match each other. A null or blank text is its own representative and has no
    links, and rows with a null id are dropped. An id with several sets is a member once per
    representative; if it represents several sets, its links take the maximum similarity.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with ScratchSpace(docs.sparkSession, drop_shuffles=True) as scratch:
        sizes = scratch.store(_count_shingles(texts, similarity)).rows
        candidate_docs = scratch.store(_find_candidate_docs(texts, sizes, similarity))
        members, profiles = _deduplicate_sets(
            scratch, texts, candidate_docs, similarity
        )
        singleton_postings = _build_postings(profiles).withColumns(
            {"component": col("id"), "weight": lit(1)}
        )
        candidate_pairs = _generate_cross_component_pairs(
            scratch, singleton_postings, profiles, similarity
        )
        links = _verified(candidate_pairs, profiles, similarity, scratch)
        representatives = members.groupBy("id").agg(
            F.min("doc_id").alias("representative")
        )
        return SimilarPairs(
            scratch.result(
                _resolve_member_representatives(sizes, members, representatives)
            ),
            scratch.result(_resolve_link_representatives(links, representatives)),
        )


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` for every input row, including duplicates.

    `component_id` is the minimum id in the connected component. Words are split on ASCII whitespace
    and ASCII-lowercased; shingles are compared by 64-bit hashes. A text shorter than a shingle
    counts as one shingle, and a null or blank text has none and matches nothing. Rows that share
    an id are treated as one document with the links of all its texts. Rows with a null id are
    excluded from matching and get a null component.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with ScratchSpace(docs.sparkSession, drop_shuffles=True) as scratch:
        sizes = scratch.result(_count_shingles(texts, similarity))
        candidate_docs = scratch.store(_find_candidate_docs(texts, sizes, similarity))
        members, profiles = _deduplicate_sets(
            scratch, texts, candidate_docs, similarity
        )
        components = _cluster_similar_sets(
            scratch, profiles, _link_sets_by_doc_id(members), similarity
        )
        doc_components = (
            _with_component(members, components)
            .select("doc_id", "component")
            .distinct()
        )
        labels = doc_components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labeled_docs = scratch.result(
            skew_join(doc_components, labels, "component").drop("component")
        )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return skew_join(sizes, labeled_docs, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each group from `find_similarity_groups`, with all columns.

    If several rows share that id, the one with the lowest hash is kept. All null-id rows are kept.
    """
    groups = find_similarity_groups(docs, similarity)
    is_duplicate = bool_or(col("doc_id") != col("component_id")).alias("is_copy")
    id_stats = (
        groups.groupBy("doc_id").agg(is_duplicate, count("*").alias("rows")).dropna()
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = scratch.store(
            id_stats.filter("is_copy OR rows > 1"), copies=count_if("is_copy")
        )
        duplicate_ids = scratch.keep(duplicates)
    keyed = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = without_keys(keyed, duplicate_ids, "doc_id")
    if duplicates.count > duplicates.metrics["copies"]:
        repeated_id_rows = with_keys(
            keyed, duplicate_ids.filter("NOT is_copy"), "doc_id"
        )
        first_per_id = top_k(
            repeated_id_rows, [xxhash64(to_json("row"))], 1, per=["doc_id"]
        )
        deduplicated = deduplicated.union(first_per_id.drop("position"))
    return deduplicated.select("row.*")


def _deduplicate_sets(
    scratch: ScratchSpace,
    texts: DataFrame,
    candidate_docs: MaterializedTable,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from `doc_id` to distinct set `id`, and the profiles of those sets."""
    sets = scratch.store(_build_candidate_sets(texts, candidate_docs, similarity))
    candidate_sets = sets.rows.join(candidate_docs.rows, "doc_id", "left_semi")
    representatives = candidate_sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    set_ids = scratch.store(
        representatives.withColumn("id", monotonically_increasing_id())
    ).rows
    members = skew_join(sets.rows, set_ids.drop("doc_id"), "fingerprint")
    members = scratch.store(members.select("doc_id", "id").distinct()).rows
    join_keys = ["fingerprint", "doc_id"]
    distinct_sets = sets.rows.dropDuplicates(join_keys).join(set_ids, join_keys)
    return (
        members,
        scratch.store(_build_profiles(distinct_sets, similarity), replaces=sets).rows,
    )


def _cluster_similar_sets(
    scratch: ScratchSpace,
    profiles: DataFrame,
    given: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute connected components over the `given` links and all links between similar sets."""
    postings = _build_postings(profiles)
    pivot_links = _verified(
        _generate_pivot_pairs(postings, similarity), profiles, similarity, scratch
    )
    links = scratch.store(pivot_links.drop("jaccard").unionByName(given)).rows
    components = _compute_components(scratch, links)
    cross_pairs = _generate_cross_component_pairs(
        scratch, _with_component(postings, components), profiles, similarity
    )
    cross_links = scratch.store(
        _verified(cross_pairs, profiles, similarity, scratch).drop("jaccard")
    )
    return (
        _compute_components(scratch, links.union(cross_links.rows))
        if cross_links.count
        else components
    )


def _resolve_member_representatives(
    sizes: DataFrame, members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return `doc_id, representative` for all documents; a pruned document represents itself."""
    resolved = (
        skew_join(members, representatives, "id")
        .select("doc_id", "representative")
        .distinct()
    )
    all_docs = skew_join(
        resolved, sizes.select("doc_id").dropna().distinct(), "doc_id", "right"
    )
    return all_docs.withColumn("representative", coalesce("representative", "doc_id"))


def _resolve_link_representatives(
    links: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Map link endpoints from set ids to representatives, keeping each pair's best similarity."""
    remapped = remap_endpoints(links, representatives).filter("src != dst")
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return remapped.groupBy(*endpoints).agg(F.max("jaccard").alias("jaccard"))


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    hashes, sets = words.shingles(size), []
    for start, stop in pairwise(words.offsets.tolist()):
        shingles = np.sort(hashes[start : min(stop, max(stop - size, start) + 1)])
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(values) for values in sets]),
        np.concatenate(sets).view(np.int64),
    )


def _count_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_batch(batch: pa.Array) -> Sequence:
        return [
            [
                len(shingles)
                for shingles in _shingle_sets(batch, similarity.shingle_words)
            ]
        ]

    return annotate(texts, count_batch, "n_shingles long")


def _build_candidate_sets(
    texts: DataFrame, candidate_docs: MaterializedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id, fingerprint, tokens` for the candidate documents.

    A Bloom filter avoids shuffling the texts, so the result may include a few false positives.
    """
    key = xxhash64("doc_id").alias("key")
    bloom_filter = build_bloom_filter(
        candidate_docs.rows.select(key), "key", candidate_docs.count
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            if batch := batch.filter(
                bloom_filter.may_hold(batch["key"].to_numpy().view(np.uint64))
            ):
                sets = _shingle_sets(batch["text"], similarity.shingle_words)
                fingerprints = [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ]
                yield batch["doc_id"], fingerprints, _sets_to_list_array(sets)

    schema = "doc_id long, fingerprint binary, tokens array<long>"
    shingled = map_text_batches(
        texts.select("*", key), shingle_batches, schema, ["doc_id", "key"]
    )
    return shingled.filter(F.size("tokens") > 0)


def _find_candidate_docs(
    texts: DataFrame, sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of documents that may have a match.

    Applies the prefix filter in plain hash order, with a prefix about twice the required length.
    Pruning is lossless: a document is dropped only if its prefix has more globally unique tokens
    than a matching set may lack. Most of a corpus is pruned, and those sets are never stored.
    """
    max_hash = np.uint64(min(2**64 - 1, int(2 * (1 - similarity.threshold) * 2**64)))

    def extract_prefixes(batch: pa.Array) -> Sequence:
        sets = _shingle_sets(batch, similarity.shingle_words)
        return [
            _sets_to_list_array([shingles[shingles <= max_hash] for shingles in sets])
        ]

    prefixes = annotate(
        texts.filter(col("doc_id").isNotNull()), extract_prefixes, "prefix array<long>"
    )
    tokens = prefixes.select("doc_id", explode("prefix").alias("token"))
    token_owners = tokens.groupBy("token").agg(
        when(count("*") == 1, F.min("doc_id")).alias("doc_id")
    )
    unique_counts = token_owners.dropna().groupBy("doc_id").agg(count("*").alias("own"))
    id_stats = sizes.groupBy("doc_id").agg(
        F.max("n_shingles").alias("size"), count("*").alias("n")
    )
    can_prune = (col("n") == 1) & (zeroifnull("own") > similarity.slack(col("size")))
    return (
        id_stats.filter("size > 0")
        .join(unique_counts, "doc_id", "left")
        .filter(~can_prune)
        .select("doc_id")
    )


def _build_profiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `id, size`, the tokens `shared` with other sets, their `bitmap` and each `prefix_<n>`.

    Tokens unique to one set sort first in every ordering. They count toward the prefix length but
    are not stored.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            offsets, tokens = from_list_array(batch["shared"])
            _, frequencies = from_list_array(batch["frequencies"])
            prefixes = [[] for _ in _RARITY_BASES]
            for (start, stop), prefix_length in zip(
                pairwise(offsets), batch["length"].to_pylist()
            ):
                set_tokens = tokens[start:stop].view(np.uint64)
                doc_freqs = frequencies[start:stop]
                for order, base in enumerate(_RARITY_BASES):
                    hashes = mix64(
                        mix64(np.array([set_tokens, doc_freqs.view(np.uint64)]))
                        + np.uint64(order)
                    )
                    sort_indices = np.lexsort(
                        [*hashes, np.log(doc_freqs) // np.log(base)]
                    )
                    prefixes[order].append(set_tokens[sort_indices[:prefix_length]])
            list_arrays = map(
                _sets_to_list_array, [list(_build_bitmaps(offsets, tokens)), *prefixes]
            )
            yield batch["id"], batch["size"], batch["shared"], *list_arrays

    size = F.size("tokens").cast("long").alias("size")
    sets_with_size = sets.select("id", size, "tokens")
    tokens = sets_with_size.select("id", "size", explode("tokens").alias("token"))
    token_counts = (
        tokens.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    entries = collect_list(struct("token", "frequency")).alias("entries")
    shared_tokens = (
        skew_join(tokens, token_counts, "token").groupBy("id", "size").agg(entries)
    )
    unique_count = col("size") - F.size("entries")
    profile_inputs = shared_tokens.select(
        "id",
        "size",
        (floor(similarity.slack(col("size"))) + 1 - unique_count).alias("length"),
        col("entries.token").alias("shared"),
        col("entries.frequency").alias("frequencies"),
    )
    prefix_fields = ", ".join(f"{name} array<long>" for name in _prefix_columns())
    schema = (
        f"id long, size long, shared array<long>, bitmap array<long>, {prefix_fields}"
    )
    return map_batches(profile_inputs.filter("length > 0"), profile_batches, schema)


def _build_bitmaps(offsets: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    bitmaps = np.zeros((len(offsets) - 1, _BITMAP_WORDS), np.int64)
    words, bits = np.divmod(tokens % (64 * _BITMAP_WORDS), 64)
    np.bitwise_xor.at(bitmaps, (offsets_to_segment_ids(offsets), words), 1 << bits)
    return bitmaps


def _prefix_columns() -> list[str]:
    return [f"prefix_{order}" for order in range(len(_RARITY_BASES))]


def _build_postings(profiles: DataFrame) -> DataFrame:
    """Build an inverted index of `token, id, size, rest` over the first ordering's prefixes.

    `rest` is the number of tokens from the posting's position to the end of the set.
    """
    prefixes = profiles.select(
        "id", "size", "prefix_0", F.size("shared").alias("shared")
    )
    exploded = prefixes.select("*", posexplode("prefix_0").alias("position", "token"))
    return exploded.select(
        "token", "id", "size", (col("shared") - col("position")).alias("rest")
    )


def _apply_positional_filter(
    posting_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct `src, dst` for posting pairs with enough remaining tokens to match."""
    max_overlap = least("rest", "other.rest")
    candidates = posting_pairs.filter(
        similarity.reached(max_overlap, col("size"), col("other.size"))
    )
    endpoints = [
        least("id", "other.id").alias("src"),
        greatest("id", "other.id").alias("dst"),
    ]
    return candidates.select(*endpoints).filter("src != dst").distinct()


def _generate_pivot_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each posting with its token's pivots: the most typical set and one sampled by hash."""
    posting = struct("id", "size", "rest")
    size = col("size")
    typical_pivot = max_by(posting, struct(col("rest") / size, size, "id"))
    pivots = array_distinct(array(typical_pivot, max_by(posting, xxhash64("id"))))
    token_pivots = postings.groupBy("token").agg(
        pivots.alias("pivots"), count("*").alias("n")
    )
    pivot_postings = token_pivots.filter("n > 1").select(
        "token", explode("pivots").alias("other")
    )
    return _apply_positional_filter(
        skew_join(postings, pivot_postings, "token"), similarity
    )


def _generate_cross_component_pairs(
    scratch: ScratchSpace,
    placed: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return cross-component pairs that share a prefix token and pass the bitmap filter.

    At least one set in each pair is outside the token's largest component. Only those postings
    probe the join, which avoids generating pairs within that component. The smaller set must also
    have the token early enough to match a set of its own size. Late postings therefore join only
    early ones, which avoids pairing the many texts that merely share a template.
    """
    placed = scratch.store(placed).rows
    token_stats = placed.groupBy("token").agg(
        # Must be deterministic across task retries, or two components could each skip the other.
        max_by("component", struct("weight", "component")).alias("largest"),
        ceil(count("*") / _TILE_SIZE).alias("tiles"),
        (F.min("component") != F.max("component")).alias("open"),
    )
    bitmaps = profiles.select("id", "bitmap", F.size("shared").alias("shared"))
    postings = skew_join(
        skew_join(placed, token_stats.filter("open"), "token"), bitmaps, "id"
    )
    postings = scratch.store(postings).rows
    is_early = similarity.reached(col("rest"), col("size"), col("size"))
    tiled = postings.select(
        "*",
        pmod(xxhash64("id"), col("tiles")).alias("tile"),
        explode(array_distinct(array(lit(False), is_early))).alias("needs_early"),
    )
    probes = postings.filter(col("component") != col("largest")).select(
        "token",
        struct("id", "size", "rest", "component", "bitmap", "shared").alias("other"),
        (~is_early).alias("needs_early"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    posting_pairs = skew_join(tiled, probes, ["token", "tile", "needs_early"])
    bitmap = col("bitmap")
    other_bitmap = col("other.bitmap")
    hamming_distance = sum_of(
        bit_count(bitmap[i].bitwiseXOR(other_bitmap[i])) for i in range(_BITMAP_WORDS)
    )
    max_overlap = (col("shared") + col("other.shared") - hamming_distance) / 2
    may_match = similarity.reached(max_overlap, col("size"), col("other.size"))
    is_cross_component = col("component") != col("other.component")
    return _apply_positional_filter(
        posting_pairs.filter(is_cross_component & may_match), similarity
    )


def _verified(
    pairs: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return `src, dst, jaccard` for pairs that pass every prefix filter and meet the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        overlaps = (
            pair
            for probe_match in iter_probe_matches(batches)
            for pair in _compute_overlaps(*probe_match)
        )
        return (
            np.array(chunk, np.int64).T.copy()
            for chunk in batched(overlaps, _PAIR_BATCH_SIZE)
        )

    overlap, size, other_size = map(col, ("overlap", "size", "other_size"))
    sets = profiles.select("id", "size", "shared", *_prefix_columns()[1:])
    schema = "src long, dst long, size long, other_size long, overlap long"
    compared = map_batches(
        partition_into_tiles(scratch, pairs, sets, size), compare, schema
    )
    similar = compared.filter(similarity.reached(overlap, size, other_size))
    return similar.select(
        "src", "dst", (overlap / (size + other_size - overlap)).alias("jaccard")
    )


def _compute_overlaps(
    probe: TileRow, candidates: list[TileRow]
) -> Iterator[tuple[int, ...]]:
    """Yield both ids, both sizes and the overlap for candidates passing the remaining filters."""
    for prefix in _prefix_columns()[1:]:
        if not (
            candidates := list(
                compress(candidates, _count_common_tokens(probe, candidates, prefix))
            )
        ):
            return
    for candidate, overlap in zip(
        candidates, _count_common_tokens(probe, candidates, "shared"), strict=True
    ):
        yield probe["id"], candidate["id"], probe["size"], candidate["size"], overlap


def _count_common_tokens(
    probe: TileRow, candidates: list[TileRow], column: str
) -> np.ndarray:
    """Count the tokens in `column` that each candidate shares with the probe row."""
    probe_tokens = np.sort(probe[column])
    candidate_tokens = [candidate[column] for candidate in candidates]
    tokens = np.concatenate(candidate_tokens)
    is_common = (
        probe_tokens.take(np.searchsorted(probe_tokens, tokens), mode="clip") == tokens
    )
    return segment_sums(
        is_common.astype(np.int64),
        lengths_to_offsets([len(values) for values in candidate_tokens]),
    )


def _link_sets_by_doc_id(members: DataFrame) -> DataFrame:
    """Return links between the sets of rows that share a `doc_id`."""
    min_set_ids = members.groupBy("doc_id").agg(
        F.min("id").alias("src"), count("*").alias("n")
    )
    joined = skew_join(members, min_set_ids.filter("n > 1"), "doc_id")
    return joined.select("src", col("id").alias("dst"))


def _compute_components(scratch: ScratchSpace, links: DataFrame) -> DataFrame:
    """Return `id, component` for the linked sets, with the component size as `weight`."""
    graph = Graph(get_endpoint_ids(links), links, ends_known=True)
    components = connected_components(graph, smallest_hub=_MIN_HUB_SIZE)
    return scratch.store(components.withColumnRenamed("size", "weight")).rows


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    singleton_defaults = {
        "component": coalesce("component", "id"),
        "weight": coalesce("weight", lit(1)),
    }
    return skew_join(rows, components, "id", "left").withColumns(singleton_defaults)
