"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat_ws, lit

from graphtables.llm import jaccard, queries
from graphtables.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
    similarity_join,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words, read_stored_rows
from tests.support import assert_same_rows, collect_by_id, table


def shingles(text, similarity):
    words = (text or "").encode().lower().split()
    size = similarity.shingle_words
    count = max(len(words) - size + 1, bool(words))
    return frozenset(tuple(words[pos : pos + size]) for pos in range(count))


def reference_duplicate_groups(rows, similarity):
    shingle_sets = [(doc_id, shingles(text, similarity)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    numerator, denominator = similarity.threshold.as_integer_ratio()
    for (a, x), (b, y) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if (overlap := len(x & y)) * denominator >= numerator * (
            len(x) + len(y) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(tokens), min(groups[doc_id])) for doc_id, tokens in shingle_sets
    ]


def make_near_duplicates(seed):
    """Generate texts through successive small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    footer = random_words(seed, 40)
    texts = [
        random_words(i, rng.choice([2, 6, 20, 60, 150]), rng.choice([4, 5000]))
        for i in range(30)
    ]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = random_words(
                rng.randrange(50), rng.randrange(3)
            )
        texts.append(words + footer * (rng.random() < 0.1))
    rng.shuffle(texts)
    return [(100 + i, rng.choice(" \n\t").join(words)) for i, words in enumerate(texts)]


def test_stored_corpus_matches_brute_force(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = reference_duplicate_groups(rows, SimilarityConfig(4, Fraction(85, 100)))
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(2, Fraction(2, 5)),
        SimilarityConfig(1, Fraction(1)),
    ],
)
def test_borderline_duplicates_and_edge_cases_match_brute_force(
    spark, as_on_a_cluster, similarity
):
    rows = make_near_duplicates(similarity.shingle_words) + EDGE_CASE_ROWS
    rows += [
        (20, "ONE id with\none text"),
        (0, "the same id with another"),
        (21, "X"),
        (22, ""),
    ]
    rows += [(30, "first text"), (30, ""), (31, "second piece"), (31, None)]
    result = find_similarity_groups(documents(spark, rows), similarity)
    assert_same_rows(result, reference_duplicate_groups(rows, similarity))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, Fraction(2, 5))]
)
def test_similarity_join_returns_all_links_between_distinct_shingle_sets(
    spark, as_on_a_cluster, similarity
):
    rows = [*make_near_duplicates(3), *EDGE_CASE_ROWS, (0, "the same id with another")]
    shingle_sets = [
        (doc_id, shingles(text, similarity))
        for doc_id, text in rows
        if doc_id is not None
    ]
    min_ids = {
        tokens: doc_id
        for doc_id, tokens in sorted(shingle_sets, key=lambda row: -row[0])
        if tokens
    }
    links = {}
    for x, y in combinations(min_ids, 2):
        overlap, id_pair = len(x & y), tuple(sorted({min_ids[x], min_ids[y]}))
        score = Fraction(overlap, len(x) + len(y) - overlap)
        if len(id_pair) == 2 and score >= similarity.threshold:
            links[id_pair] = max(float(score), links.get(id_pair, 0.0))
    result = similarity_join(documents(spark, rows), similarity)
    assert len(links) > 50
    assert_same_rows(
        result.links, [(*id_pair, score) for id_pair, score in links.items()]
    )
    assert_same_rows(
        result.members,
        {(doc_id, min_ids.get(tokens, doc_id)) for doc_id, tokens in shingle_sets},
    )


def test_similarity_join_of_empty_table_is_empty(spark):
    result = similarity_join(documents(spark, []))
    assert (
        result.members.columns == ["doc_id", "representative"]
        and result.members.isEmpty()
    )
    assert result.links.columns == ["src", "dst", "jaccard"] and result.links.isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [words[:104], words[:84], words[150:254], words[150:233]]
    result = find_similarity_groups(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_by_id(result, "component_id", key="doc_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_large_duplicate_groups_need_few_comparisons_per_document(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    base = random_words(6, 150)
    passage = random_words(7, 60)
    texts = [base[: i % 150] + [f"edit{i}"] + base[i % 150 + 1 :] for i in range(3000)]
    texts += [passage] * 3000 + [
        passage + random_words(10 + i, 30) for i in range(3000)
    ]
    result = find_similarity_groups(documents(spark, enumerate(map(" ".join, texts))))
    expected = {i: i if i >= 6000 else i // 3000 * 3000 for i in range(9000)}
    assert collect_by_id(result, "component_id", key="doc_id") == expected
    assert sum(candidate_counts) < 15 * 3000


def test_many_templated_documents_just_below_threshold_are_not_grouped(spark):
    # All documents share eight prefix tokens, so enumerating their pairs would take ten billion steps.
    template = " ".join(random_words(8, 90))
    unique_words = [concat_ws("-", "id", lit(pos)) for pos in range(12)]
    docs = spark.range(40_000).select(
        "id", concat_ws(" ", lit(template), *unique_words)
    )
    result = find_similarity_groups(docs.toDF("doc_id", "text"))
    assert result.filter("doc_id = component_id").count() == 40_000


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, "The very same row"), (None, "x")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [None, None, -(2**63), *range(1, 9), 2**63 - 1]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def make_templated_texts(count):
    """Generate texts from a template with twelve slots, each filled with one of three passages."""
    rng = random.Random(count)
    slots = [[random_words(10 * slot + n, 10) for n in range(4)] for slot in range(12)]
    texts = (
        [fixed + rng.choice(variants) for fixed, *variants in slots]
        for _ in range(count)
    )
    return [(n, " ".join(map(" ".join, passages))) for n, passages in enumerate(texts)]


@pytest.mark.parametrize("count", [500, 1000])
def test_bitmap_filter_prunes_most_pairs_of_templated_documents(
    spark, monkeypatch, count
):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = make_templated_texts(count)
    assert_same_rows(
        find_similarity_groups(documents(spark, rows)),
        reference_duplicate_groups(rows, SimilarityConfig()),
    )
    assert 0 < candidate_counts[-1] < 0.02 * count * (count - 1) / 2


def test_each_additional_prefix_ordering_prunes_more_candidate_pairs(spark):
    shingle_sets = jaccard._shingle_sets(
        pa.array([text for _, text in make_templated_texts(200)]), 5
    )
    token_rows = enumerate(jaccard._sets_to_list_array(shingle_sets).to_pylist())
    tokens_df = table(spark, token_rows, "id long, tokens array<long>")
    profiles = jaccard._build_profiles(
        tokens_df, SimilarityConfig(5, Fraction(9, 10))
    ).collect()
    pairs, pair_counts = list(combinations(profiles, 2)), []
    for prefix in jaccard._prefix_columns():
        pairs = [(a, b) for a, b in pairs if set(a[prefix]) & set(b[prefix])]
        pair_counts.append(len(pairs))
    assert (
        pair_counts[0] > pair_counts[1] > pair_counts[2]
        and pair_counts[2] < 0.8 * pair_counts[0]
    )
