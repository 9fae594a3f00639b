"""Tests for benchmark overlap detection against a brute-force sliding-window search."""

import hashlib
import math
import random
import re
from collections import defaultdict
from fractions import Fraction

from graphtables.llm import queries
from graphtables.llm.decontamination import OverlapRule, drop_contaminated, find_overlap
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words, read_stored_rows
from tests.support import assert_same_rows, collect_by_id

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(rows, items):
    window_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            window_index[words[start : start + 13]].add(item_id)
    lengths = set(map(len, window_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 0 < len(
            words
        ) <= 20 * len(hit_positions)


def test_stored_corpus_matches_brute_force(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    items = read_stored_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = []
    for *id_and_counts, matched_ids, is_contaminated in reference_overlap(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append((*id_and_counts, len(matched_ids), digest, is_contaminated))
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def test_edge_cases_and_short_repetitive_items_match_brute_force(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    items = [
        (i, " ".join(random_words(i, length, 2)))
        for i, length in enumerate([3, 5, 12, 13, 14, 40])
    ]
    items += [
        (20, "X"),
        (21, "very, SAME"),
        (22, None),
        (23, "?!"),
        (None, "without an id"),
    ]
    items += [
        (24, "émile"),
        (25, "Émile ẞ"),
        (26, items[3][1]),
        items[4],
        (27, "same row the"),
    ]
    rows = [
        (100 + i, "-".join(random_words(50 + i, rng.randrange(400), 2)).upper())
        for i in range(60)
    ]
    rows += [(200 + i, text) for i, (_, text) in enumerate(items)] + EDGE_CASE_ROWS
    result = find_overlap(documents(spark, rows), documents(spark, items, ITEMS_SCHEMA))
    assert_same_rows(result, reference_overlap(rows, items))


def test_drops_documents_at_exactly_five_percent_overlap_and_preserves_schema(spark):
    item = random_words(3, 13)
    texts = [random_words(4, 247) + item, random_words(4, 248) + item, item[:12], item]
    docs = documents(
        spark, [*enumerate(map(" ".join, texts)), (8, None), (9, ""), (9, "")]
    )
    clean_df = drop_contaminated(
        docs, documents(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row["doc_id"] for row in clean_df.collect()) == [1, 2, 8, 9, 9]


def test_lower_containment_threshold_matches_all_windows_with_enough_aligned_shingles(
    spark,
):
    rng = random.Random(5)
    item = random_words(5, 13)
    rows = []
    expected = {}
    for doc_id in range(80):
        edited = [word if rng.random() < 0.88 else "other" for word in item]
        n_aligned = sum(
            edited[pos : pos + 3] == item[pos : pos + 3] for pos in range(11)
        )
        expected[doc_id] = 13 * (n_aligned >= math.ceil(0.7 * 11))
        rows.append((doc_id, " ".join(random_words(doc_id + 9, doc_id % 3) + edited)))
    benchmark = documents(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    rule = OverlapRule(containment=Fraction(7, 10))
    result = find_overlap(documents(spark, rows), benchmark, rule)
    assert collect_by_id(result, "n_hit", key="doc_id") == expected
    assert len(set(expected.values())) == 2
