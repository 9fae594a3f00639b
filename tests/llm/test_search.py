"""Test automaton-based BM25 ranking against a pure-Python reference."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from graphtables.llm import queries
from graphtables.llm.search import Bm25, rank_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, random_words
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    track_shuffle_rows,
    table,
)

ITEMS_SCHEMA = "item_id string, text string"


def tokenize(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def reference_bm25_ranking(docs, items, k=10, k1=8, b=75):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_docs = sum(bool(tf) for _, tf in term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for t, df in doc_freqs.items()
    }
    terms_by_item = defaultdict(list)
    for item_id, text in set(items):
        terms_by_item[item_id] += tokenize(text) if item_id is not None else []
    for item_id, query_terms in terms_by_item.items():
        scores = []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * n_docs // n_terms
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in query_terms
                if tf[t]
            )
            scores.append((-sum(term_scores), doc_id))
        top_k = sorted(score for score in scores if score[0])[:k]
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        )


def test_benchmark_search_matches_sql(spark, corpus_dir):
    actual = queries.benchmark_search(spark, corpus_dir)
    assert_matches_sql(
        actual, queries.BENCHMARK_SEARCH_SQL, corpus_dir, ["documents", "benchmark"]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 700], ids=["one_block", "several"])
def test_ranking_matches_reference_for_edge_cases_ties_and_substrings(
    spark, block_bytes
):
    docs = [
        *EDGE_CASE_ROWS,
        (20, "cat"),
        (21, "cats concat cat_cat,CAT"),
        (22, "cat cat cat"),
    ]
    docs += [
        (23, "ÉMILE émile 漢 字"),
        *((size, "z" * size) for size in range(255, 260)),
    ]
    docs += [(doc_id, "a tie of many") for doc_id in range(130, 100, -1)]
    items = [
        ("cat", "Cat? cat!"),
        ("odd", EDGE_CASE_ROWS[5][1]),
        ("tie", "tie"),
        ("tie", "tie"),
    ]
    items += [
        ("two", "same row"),
        ("two", "one id"),
        ("none", None),
        ("empty", ""),
        ("?", "?!"),
    ]
    items += [
        (None, "cat"),
        ("unknown", "nowhere"),
        ("prose", " ".join(random_words(1, 30))),
    ]
    items += [("long", f"{'y' * 30_000} {'z' * 256} {'z' * 258}"), ("edge", "z" * 257)]
    docs_df = documents(spark, docs).repartition(3)
    items_df = documents(spark, items, ITEMS_SCHEMA)
    actual = rank_documents(docs_df, items_df, block_bytes=block_bytes)
    assert_same_rows(actual, reference_bm25_ranking(docs, items))


def test_ranking_matches_reference_with_custom_parameters(spark):
    docs = [
        (n, " ".join(random_words(n, 5 + n % 90, vocabulary=60))) for n in range(1500)
    ]
    items = [
        (str(n), " ".join(random_words(-n, 25, vocabulary=80))) for n in range(1, 130)
    ]
    actual = rank_documents(
        documents(spark, docs).coalesce(1),
        table(spark, items, ITEMS_SCHEMA),
        3,
        Bm25(12, 40),
    )
    sample_rows = [row for row in actual.collect() if len(row["item_id"]) == 1]
    assert_same_rows(sample_rows, reference_bm25_ranking(docs, items[:9], 3, 12, 40))


def test_common_term_does_not_shuffle_one_row_per_document(spark):
    docs = (
        spark.range(50_000, numPartitions=4)
        .toDF("doc_id")
        .withColumn("text", lit("the end"))
    )
    docs = docs.union(docs.withColumn("text", lit("the")))
    with track_shuffle_rows(spark) as get_shuffle_rows:
        actual = rank_documents(docs, _make_item_df(spark, "the end"))
        assert sorted(row["doc_id"] for row in actual.collect()) == list(range(10))
    assert get_shuffle_rows() < 200


@pytest.mark.parametrize(
    ("docs", "text"), [([], "x"), ([(1, None)], "x"), ([(1, "x")], None)]
)
def test_returns_no_rows_when_corpus_or_query_has_no_terms(spark, docs, text):
    actual = rank_documents(documents(spark, docs), _make_item_df(spark, text))
    assert (actual.columns, actual.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def _make_item_df(spark, text):
    return table(spark, [("item", text)], ITEMS_SCHEMA)
