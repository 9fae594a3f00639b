"""Tests for the array, tokenization, Bloom filter, tiling and model fitting helpers."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullif, xxhash64

from graphtables.llm.common import fitting, tiles
from graphtables.llm.common.arrays import (
    chunk_by_size,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)
from graphtables.llm.common.bloom import build_bloom_filter, with_keys, without_keys
from graphtables.llm.common.words import hash_char_ngrams, split_words
from graphtables.plans.scratch import ScratchSpace
from tests.support import assert_same_rows, track_shuffle_rows, table

TEXTS = st.lists(
    st.none() | st.text("ab é😀\t\n ", max_size=12), min_size=2, max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    indices = np.arange(len(words.distinct) + 1)
    encoded = words.expand(to_list_array(indices, indices[:-1]))
    decoded = [
        [words.distinct[code].as_py() for code in codes]
        for codes in encoded.to_pylist()
    ]
    assert decoded == [re.findall(r"[^ \t\n]+", text or "") for text in texts[1:]]


def test_identical_char_ngrams_have_equal_hashes():
    hashes = hash_char_ngrams(pa.array(["aéa", "éa", ""]), range(3, 5), 2**30)
    first, second, empty = hashes.to_pylist()
    assert (len(first), len(second), empty) == (5, 3, [])
    assert len(set(first) & set(second)) == 1


def test_empty_segments_sum_to_zero_and_oversized_item_gets_own_chunk():
    assert segment_sums(np.arange(4), lengths_to_offsets([0, 3, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed = spark.range(40_000).select("id", xxhash64("id").alias("key"))
    keys = hashed.toArrow()["key"].to_numpy().view(np.uint64)
    hits = build_bloom_filter(hashed.filter("id < 2000"), "key", 2000).may_hold(keys)
    assert hits[:2000].all() and hits[2000:].mean() < 0.002


def test_semi_and_anti_joins_shuffle_only_candidate_matches(spark, as_on_a_cluster):
    df = spark.range(40_000).select("id", nullif("id", lit(100)).alias("key"))
    keys_df = table(
        spark, [(key,) for key in [*range(0, 40_000, 100), 0, None]], "key long"
    )
    with track_shuffle_rows(spark) as shuffled_row_count:
        matched, unmatched = (
            join_fn(df, keys_df, "key").collect()
            for join_fn in (with_keys, without_keys)
        )
    assert_same_rows(matched, [(n, n) for n in range(0, 40_000, 100) if n != 100])
    assert_same_rows(
        unmatched, [(100, None), *((n, n) for n in range(40_000) if n % 100)]
    )
    assert shuffled_row_count() < 2500
    assert without_keys(df, keys_df.filter("key < 0"), "key").count() == 40_000


def test_anti_join_is_correct_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("graphtables.llm.common.bloom.MAX_SLOTS", 1)
    unmatched = without_keys(spark.range(2000), spark.range(0, 2000, 2), "id")
    assert_same_rows(unmatched, [(n,) for n in range(1, 2000, 2)])


def test_tiling_yields_each_pair_once_and_shuffles_each_row_once_per_tile(
    spark, as_on_a_cluster
):
    # A 300-row clique and a star graph with 3,000 leaves. Each tile holds 100 rows.
    pairs = [*combinations(range(300), 2), *((300, leaf) for leaf in range(301, 3301))]
    pairs_df = table(spark, pairs, "src long, dst long")
    weight = lit(tiles.TILE_WEIGHT // 100)
    with ScratchSpace(spark) as scratch:
        tiled = tiles.partition_into_tiles(
            scratch, pairs_df, spark.range(4000), weight
        ).toArrow()
    matches = list(tiles.iter_probe_matches(tiled.to_batches(max_chunksize=64)))
    id_pairs = [
        sorted([probe["id"], row["id"]])
        for probe, build_rows in matches
        for row in build_rows
    ]
    assert sorted(map(tuple, id_pairs)) == pairs
    assert tiled.num_rows <= 3300 + 3 * 300 + 30
    assert max(len(build_rows) for _, build_rows in matches) < 150


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert fitting.minimize(rosenbrock, np.array([-1.2, 1.0])) == pytest.approx(
        [1, 1], abs=0.01
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    df = table(
        spark, [(f"{i % 60:010}", 1) for i in range(200)], "text string, label int"
    )
    by_rows = fitting.sample_labelled_docs(df, fitting.SampleLimits(rows=25)).collect()
    assert len({row["text"] for row in by_rows}) == len(by_rows) == 25
    by_bytes = fitting.sample_labelled_docs(
        df.repartition(5), fitting.SampleLimits(text_bytes=250)
    )
    assert_same_rows(by_bytes, by_rows)


def test_join_labels_skips_broadcast_above_threshold(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(fitting, "BROADCAST_LABELS", 1)
    docs = table(spark, [(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    labels = table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int"
    )
    joined = fitting.join_labels(docs, fitting.deduplicate_labels(labels, "toxic"))
    assert_same_rows(joined, [(1, "a", 1), (2, "b", 0)])
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
