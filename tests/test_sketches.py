"""Tests that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from graphtables.operators import sketches
from tests.support import (
    LINKS_SCHEMA,
    assert_same_rows,
    collect_by_id,
    make_graph,
    table,
)


def test_distinct_referrers_ignore_duplicates_and_count_empty_id(spark):
    rows = [(str(i), "hub") for i in range(30_000)]
    rows += [("", "a"), ("", "a"), ("b", "b"), ("", "b"), (None, "c"), ("d", None)]
    links = table(spark, rows, LINKS_SCHEMA)
    actual = collect_by_id(sketches.approx_distinct_referrers(links), "referrers")
    assert actual == {"hub": pytest.approx(30_000, rel=0.05), "a": 1, "b": 2}
    duplicated = links.union(links).repartition(5)
    assert (
        collect_by_id(sketches.approx_distinct_referrers(duplicated), "referrers")
        == actual
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    targets = (
        [str(i) for i in range(60_000)] + ["hub"] * 39_701 + [""] * 200 + ["light"] * 99
    )
    random.Random(13).shuffle(targets)
    links = table(
        spark, [(None, dst) for dst in [*targets, *[None] * 500]], LINKS_SCHEMA
    ).repartition(3)
    actual = collect_by_id(
        sketches.approx_heavy_targets(links, share=0.002), "in_degree"
    )
    exact_counts = Counter(targets)
    assert actual == pytest.approx(
        {"hub": exact_counts["hub"], "": exact_counts[""]}, abs=50
    )


def test_approx_percentiles_return_input_values_within_tolerance(spark):
    values = spark.range(50_000, numPartitions=7).select(
        (col("id") * 2.0).alias("value")
    )
    actual = sketches.approx_percentiles(values, "value", [25, 50, 99]).collect()
    assert [row["percentile"] for row in actual] == [25, 50, 99]
    for percentile, threshold in actual:
        assert threshold % 2 == 0
        assert threshold == pytest.approx(1000 * percentile, abs=100)


def test_reach_sizes_are_exact_when_small_and_approximate_when_large(
    spark, configure, as_on_a_cluster
):
    rng, ids = random.Random(14), range(1500)
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(2000)] + [
        (5, 5),
        (5, 9999),
    ]
    edges += [(0, dst) for dst in rng.sample(ids, 900)] + [
        (src, 0) for src in rng.sample(ids, 100)
    ]
    actual = sketches.approx_reach_sizes(make_graph(spark, ids, edges))
    reachable = {vertex: {vertex} for vertex in ids}
    for column in ("within_1", "within_2", "within_3"):
        prev_reachable = {vertex: set(reached) for vertex, reached in reachable.items()}
        for src, dst in edges:
            reachable[src] |= prev_reachable.get(dst, set())
        for vertex, estimate in collect_by_id(actual, column).items():
            expected = len(reachable[vertex])
            assert estimate == (
                expected if expected <= 30 else pytest.approx(expected, rel=0.2)
            )
    assert actual.filter("within_1 > within_2 OR within_2 > within_3").isEmpty()

    configure({"spark.sql.shuffle.partitions": "3"})
    recomputed = sketches.approx_reach_sizes(
        make_graph(spark, ids, edges[::-1] + edges)
    )
    assert_same_rows(recomputed, actual.collect())
