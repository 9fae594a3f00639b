"""Tests that each query matches its reference SQL, exactly or within its error tolerance."""

import pytest

from graphtables.queries import (
    ranking,
    structure,
)
from tests.support import collect_by_id, connect_duckdb, running_ahead


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    with running_ahead(request, spark, data_dir) as futures:
        yield futures


@pytest.fixture
def exact(data_dir):
    """Yield a function that runs a two-column DuckDB query and returns the rows as a dict."""
    with connect_duckdb(data_dir) as connection:
        yield lambda query: dict(connection.sql(query).fetchall())


def fraction_within_tolerance(actual, expected, rel_tol, abs_tol):
    assert actual.keys() == expected.keys()
    is_close = [
        abs(actual[key] - expected[key]) <= max(rel_tol * expected[key], abs_tol)
        for key in expected
    ]
    return sum(is_close) / len(is_close)


def test_approx_distinct_referrers_are_within_tolerance(spark, data_dir, exact):
    actual = collect_by_id(
        structure.approx_distinct_referrers(spark, data_dir), "referrers"
    )
    assert (
        fraction_within_tolerance(
            actual, exact(structure.EXACT_DISTINCT_REFERRERS_SQL), 0.1, 0
        )
        == 1
    )


def test_approx_heavy_targets_finds_all_heavy_hitters(spark, data_dir, exact):
    actual = collect_by_id(structure.approx_heavy_targets(spark, data_dir), "in_degree")
    expected = exact(structure.IN_DEGREES_SQL)
    tolerance = sum(expected.values()) / 1000
    assert actual.keys() >= {
        target for target, degree in expected.items() if degree >= 2 * tolerance
    }
    assert all(expected[target] >= tolerance for target in actual)
    assert actual == pytest.approx(
        {target: expected[target] for target in actual}, abs=tolerance
    )


def test_approx_reach_sizes_are_within_tolerance(spark, data_dir, exact):
    result = structure.approx_reach_sizes(spark, data_dir)
    exact_sizes = exact(structure.EXACT_REACH_SIZES_SQL)
    for hops in (1, 2, 3):
        actual = collect_by_id(result, f"within_{hops}")
        expected = {vertex: sizes[hops - 1] for vertex, sizes in exact_sizes.items()}
        assert fraction_within_tolerance(actual, expected, 0.2, 2) >= 0.95
        assert fraction_within_tolerance(actual, expected, 0.5, 5) == 1


def test_converged_pagerank_is_close_to_fixed_point(spark, data_dir, exact):
    actual = collect_by_id(ranking.pagerank_converged(spark, data_dir), "pagerank")
    assert actual == pytest.approx(exact(ranking.LIMIT_PAGERANK_SQL), rel=1e-3)


def test_approx_rank_percentiles_are_within_tolerance(spark, data_dir, exact):
    actual = collect_by_id(
        ranking.approx_rank_percentiles(spark, data_dir), "threshold", key="percentile"
    )
    ranks = exact(ranking.PAGERANK_SQL).values()
    assert sorted(actual) == [25, 50, 75, 90, 95, 99]
    for percentile, threshold in actual.items():
        fraction_below = sum(rank < threshold * (1 - 1e-9) for rank in ranks) / len(
            ranks
        )
        fraction_at_or_below = sum(
            rank <= threshold * (1 + 1e-9) for rank in ranks
        ) / len(ranks)
        assert fraction_below < fraction_at_or_below
        assert (
            100 * fraction_below - 0.1 <= percentile <= 100 * fraction_at_or_below + 0.1
        )
