"""An iteration with few active vertices reads, shuffles and writes few rows."""

import pytest
from pyspark.sql.functions import col, expr, when
from graphtables.operators.paths import shortest_costs
from graphtables.plans import blocks, state
from graphtables.plans.blocks import PAGE_ROWS, RangePartitionedLookup
from graphtables.plans.layout import EdgeLayout
from graphtables.plans.salting import Salting
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.state import FRESH, HELD, VertexState
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_graph,
    stage_totals,
    table,
)


@pytest.fixture
def steps(spark, monkeypatch):
    """Record the written, shuffled and changed row counts of each `VertexState` update."""
    metrics, original_change = [], VertexState.change

    def change_with_metrics(self, df):
        with stage_totals(spark, "outputRecords") as get_total:
            stored = original_change(self, df)
        metrics.append((get_total(), get_total("shuffleWriteRecords"), stored.count))
        return stored

    monkeypatch.setattr(VertexState, "change", change_with_metrics)
    return metrics


@pytest.fixture
def filed_at_once(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(blocks, "SCANS_BEFORE_FILING", 0)


def test_state_is_correct_across_delta_merges_type_widening_and_compaction(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(state, "MAX_DELTAS", 2)
    expected = dict.fromkeys(range(20), 0)
    changes = [
        ({1: 5, 2: 5}, "int"),
        ({1: None}, "int"),
        ({30: 7}, "int"),
        ({2: 2**40}, "bigint"),
    ]
    changes += [(dict.fromkeys(range(5, 30), 9), "bigint"), ({3: 1}, "bigint")]
    lookup_keys = spark.range(96).select(
        when(col("id") < 32, col("id")).otherwise(1), "id"
    )
    with ScratchSpace(spark) as scratch:
        lookup_keys = scratch.store(lookup_keys.toDF("id", "salt"))
        salting = Salting.of(lookup_keys, "id", "salt")
        base = scratch.store(table(spark, expected.items(), "id bigint, value int"))
        vertex_state = VertexState(scratch, base, salting=salting)
        for change, value_type in changes:
            vertex_state.change(
                table(spark, change.items(), f"id bigint, value {value_type}")
            )
            expected |= change
            actual_df = vertex_state.look_up(lookup_keys.rows).dropna(subset=HELD)
            assert set(actual_df.select("id", f"{HELD}.value", FRESH).collect()) == {
                (vertex, value, vertex in change) for vertex, value in expected.items()
            }
        assert (
            salting.hubs and collect_by_id(vertex_state.current(), "value") == expected
        )
        assert collect_by_id(
            vertex_state.changed(), "value"
        ).keys() == expected.keys() - {0, 4}


def test_edge_rows_read_scale_with_frontier_size(spark, filed_at_once):
    edges_df = spark.range(400_000).select(
        expr("id div 4").alias("src"), col("id").alias("dst")
    )
    with ScratchSpace(spark) as scratch:
        layout = EdgeLayout(scratch, scratch.store(edges_df))
        layout = layout.with_edges(
            scratch, table(spark, [(0, -1)], "src bigint, dst bigint")
        )
        assert layout.leaving(scratch.store(spark.range(-5, 0))).isEmpty()
        for size in (1, 25):
            keys = range(0, 100_000, 100_000 // size)
            out_edges_df = layout.leaving(
                scratch.store(spark.range(keys.start, keys.stop, keys.step))
            )
            with stage_totals(spark, "inputRecords") as rows_read:
                actual = sorted(row["dst"] for row in out_edges_df.collect())
            assert actual == [-1, *(4 * key + n for key in keys for n in range(4))]
            assert size * PAGE_ROWS / 2 < rows_read() < 2 * size * PAGE_ROWS
        assert layout.leaving(scratch.store(spark.range(1000))).count() == 4001


def test_lookup_is_built_after_scan_threshold_and_handles_any_string_key(
    spark, as_on_a_cluster
):
    special_keys = ["", "7 ", "😀", "Ｚ", "x" * 5000]
    keys_df = spark.range(60_000).select(col("id").cast("string"))
    query_df = table(
        spark, [(key,) for key in [*special_keys, "7", "absent", None]], "id string"
    )
    with ScratchSpace(spark) as scratch:
        lookup = RangePartitionedLookup(
            scratch, keys_df.union(query_df.filter("id <> 'absent'")), ["id"], 60_000
        )
        assert [lookup.read(query_df) for _ in range(blocks.SCANS_BEFORE_FILING)] == [
            None
        ] * 3
        assert_same_rows(
            lookup.read(query_df), [(key,) for key in [*special_keys, "7", "7"]]
        )
        assert lookup.read(keys_df) is None


def make_chain_with_fanout():
    """Build a chain that fans out once and reconverges, plus a large disconnected chain."""
    edges = [(i, i + 1, 2) for i in range(8)] + [(8, i, i % 3) for i in range(20, 60)]
    edges += [(i, 9, 1) for i in range(20, 60)] + [(9, 10, 1), (10, 3, 0), (0, 10, 99)]
    return range(30_000), edges + [(i, i + 1, 1) for i in range(100, 29_999)]


def test_search_handles_shrinking_and_growing_frontier(spark, filed_at_once, steps):
    ids, edges = make_chain_with_fanout()
    actual = collect_by_id(
        shortest_costs(make_graph(spark, ids, edges)).dropna(), "cost"
    )
    assert actual == brute_force.costs(ids, edges, 0)
    # Higher-cost updates via vertex 10 propagate one iteration ahead of the lower-cost ones.
    assert [changed for *_, changed in steps] == [2, 41, 41, 1, 1, 0]
