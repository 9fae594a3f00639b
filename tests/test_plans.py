"""Tests for the query plan properties that the library relies on at scale."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from graphtables.operators.ranking import pagerank
from graphtables.operators.structure import fill_missing_vertices, merge_parallel_edges
from graphtables.plans import skew
from graphtables.plans.layout import EdgeLayout, is_anchor, destination_key
from graphtables.plans.loops import (
    ACTIVE_COLUMN,
    chain_steps,
    run_until_groups_converged,
)
from graphtables.plans.partitioning import Partitioning
from graphtables.plans.scratch import ScratchSpace, temporary_results
from graphtables.queries import structure
from graphtables.session import get_checkpoint_dir
from tests.support import assert_same_rows, collect_by_id, track_shuffle_rows, table


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.explain()
        return capsys.readouterr().out

    return explain


def make_skewed_edges(spark, rows):
    """Create an edge DataFrame in which vertex 0 is the source of a third of the edges."""
    src = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(rows, numPartitions=8).select(
        src.alias("src"), col("id").alias("dst")
    )


def test_hub_edges_are_balanced_across_partitions_without_loss(spark, as_on_a_cluster):
    ids = spark.range(9000)
    with ScratchSpace(spark) as scratch:
        layout = EdgeLayout(scratch, scratch.store(make_skewed_edges(spark, 9000)), ids)
        messages = layout.send(ids).filter(~is_anchor())
        partition_sizes = [
            row["count"]
            for row in messages.groupBy(spark_partition_id()).count().collect()
        ]
        anchor_count = layout.send(ids, sending=lit(False)).count()
    assert (sum(partition_sizes), anchor_count) == (9000, 9000)
    assert max(partition_sizes) < 2 * 9000 / 8


def test_each_step_shuffles_once_without_reshuffling_edges(spark, plan_of):
    with ScratchSpace(spark) as scratch:
        layout = EdgeLayout(
            scratch, scratch.store(make_skewed_edges(spark, 90)), spark.range(90)
        )
        plan = plan_of(
            chain_steps(
                layout.ids,
                lambda df: layout.send(df).groupBy(destination_key()).count(),
                3,
            )
        )
    assert plan.count("ENSURE_REQUIREMENTS") == 3
    assert "Broadcast" not in plan


def test_edge_normalization_and_partitioning_share_one_shuffle(spark, plan_of):
    with ScratchSpace(spark) as scratch:
        edges = scratch.store(
            make_skewed_edges(spark, 90).withColumn("share", lit(1.0))
        )
        layout = EdgeLayout(scratch, edges, spark.range(90), normalize=["share"])
        step_plan, _, cached_plan = plan_of(layout.send(layout.ids)).partition(
            "InMemoryRelation"
        )
    assert "Exchange" not in step_plan
    assert "REPARTITION" not in cached_plan


def test_small_graph_does_not_use_all_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5000"})
    with ScratchSpace(spark) as scratch:
        edges = scratch.store(
            make_skewed_edges(spark, 900).withColumn("share", lit(1.0))
        )
        layout = EdgeLayout(scratch, edges, normalize=["share"])
        messages = layout.send(edges.rows.groupBy(destination_key()).count())
        partition_sums = (
            messages.groupBy(spark_partition_id())
            .agg(F.sum("share").alias("sum"))
            .collect()
        )
    assert len(partition_sums) <= spark.sparkContext.defaultParallelism
    assert sum(row["sum"] for row in partition_sums) == pytest.approx(601)


def test_partition_count_scales_with_row_count(spark):
    assert [
        Partitioning(spark, num_rows).count for num_rows in (1000, 4 * 10**9)
    ] == [8, 1000]


def test_appending_edges_does_not_reshuffle_existing_edges(spark, as_on_a_cluster):
    with ScratchSpace(spark) as scratch:
        layout = EdgeLayout(scratch, scratch.store(make_skewed_edges(spark, 9000)))
        with track_shuffle_rows(spark) as shuffled_rows:
            extended_layout = layout.with_edges(scratch, make_skewed_edges(spark, 90))
            assert extended_layout.send(spark.range(2)).count() == 3001 + 31
    assert 90 < shuffled_rows() < 180


def test_converged_groups_are_stored_once_and_intermediate_checkpoints_deleted(spark):
    def count_down(state):
        return state.withColumns(
            {"left": col("left") - 1, ACTIVE_COLUMN: col("left") > 1}
        )

    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.glob("graphtables-*/*"))
    with ScratchSpace(spark) as scratch:
        initial_state = spark.range(30).withColumn("left", col("id"))
        assert (
            run_until_groups_converged(
                scratch, initial_state, count_down, ["id"]
            ).count()
            == 30
        )
    new_paths = set(checkpoint_dir.glob("graphtables-*/*")) - initial_paths
    assert spark.read.parquet(*map(str, new_paths)).count() == 30


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    edges = make_skewed_edges(spark, 30_000)
    joined = skew.skew_join(edges, edges.groupBy("src").count(), "src")
    aggregated = joined.groupBy("src").agg(F.sum(col("dst") * col("count")))
    assert len(aggregated.collect()) == 20_001
    assert "skew=true" in plan_of(aggregated)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="differing types"):
        skew.skew_join(spark.range(1), table(spark, [(0,)], "id int"), "id")


def test_top_k_applies_limit_before_shuffle(spark, plan_of):
    edges = make_skewed_edges(spark, 90)
    assert "TakeOrderedAndProject" in plan_of(skew.top_k(edges, [desc("dst")], 3))
    assert "row_number(), 3, Partial" in plan_of(
        skew.top_k(edges, ["dst"], 3, per=["src"])
    )


def test_top_k_with_large_k_ranks_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    top_rows = skew.top_k(make_skewed_edges(spark, 9000), ["dst"], 2000, per=["src"])
    assert_same_rows(
        top_rows.filter("src = 0"), [(0, 3 * i, i + 1) for i in range(2000)]
    )


def test_running_total_spans_range_partitions_of_large_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = skew.with_running_total(
        make_skewed_edges(spark, 900), [desc("dst")], col("dst"), "total", per=["src"]
    )
    expected = {dst: dst if dst % 3 else sum(range(dst, 900, 3)) for dst in range(900)}
    assert collect_by_id(totals, "total", key="dst") == expected


def test_join_top_n_per_key_respects_each_request_limit(spark):
    limits = [1, 31, 32, 33, 64, 65, 500]
    requests = table(
        spark, [("a", n, n) for n in limits], "list string, who int, n int"
    )
    entries = table(
        spark, [(name, i) for name in "ab" for i in range(200)], "list string, i int"
    )
    top_rows = skew.join_top_n_per_key(requests, entries, ["list"], ["i"], "n")
    assert_same_rows(
        top_rows, [("a", limit, i) for limit in limits for i in range(min(limit, 200))]
    )


def test_join_global_top_n_respects_each_request_limit(spark):
    limits = [0, 1, 2, 9, 70_000]
    requests = table(spark, [(n, n) for n in limits], "who int, n int")
    top_rows = skew.join_global_top_n(requests, spark.range(66_000), ["id"], "n")
    assert_same_rows(
        top_rows, [(limit, i) for limit in limits for i in range(min(limit, 66_000))]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    assert "ReadSchema: struct<dst:string>" in plan_of(
        structure.in_degrees(spark, data_dir)
    )
    assert "title" not in plan_of(structure.vertex_degrees(spark, data_dir))
    assert "GreaterThanOrEqual(value,500)" in plan_of(
        structure.out_edges(spark, data_dir)
    )


def test_operator_cleans_up_intermediate_checkpoints_and_cache(spark, roads):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.glob("graphtables-*/*"))
    ranks = pagerank(roads, max_iter=11)
    assert len(set(checkpoint_dir.glob("graphtables-*/*")) - initial_paths) == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert ranks.count() == 6


def test_temporary_results_are_deleted_on_exit(spark, circle):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with temporary_results():
        assert pagerank(circle, max_iter=1).count() == 7
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_orphan_check_is_skipped_after_filling_missing_vertices(roads, plan_of):
    filled = fill_missing_vertices(roads).where_edges(col("weight") > 2).reversed()
    assert "Join" not in plan_of(merge_parallel_edges(filled))
    assert "Join" in plan_of(merge_parallel_edges(filled.with_vertices(roads.vertices)))


def test_edge_layout_survives_cache_eviction(spark):
    with ScratchSpace(spark) as scratch:
        layout = EdgeLayout(scratch, scratch.store(make_skewed_edges(spark, 90)))
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert layout.send(spark.range(90)).count() == 90


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
