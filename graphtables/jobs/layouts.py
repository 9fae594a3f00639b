"""Jobs that write sharded or bucketed graph layouts, and two jobs that read prepared graphs."""

from pyspark.sql import SparkSession

from graphtables.datasets import read_cost_graph, read_link_graph, read_valued_graph
from graphtables.operators.paths import shortest_paths
from graphtables.operators.preparation import read_prepared, write_prepared
from graphtables.operators.ranking import MAX_ITER, RESET_PROB, pagerank
from graphtables.operators.sharding import (
    NUM_SHARDS,
    assign_shards,
    with_shard_assignments,
)
from graphtables.sources.snapshots import Snapshot, SnapshotStore


def shard_graph(
    spark: SparkSession, input_dir: str, output_dir: str, shards: int = NUM_SHARDS
) -> Snapshot:
    """Partition the weighted graph into balanced shards with few cross-shard edges.

    Publishes `vertices` (id, value, shard) and `edges` (src, dst, weight, dst_shard, shard). Both
    are partitioned by `shard`, so filters on that column benefit from partition pruning.
    """
    graph = read_valued_graph(spark, input_dir)
    graph = with_shard_assignments(graph, assign_shards(graph, shards))
    with SnapshotStore(spark, output_dir).publish(shards=shards) as output:
        output.write("vertices", graph.vertices, folders=["shard"])
        output.write("edges", graph.edges, folders=["shard"])
    return output


def prepare_link_graph(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Write the link graph with integer ids in sorted buckets, for reuse across ranking jobs."""
    with SnapshotStore(spark, output_dir).publish() as output:
        write_prepared(output, read_link_graph(spark, input_dir))
    return output


def prepare_cost_graph(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Write the weighted graph's valid edges in sorted buckets, for reuse across path searches."""
    with SnapshotStore(spark, output_dir).publish() as output:
        write_prepared(output, read_cost_graph(spark, input_dir), weight="weight")
    return output


def rank_prepared(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reset_prob: float = RESET_PROB,
    max_iter: int = MAX_ITER,
) -> Snapshot:
    """Compute PageRank on a prepared graph without shuffling the edges.

    Reads the output directory of a graph preparation job. Publishes `ranks` (id, pagerank).
    """
    graph = read_prepared(SnapshotStore(spark, input_dir).latest())
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("ranks", pagerank(graph, reset_prob, max_iter))
    return output


def route_prepared(
    spark: SparkSession, input_dir: str, output_dir: str, source: int | None = None
) -> Snapshot:
    """Compute single-source shortest paths on a prepared graph.

    Reads the output directory of `prepare_cost_graph`. Publishes `routes` (id, cost, hops, path).
    """
    graph = read_prepared(SnapshotStore(spark, input_dir).latest())
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("routes", shortest_paths(graph, source))
    return output
