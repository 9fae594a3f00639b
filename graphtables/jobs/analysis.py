"""Jobs that analyse a graph and publish a report."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphtables.datasets import DEFAULT_VALUE, read_cost_graph, read_valued_graph
from graphtables.graph import Graph
from graphtables.operators.degrees import top_in_degrees
from graphtables.operators.paths import (
    is_valid_weight,
    shortest_costs,
    shortest_paths,
    drop_invalid_weight_edges,
)
from graphtables.operators.propagation import graph_max_value, propagate_max
from graphtables.operators.ranking import (
    SWEEP_MAX_ITERS,
    SWEEP_RESET_PROBS,
    pagerank_sweep,
    top_ranked,
)
from graphtables.operators.reports import (
    cost_report,
    format_max_value_report,
    path_report,
)
from graphtables.operators.spanning import minimum_spanning_forest
from graphtables.operators.structure import (
    deduplicate_vertices,
    fill_missing_vertices,
    get_min_vertex_id,
)
from graphtables.plans.scratch import ScratchSpace, materialize
from graphtables.plans.skew import union_all
from graphtables.sources.dumps import parse_dump
from graphtables.sources.snapshots import Snapshot, SnapshotStore
from graphtables.sources.tables import read_table


def propagate_max_value(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    default_value: int = DEFAULT_VALUE,
) -> Snapshot:
    """Propagate the maximum vertex value along the edges and report the global maximum.

    Publishes the table `values` (id, start_value, value, graph_max) and the one-line `report`.
    """
    graph = _load_graph_with_missing_vertices(spark, input_dir, default_value)
    max_value_df = graph_max_value(graph)
    graph_max = lit(max_value_df.first()["max_value"]).cast("int").alias("graph_max")
    initial_graph = graph.map_vertices(
        lambda df: df.withColumn("start_value", col("value"))
    )
    values = propagate_max(initial_graph).vertices.select(
        "id", "start_value", "value", graph_max
    )
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("values", values)
        output.write_text(
            "report", format_max_value_report(max_value_df).select("line")
        )
    return output


def report_shortest_costs(
    spark: SparkSession, input_dir: str, output_dir: str, source: int | None = None
) -> Snapshot:
    """Compute shortest-path costs from the source and write one report line per vertex.

    Publishes the table `routes` (id, cost, line), the text `report` in id order, and
    `unusable_edges`. The source defaults to the lowest vertex id.
    """
    return _report_routes(
        spark, input_dir, output_dir, source, shortest_costs, cost_report
    )


def report_shortest_paths(
    spark: SparkSession, input_dir: str, output_dir: str, source: int | None = None
) -> Snapshot:
    """Compute the shortest path from the source to every vertex and report it with vertex labels.

    Publishes the table `routes` (id, cost, hops, path, line), the text `report` in id order, and
    `unusable_edges`. The source defaults to the lowest vertex id.
    """
    search_fn = partial(
        shortest_paths, labels=read_table(spark, input_dir, "vertex_labels")
    )
    return _report_routes(spark, input_dir, output_dir, source, search_fn, path_report)


def analyse_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reset_probs: Sequence[float] = SWEEP_RESET_PROBS,
    max_iters: Sequence[int] = SWEEP_MAX_ITERS,
    top: int = 10,
) -> Snapshot:
    """Rank the vertices of a tab-separated dump by in-degree and by a PageRank parameter sweep.

    Reads `<input_dir>/vertices` and `<input_dir>/edges`, scanning each file once. Publishes
    `rankings`, where ranking 0 is by in-degree and the others correspond to the PageRank settings,
    and the skipped `malformed_lines`.
    """
    with ScratchSpace(spark) as scratch, SnapshotStore(
        spark, output_dir
    ).publish() as output:
        graph, malformed = parse_dump(scratch, input_dir)
        output.write(
            "rankings",
            _compute_rankings(deduplicate_vertices(graph), reset_probs, max_iters, top),
        )
        output.write("malformed_lines", malformed)
    return output


def find_minimum_spanning_forest(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Snapshot:
    """Compute a minimum spanning tree for each connected component of the weighted graph.

    Edges are treated as undirected. Publishes `backbone` (low_id, high_id, weight, tree,
    tree_weight).
    """
    forest = minimum_spanning_forest(read_cost_graph(spark, input_dir))
    with SnapshotStore(spark, output_dir).publish() as output:
        output.write("backbone", forest)
    return output


def _compute_rankings(
    graph: Graph, reset_probs: Sequence[float], max_iters: Sequence[int], top: int
) -> DataFrame:
    sweep = pagerank_sweep(graph, reset_probs, max_iters)
    top_by_pagerank = top_ranked(sweep, top, per=["setting"]).select(
        col("setting").alias("ranking"),
        "reset_prob",
        (1 - col("reset_prob")).alias("damping"),
        "max_iter",
        "position",
        "id",
        col("pagerank").alias("score"),
    )
    top_by_in_degree = top_in_degrees(graph.edges, top).select(
        lit(0).alias("ranking"),
        "position",
        "id",
        col("in_degree").cast("double").alias("score"),
    )
    return union_all([top_by_pagerank, top_by_in_degree])


def _load_graph_with_missing_vertices(
    spark: SparkSession, input_dir: str, default_value: int = DEFAULT_VALUE
) -> Graph:
    graph = fill_missing_vertices(
        read_valued_graph(spark, input_dir), {"value": default_value}
    )
    return graph.map_vertices(materialize)


def _report_routes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    source: int | None,
    search_fn: Callable[[Graph, int | None], DataFrame],
    report_fn: Callable[[DataFrame, DataFrame, int | None], DataFrame],
) -> Snapshot:
    labels = read_table(spark, input_dir, "vertex_labels")
    graph = _load_graph_with_missing_vertices(spark, input_dir)
    if source is None:
        source = get_min_vertex_id(graph)
    report = report_fn(
        search_fn(drop_invalid_weight_edges(graph), source), labels, source
    )
    with SnapshotStore(spark, output_dir).publish(source=source) as output:
        routes = output.write("routes", report).rows
        output.write_text("report", routes.orderBy("id").select("line"))
        output.write("unusable_edges", graph.edges.filter(~is_valid_weight()))
    return output
