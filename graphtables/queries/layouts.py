"""Queries that write a graph layout for downstream jobs to a temporary directory and read it."""

from pyspark.sql import DataFrame, SparkSession

from graphtables.jobs import run_job
from graphtables.jobs.loading import read_snapshot_graph
from graphtables.operators.sharding import count_cut_edges
from graphtables.plans.scratch import create_temp_dir
from graphtables.queries import sql


def shard_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the graph into eight shards and return each vertex's shard and cut edge count."""
    output = run_job("shard_graph", spark, data_dir, create_temp_dir(spark))
    return count_cut_edges(read_snapshot_graph(output))


def prepared_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the link graph, then compute PageRank in a second job that reads only that output."""
    prepared_dir = create_temp_dir(spark)
    run_job("prepare_link_graph", spark, data_dir, prepared_dir)
    return run_job(
        "prepared_pagerank", spark, prepared_dir, create_temp_dir(spark)
    ).read("ranks")


PREPARED_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.pagerank_sql()} SELECT id, pagerank FROM ranks"""


def prepared_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the weighted graph, then find shortest paths from the lowest id in a second job."""
    prepared_dir = create_temp_dir(spark)
    run_job("prepare_cost_graph", spark, data_dir, prepared_dir)
    return run_job("prepared_routes", spark, prepared_dir, create_temp_dir(spark)).read(
        "routes"
    )


PREPARED_ROUTES_SQL = f"""
WITH RECURSIVE {sql.COST_GRAPH}, {sql.BEST_PATHS}
SELECT id, cost, hops, coalesce(path, []) AS path FROM v LEFT JOIN best USING (id)"""
