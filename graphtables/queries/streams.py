"""Streaming queries. Each replays a full table in batches, restarting the job after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from graphtables.datasets import read_valued_graph
from graphtables.plans.scratch import create_temp_dir
from graphtables.queries import sql
from graphtables.sources.tables import read_table
from graphtables.streaming.change_feed import (
    ChangeValidationStream,
    DailyTopTargetsStream,
    LinkStateStream,
)
from graphtables.streaming.edge_files import InDegreeStream, TopPageRankStream
from graphtables.streaming.inbox import replay_lines, replay_rows
from graphtables.streaming.relaxing import MaxPropagationStream, ShortestCostStream


def stream_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dump's edge files and return the final stored in-degrees."""
    lines = read_table(spark, data_dir, "link_lines")
    return replay_lines(lines, partial(InDegreeStream, spark), create_temp_dir(spark))


STREAM_IN_DEGREES_SQL = f"""
SELECT dst AS id, count(*) AS in_degree FROM {sql.EDGE_FILES} GROUP BY dst"""


def stream_top_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dump's edge files and return the final top ten vertices by PageRank."""
    lines = read_table(spark, data_dir, "link_lines")
    return replay_lines(
        lines, partial(TopPageRankStream, spark), create_temp_dir(spark)
    )


STREAM_TOP_PAGERANK_SQL = f"""
WITH RECURSIVE e AS {sql.EDGE_FILES},
v AS (SELECT DISTINCT unnest([src, dst]) AS id FROM e), {sql.pagerank_sql()}
SELECT row_number() OVER ({sql.RANK_ORDER})::INT AS position, id, pagerank
FROM ranks QUALIFY position <= 10"""


def stream_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the final state of each changed link."""
    changes = read_table(spark, data_dir, "link_changes")
    return replay_rows(changes, partial(LinkStateStream, spark), create_temp_dir(spark))


STREAM_LINK_STATE_SQL = f"""
WITH {sql.LATEST_CHANGES} SELECT src, dst, op = 'add' AS present, change_id, changes FROM latest"""


def stream_daily_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return each day's top ten targets by links added."""
    changes = read_table(spark, data_dir, "link_changes")
    return replay_rows(
        changes, partial(DailyTopTargetsStream, spark), create_temp_dir(spark)
    )


STREAM_DAILY_TOP_TARGETS_SQL = f"""
WITH {sql.LATEST_CHANGES},
gained AS (
  SELECT changed_at::DATE AS change_date, dst, count(*) AS additions FROM valid WHERE op = 'add'
  GROUP BY ALL)
SELECT change_date,
       row_number() OVER (PARTITION BY change_date ORDER BY additions DESC, dst)::INT AS position,
       dst, additions
FROM gained QUALIFY position <= 10"""


def stream_screen_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return validation results for accepted and quarantined rows."""
    changes = read_table(spark, data_dir, "link_changes")
    articles = read_table(spark, data_dir, "articles")
    job_factory = partial(ChangeValidationStream, spark, vertices=articles)
    validation_results = replay_rows(changes, job_factory, create_temp_dir(spark))
    return validation_results.select("change_id", "verdict", "late")


STREAM_SCREEN_CHANGES_SQL = f"""
WITH {sql.LINK_GRAPH}
SELECT DISTINCT change_id,
       CASE WHEN op IS NULL OR op NOT IN ('add', 'remove') THEN 'bad_op'
            WHEN src IS NULL OR dst IS NULL THEN 'null_end'
            WHEN src NOT IN (SELECT id FROM v) THEN 'unknown_src'
            WHEN dst NOT IN (SELECT id FROM v) THEN 'unknown_dst' ELSE 'accepted' END AS verdict,
       received_at > changed_at + INTERVAL 1 HOUR AS late
FROM link_changes"""


def stream_shortest_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edges and return the final shortest-path costs from the lowest vertex id."""
    graph = read_valued_graph(spark, data_dir)
    job_factory = partial(ShortestCostStream, spark, vertices=graph.ids())
    return replay_rows(graph.edges, job_factory, create_temp_dir(spark))


STREAM_SHORTEST_COSTS_SQL = f"""
WITH RECURSIVE {sql.COST_GRAPH}, {sql.BEST_PATHS} SELECT id, cost, hops FROM best"""


def stream_max_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vertex values and return the final maximum at or upstream of each vertex."""
    vertex_values = read_table(spark, data_dir, "valued_vertices")
    job_factory = partial(
        MaxPropagationStream, spark, edges=read_table(spark, data_dir, "weighted_edges")
    )
    return replay_rows(vertex_values, job_factory, create_temp_dir(spark))


STREAM_MAX_SPREAD_SQL = f"""
WITH RECURSIVE {sql.max_propagation_sql("valued_vertices", "weighted_edges")} SELECT * FROM spread"""
