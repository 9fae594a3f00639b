"""Queries that load dumps, store graphs and merge changes into them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from graphtables.jobs import run_job
from graphtables.jobs.loading import summarize_load, read_snapshot_graph
from graphtables.operators.changes import link_diff, get_active_links
from graphtables.operators.degrees import degrees
from graphtables.operators.structure import union_vertices_and_edges
from graphtables.plans.scratch import create_temp_dir
from graphtables.plans.skew import union_all
from graphtables.queries import sql
from graphtables.sources.dumps import (
    EDGE_FIELDS,
    parse_line_table,
    read_edges,
    read_vertices,
    restore_files,
)
from graphtables.sources.tables import read_table

_DUMP_TABLES = {"vertices": "article_lines", "edges": "link_lines"}


def restore_dump(
    spark: SparkSession, data_dir: str, parts: tuple[str, ...] = ("vertices", "edges")
) -> str:
    """Restore the dump's text files from its line tables and return their new directory."""
    dump_dir = create_temp_dir(spark)
    for part in parts:
        restore_files(
            read_table(spark, data_dir, _DUMP_TABLES[part]), f"{dump_dir}/{part}"
        )
    return dump_dir


def scan_vertex_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ids and titles from the dump's vertex files, dropping malformed lines."""
    dump_dir = restore_dump(spark, data_dir, ("vertices",))
    return read_vertices(spark, f"{dump_dir}/vertices", malformed="drop")


SCAN_VERTEX_FILES_SQL = f"SELECT id, title FROM {sql.VERTEX_FILES}"


def scan_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read source and destination ids from the dump's edge files, dropping malformed lines."""
    dump_dir = restore_dump(spark, data_dir, ("edges",))
    return read_edges(spark, f"{dump_dir}/edges", malformed="drop")


SCAN_EDGE_FILES_SQL = f"SELECT src, dst FROM {sql.EDGE_FILES}"


def load_link_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump and return counts of loaded lines and of quarantined lines by reason."""
    dump_dir = restore_dump(spark, data_dir)
    return summarize_load(
        run_job("load_link_dump", spark, dump_dir, create_temp_dir(spark))
    )


LOAD_LINK_DUMP_SQL = f"""
WITH v AS {sql.VERTEX_FILES}, e AS {sql.EDGE_FILES}
SELECT 'vertex' AS kind, 'loaded' AS outcome, count(DISTINCT id) AS lines FROM v
UNION ALL SELECT 'vertex', 'duplicate', count(*) - count(DISTINCT id) FROM v
UNION ALL SELECT 'vertex', 'malformed', count(*) FROM {sql.file_lines_sql("article_lines")}
          WHERE NOT contains(line, chr(9))
UNION ALL SELECT 'edge', 'loaded', count(*) FROM e WHERE {sql.VALID_ENDPOINTS_PREDICATE}
UNION ALL SELECT 'edge', 'orphan', count(*) FROM e WHERE NOT ({sql.VALID_ENDPOINTS_PREDICATE})
UNION ALL SELECT 'edge', 'malformed', count(*) FROM {sql.file_lines_sql("link_lines")}
          WHERE NOT contains(line, chr(9))"""


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer dump into the articles and return each article with its merge action."""
    return run_job("upsert_articles", spark, data_dir, create_temp_dir(spark)).read(
        "articles"
    )


UPSERT_ARTICLES_SQL = f"""
WITH {sql.LINK_GRAPH},
incoming AS (
  SELECT id, arg_max(title, line_id) AS title
  FROM {sql.split_lines_sql(sql.table_lines_sql("article_lines"), "id", "title")} GROUP BY id)
SELECT coalesce(incoming.id, v.id) AS id, coalesce(incoming.title, v.title) AS title,
       CASE WHEN v.id IS NULL THEN 'inserted' WHEN incoming.id IS NULL THEN 'kept'
            WHEN v.title = incoming.title THEN 'unchanged' ELSE 'updated' END AS action
FROM v FULL JOIN incoming ON incoming.id = v.id"""


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the active links with their latest change id."""
    links = run_job("merge_link_changes", spark, data_dir, create_temp_dir(spark)).read(
        "links"
    )
    return get_active_links(links).select("src", "dst", "copies", "change_id")


MERGE_LINK_CHANGES_SQL = f"""
WITH {sql.LATEST_CHANGES}
SELECT src, dst, 1::BIGINT AS copies, change_id FROM latest WHERE op = 'add'
UNION ALL
SELECT src, dst, count(*), NULL FROM links ANTI JOIN latest USING (src, dst)
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""


def dump_link_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged link targets for each source in the newer dump."""
    incoming_links = parse_line_table(
        read_table(spark, data_dir, "link_lines"), EDGE_FIELDS
    )
    return link_diff(read_table(spark, data_dir, "links"), incoming_links)


DUMP_LINK_DIFF_SQL = f"""
WITH
dumped AS (
  SELECT src, list(DISTINCT dst) AS targets
  FROM {sql.split_lines_sql(sql.table_lines_sql("link_lines"), "src", "dst")} GROUP BY src),
earlier AS (
  SELECT src, list(DISTINCT dst) AS targets FROM links WHERE dst IS NOT NULL GROUP BY src),
compared AS (
  SELECT src, len(dumped.targets) AS now, coalesce(len(earlier.targets), 0) AS was,
         len(list_intersect(dumped.targets, coalesce(earlier.targets, []))) AS kept
  FROM dumped LEFT JOIN earlier USING (src))
SELECT src, now - kept AS added, was - kept AS removed, kept FROM compared"""


def number_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous integer ids to the link graph and read back its id dictionary and edges."""
    output = run_job("number_link_graph", spark, data_dir, create_temp_dir(spark))
    dfs_by_kind = {"vertex": output.read("dictionary"), "edge": output.read("edges")}
    return union_all(
        df.select(lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    )


NUMBER_LINK_GRAPH_SQL = f"""
WITH {sql.LINK_GRAPH}, numbers AS (SELECT id, row_number() OVER (ORDER BY id) AS number FROM v)
SELECT 'vertex' AS kind, * FROM numbers
UNION ALL BY NAME
SELECT 'edge' AS kind, a.number AS src, b.number AS dst
FROM e JOIN numbers a ON a.id = e.src JOIN numbers b ON b.id = e.dst"""


def social_graph_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the social graph and read back all of its vertices and edges."""
    output = run_job("social_graph_listing", spark, data_dir, create_temp_dir(spark))
    return union_vertices_and_edges(read_snapshot_graph(output))


SOCIAL_GRAPH_LISTING_SQL = """
SELECT 'vertex' AS kind, * FROM people UNION ALL BY NAME SELECT 'edge' AS kind, * FROM relationships
"""


def social_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people aged 30+ who have a friend aged 30+, with their degrees in that subgraph."""
    graph = read_snapshot_graph(
        run_job("social_subgraph", spark, data_dir, create_temp_dir(spark))
    )
    return graph.vertices.join(degrees(graph), "id")


SOCIAL_SUBGRAPH_SQL = f"""
WITH v AS (SELECT * FROM people WHERE age BETWEEN 30 AND 120),
e AS (SELECT * FROM relationships WHERE relationship = 'friend' AND {sql.VALID_ENDPOINTS_PREDICATE}),
{sql.DEGREES}
SELECT * FROM v JOIN degrees USING (id) WHERE in_degree + out_degree > 0"""


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's validity periods, with the changes that opened and closed them."""
    return run_job("link_history", spark, data_dir, create_temp_dir(spark)).read(
        "periods"
    )


LINK_HISTORY_SQL = f"""
WITH {sql.LATEST_CHANGES},
moments AS (
  SELECT src, dst, changed_at, max(change_id) AS change_id, arg_max(op, change_id) AS op
  FROM valid GROUP BY ALL
  UNION
  SELECT src, dst, NULL, NULL, 'add' FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
turns AS (
  SELECT * FROM moments
  QUALIFY op <> lag(op, 1, 'remove') OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST))
SELECT src, dst, ((row_number() OVER link + 1) // 2)::INT AS period_no,
       changed_at AS valid_from, lead(changed_at) OVER link AS valid_to,
       change_id AS opened_by, lead(change_id) OVER link AS closed_by
FROM turns WINDOW link AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST)
QUALIFY op = 'add'
"""
