"""Structure and data quality queries for the stored graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphtables.datasets import (
    DEFAULT_VALUE,
    read_cost_graph,
    read_link_graph,
    read_raw_link_graph,
    read_raw_valued_graph,
    read_social_graph,
)
from graphtables.operators import (
    audit,
    components,
    cuts,
    degrees,
    depth,
    sketches,
    structure,
)
from graphtables.plans.skew import union_all
from graphtables.queries import sql
from graphtables.sources.tables import read_table

HIGH_VALUE_THRESHOLD = 500


def fill_missing_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valued vertices plus a default row, flagged `added`, for each missing endpoint."""
    graph = read_raw_valued_graph(spark, data_dir)
    flagged = graph.map_vertices(
        lambda vertices: vertices.withColumn("added", lit(False))
    )
    return structure.fill_missing_vertices(
        flagged, {"value": DEFAULT_VALUE, "added": True}
    ).vertices


FILL_MISSING_VERTICES_SQL = """
SELECT id, value, false AS added FROM valued_vertices
UNION ALL
SELECT DISTINCT id, 1, true FROM (SELECT unnest([src, dst]) AS id FROM weighted_edges)
WHERE id NOT IN (SELECT id FROM valued_vertices)"""


def drop_orphan_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose endpoints are both existing articles."""
    return structure.drop_orphan_edges(read_raw_link_graph(spark, data_dir)).edges


DROP_ORPHAN_EDGES_SQL = f"WITH {sql.LINK_GRAPH} SELECT * FROM e"


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each relationship with the name and age of its source and destination."""

    def person_columns(side: str) -> list[str]:
        return [
            f"{side}.id AS {side}",
            f"{side}.name AS {side}_name",
            f"{side}.age AS {side}_age",
        ]

    joined = structure.triplets(read_social_graph(spark, data_dir))
    return joined.selectExpr(
        *person_columns("src"), "edge.relationship", *person_columns("dst")
    )


TRIPLETS_SQL = """
SELECT src, a.name AS src_name, a.age AS src_age, relationship,
       dst, b.name AS dst_name, b.age AS dst_age
FROM relationships JOIN people a ON a.id = src JOIN people b ON b.id = dst"""


def out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges whose source has a value of at least `HIGH_VALUE_THRESHOLD`."""
    return structure.out_edges(
        read_raw_valued_graph(spark, data_dir), col("value") >= HIGH_VALUE_THRESHOLD
    )


OUT_EDGES_SQL = """
SELECT * FROM weighted_edges WHERE src IN (SELECT id FROM valued_vertices WHERE value >= 500)"""


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links to each target, including targets that are not articles."""
    return degrees.in_degrees(read_table(spark, data_dir, "links"))


IN_DEGREES_SQL = """
SELECT dst AS id, count(*) AS in_degree FROM links WHERE dst IS NOT NULL GROUP BY dst"""


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten targets by in-degree."""
    return degrees.top_in_degrees(read_table(spark, data_dir, "links"))


TOP_IN_DEGREE_SQL = f"""
SELECT row_number() OVER (ORDER BY in_degree DESC, id)::INT AS position, *
FROM ({IN_DEGREES_SQL}) QUALIFY position <= 10"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's in- and out-degree and role: isolated, dead end, unlinked or inner."""
    return degrees.classify_by_degree(read_link_graph(spark, data_dir))


VERTEX_DEGREES_SQL = f"""
WITH {sql.LINK_GRAPH}, {sql.DEGREES}
SELECT *, CASE WHEN in_degree + out_degree = 0 THEN 'isolated' WHEN out_degree = 0 THEN 'dead_end'
               WHEN in_degree = 0 THEN 'unlinked' ELSE 'inner' END AS role
FROM degrees"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles with exactly, and with at least, each in-degree and out-degree."""
    return degrees.degree_distribution(read_link_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.LINK_GRAPH}, {sql.DEGREES}
SELECT direction, degree, count(*) AS vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)::BIGINT AS at_least
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree
      FROM degrees)
GROUP BY direction, degree"""


def missing_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing ids that articles link to, with broken link and referrer counts."""
    return audit.find_missing_targets(read_raw_link_graph(spark, data_dir))


MISSING_LINK_TARGETS_SQL = f"""
WITH {sql.LINK_GRAPH}
SELECT dst AS id, count(*) AS broken_links, count(DISTINCT src) AS referrers,
       min(src) AS first_referrer
FROM links WHERE src IN (SELECT id FROM v) AND dst IS NOT NULL AND dst NOT IN (SELECT id FROM v)
GROUP BY dst"""


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of integrity violation counts for each of the three stored graphs."""
    reports = {
        "link": audit.integrity_report(read_raw_link_graph(spark, data_dir)),
        "weighted": audit.integrity_report(
            read_raw_valued_graph(spark, data_dir), weight="weight"
        ),
        "social": audit.integrity_report(read_social_graph(spark, data_dir)),
    }
    return union_all(
        df.select(lit(name).alias("graph"), "*") for name, df in reports.items()
    )


_GRAPH_INTEGRITY_TEMPLATE = f"""(
WITH v AS (SELECT id FROM {{vertices}} WHERE id IS NOT NULL),
e AS (SELECT src, dst FROM {{edges}} WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT '{{name}}' AS graph,
  (SELECT count(*) FROM {{vertices}}) AS vertex_rows,
  (SELECT count(*) - count(id) FROM {{vertices}}) AS null_ids,
  (SELECT count(*) - count(DISTINCT id) FROM v) AS surplus_ids,
  (SELECT count(*) FROM (FROM v EXCEPT SELECT unnest([src, dst]) FROM {{edges}})) AS isolated,
  (SELECT count(*) FROM {{edges}}) AS edge_rows,
  (SELECT count(*) FROM {{edges}} WHERE src IS NULL OR dst IS NULL) AS null_ends,
  (SELECT count(*) FROM e WHERE NOT ({sql.VALID_ENDPOINTS_PREDICATE})) AS orphans,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) - count(DISTINCT (src, dst)) FROM e) AS surplus_edges,
  ({{bad_weights}})::BIGINT AS bad_weights)"""

GRAPH_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    _GRAPH_INTEGRITY_TEMPLATE.format(
        name=name, vertices=vertices, edges=edges, bad_weights=bad_weights
    )
    for name, vertices, edges, bad_weights in [
        ("link", "articles", "links", "NULL"),
        (
            "weighted",
            "valued_vertices",
            "weighted_edges",
            "SELECT count(*) FROM weighted_edges WHERE weight IS NULL OR weight < 0",
        ),
        ("social", "people", "relationships", "NULL"),
    ]
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weakly connected components of the link graph."""
    return components.connected_components(read_link_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH},
arcs AS (SELECT unnest([src, dst]) AS src, unnest([e.dst, e.src]) AS dst FROM e),
least_id(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION ALL
  SELECT offer.*
  FROM (SELECT dst AS id, min(component) AS component
        FROM least_id JOIN arcs ON src = id GROUP BY dst) offer
  JOIN recurring.least_id held ON held.id = offer.id
  WHERE offer.component < held.component)
SELECT *, count(*) OVER (PARTITION BY component) AS size FROM least_id"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link graph's strongly connected components; `closed` ones are rank sinks."""
    return components.strongly_connected_components(read_link_graph(spark, data_dir))


# Find the component of the article with the highest in-degree first, so that only the remaining
# vertices need all-pairs reachability.
STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.DEGREES},
ahead(id) AS (({sql.MOST_LINKED_VERTEX}) UNION SELECT dst FROM ahead JOIN e ON src = id),
behind(id) AS (({sql.MOST_LINKED_VERTEX}) UNION SELECT src FROM behind JOIN e ON dst = id),
giant AS (SELECT id FROM ahead SEMI JOIN behind USING (id)),
reaches(id, other) AS (
  SELECT id, id FROM v ANTI JOIN giant USING (id)
  UNION
  SELECT id, dst FROM reaches JOIN e ON src = other WHERE dst NOT IN (SELECT id FROM giant)),
members AS (
  SELECT * FROM (
    SELECT id, min(id) OVER () AS component FROM giant
    UNION ALL
    SELECT a.id, min(a.other) FROM reaches a JOIN reaches b ON a.id = b.other AND a.other = b.id
    GROUP BY a.id)),
leaking AS (
  SELECT a.component FROM e JOIN members a ON a.id = src JOIN members b ON b.id = dst
  WHERE a.component <> b.component)
SELECT *, count(*) OVER (PARTITION BY component) AS size,
       component NOT IN (SELECT component FROM leaking) AS closed
FROM members"""


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what removing each vertex of the weighted graph disconnects, and its bridges."""
    return cuts.compute_failure_impact(read_cost_graph(spark, data_dir))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's BFS depth and parent, rooted at the highest in-degree article."""
    return depth.breadth_first_tree(read_link_graph(spark, data_dir))


LINK_DEPTH_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.DEGREES},
{sql.costs("depths", sql.MOST_LINKED_VERTEX, "(SELECT *, 1 AS weight FROM e)")},
parents AS (
  SELECT dst AS id, min(src) AS via
  FROM e JOIN depths a ON a.id = src JOIN depths b ON b.id = dst
  WHERE a.cost + 1 = b.cost GROUP BY dst)
SELECT id, cost AS depth, via FROM v LEFT JOIN depths USING (id) LEFT JOIN parents USING (id)"""


def approx_distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources linking to each target."""
    return sketches.approx_distinct_referrers(read_table(spark, data_dir, "links"))


EXACT_DISTINCT_REFERRERS_SQL = """
SELECT dst, count(DISTINCT src) FROM links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst"""


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter targets (at least 0.2% of all links) and estimate their in-degrees."""
    return sketches.approx_heavy_targets(
        read_table(spark, data_dir, "links"), share=0.002
    )


def approx_reach_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many articles are reachable within one, two and three hops of each article."""
    return sketches.approx_reach_sizes(read_link_graph(spark, data_dir), max_hops=3)


EXACT_REACH_SIZES_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH},
{sql.costs("near", "SELECT id FROM v", "(SELECT *, 1 AS weight FROM e)", "offer.cost <= 3")}
SELECT origin, [count_if(cost <= 1), count_if(cost <= 2), count(*)] FROM near GROUP BY origin"""
