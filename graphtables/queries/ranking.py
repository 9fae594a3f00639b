"""Queries that rank articles, vertices and parts by centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from graphtables.datasets import read_link_graph, read_valued_graph
from graphtables.functions.scalars import round_score
from graphtables.learning import links
from graphtables.operators import changes, converged, hits, rank_analysis, ranking
from graphtables.operators.degrees import degrees, in_degrees
from graphtables.operators.sequences import rank_successors
from graphtables.operators.sketches import approx_percentiles
from graphtables.plans.scratch import materialize
from graphtables.queries import sql
from graphtables.sources.tables import read_table

# The sweep's baseline: the lowest reset probability with the most iterations.
BASELINE_SETTING = 3
TIER_PERCENTILES = (25, 50, 75, 90, 95, 99)

_PAGERANK_CTES = f"WITH RECURSIVE {sql.LINK_GRAPH}, {sql.DEGREES}, {sql.pagerank_sql()}"


def edge_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's transition probability: the fraction of its source's rank it carries."""
    return ranking.transition_probabilities(read_link_graph(spark, data_dir))


EDGE_SHARES_SQL = f"""
WITH {sql.LINK_GRAPH} SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM e"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's PageRank after ten iterations."""
    return ranking.pagerank(read_link_graph(spark, data_dir))


PAGERANK_SQL = f"{_PAGERANK_CTES} SELECT id, pagerank FROM ranks"


def top_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by PageRank, with their titles and total inbound link counts."""
    graph = read_link_graph(spark, data_dir)
    top_articles = materialize(ranking.top_ranked(ranking.pagerank(graph), k=10))
    # Collect the ten ids so predicate pushdown can skip all other titles and links.
    is_top_article = col("id").isin([row["id"] for row in top_articles.collect()])
    return (
        top_articles.join(graph.vertices.filter(is_top_article), "id")
        .join(in_degrees(graph.edges).filter(is_top_article), "id", "left")
        .select(
            "position",
            "id",
            "title",
            "pagerank",
            zeroifnull("in_degree").alias("in_degree"),
        )
        .orderBy("position")
    )


TOP_PAGERANK_SQL = f"""
{_PAGERANK_CTES}
SELECT row_number() OVER ({sql.RANK_ORDER})::INT AS position, id, title, pagerank,
       (SELECT count(*) FROM links WHERE dst = id) AS in_degree
FROM ranks JOIN v USING (id) QUALIFY position <= 10"""


def pagerank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link graph's top ten articles for each of the nine standard PageRank settings."""
    sweep = ranking.pagerank_sweep(read_link_graph(spark, data_dir))
    top_articles = ranking.top_ranked(sweep, k=10, per=["setting"])
    return top_articles.select(
        "setting", "reset_prob", "max_iter", "position", "id", "pagerank"
    )


PAGERANK_SWEEP_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.PAGERANK_SWEEP} SELECT * FROM sweep WHERE position <= 10"""


def pagerank_sweep_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each standard setting's PageRank scores and top articles with the baseline."""
    sweep = ranking.pagerank_sweep(read_link_graph(spark, data_dir))
    return rank_analysis.compare_settings(sweep, BASELINE_SETTING)


PAGERANK_SWEEP_COMPARISON_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.PAGERANK_SWEEP}
SELECT s.setting, s.reset_prob, s.max_iter,
       list(s.id ORDER BY s.position) FILTER (s.position <= 10) AS top_ids,
       count(*) FILTER (s.position <= 10 AND base.position <= 10)::INT AS shared,
       avg(abs(s.pagerank - base.pagerank)) AS mean_gap,
       max(abs(s.pagerank - base.pagerank)) AS max_gap
FROM sweep s JOIN sweep base ON base.id = s.id AND base.setting = 3
GROUP BY s.setting, s.reset_prob, s.max_iter"""


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration PageRank convergence metrics for each reset probability."""
    return rank_analysis.convergence(read_link_graph(spark, data_dir)).select(
        F.round(col("reset_prob") * 100).cast("int").alias("reset_percent"),
        col("iteration").alias("round_no"),
        "total_rank",
        "total_change",
        "max_change",
    )


PAGERANK_CONVERGENCE_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.PAGERANK_SWEEP}
SELECT round(a.p * 100)::INT AS reset_percent, a.iteration AS round_no, sum(a.r) AS total_rank,
       sum(abs(a.r - b.r)) AS total_change, max(abs(a.r - b.r)) AS max_change
FROM ranks_steps a JOIN ranks_steps b ON a.p = b.p AND a.id = b.id AND a.iteration = b.iteration + 1
GROUP BY a.p, a.iteration"""


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's PageRank to within 0.1% of its converged value."""
    return converged.converged_pagerank(
        read_link_graph(spark, data_dir), tolerance=1e-3
    )


# After 150 iterations, the ranks have converged to about ten digits.
LIMIT_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.pagerank_sql(max_iters="150")} SELECT id, pagerank FROM ranks"""


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by in-degree and by PageRank, with the positions gained under PageRank."""
    graph = read_link_graph(spark, data_dir)
    scores = materialize(
        ranking.pagerank(graph).join(degrees(graph).drop("out_degree"), "id")
    )
    ranked = rank_analysis.with_positions(
        scores, degree_position=col("in_degree"), rank_position=round_score("pagerank")
    )
    gain = col("degree_position") - col("rank_position")
    return ranked.select(
        "id", "in_degree", "degree_position", "rank_position", gain.alias("gain")
    )


RANK_POSITIONS_SQL = f"""
{_PAGERANK_CTES}
SELECT id, in_degree, rank() OVER (ORDER BY in_degree DESC) AS degree_position,
       rank() OVER (ORDER BY round(pagerank, 6) DESC) AS rank_position,
       degree_position - rank_position AS gain
FROM ranks JOIN degrees USING (id)"""


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributors to each article's PageRank."""
    graph = read_link_graph(spark, data_dir)
    return rank_analysis.top_contributors(graph, ranking.pagerank(graph), k=3)


TOP_RANK_CONTRIBUTORS_SQL = f"""
{_PAGERANK_CTES},
passed AS (
  SELECT src, dst, 0.85::DOUBLE * pagerank * count(*) / out_degree AS contribution
  FROM e JOIN ranks ON ranks.id = src JOIN degrees ON degrees.id = src
  GROUP BY src, dst, pagerank, out_degree)
SELECT dst, row_number() OVER largest_first::INT AS position, src, contribution
FROM passed WINDOW largest_first AS (PARTITION BY dst ORDER BY round(contribution, 6) DESC, src)
QUALIFY position <= 3"""


def rank_shift_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's PageRank before and after applying the change feed to the links."""
    graph = read_link_graph(spark, data_dir)
    change_feed = read_table(spark, data_dir, "link_changes")
    versioned_graph = graph.with_edges(
        changes.copies_before_and_after(graph.edges, change_feed)
    )
    return ranking.pageranks(
        versioned_graph, {"rank_before": "before", "rank_after": "after"}
    )


RANK_SHIFT_AFTER_CHANGES_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.LATEST_CHANGES},
changed AS (
  SELECT * FROM (
    SELECT src, dst FROM e ANTI JOIN latest USING (src, dst)
    UNION ALL
    SELECT src, dst FROM latest WHERE op = 'add' AND {sql.VALID_ENDPOINTS_PREDICATE})),
{sql.pagerank_sql("earlier")}, {sql.pagerank_sql("later", edges="changed")}
SELECT id, earlier.pagerank AS rank_before, later.pagerank AS rank_after
FROM earlier JOIN later USING (id)"""


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's personalized PageRank, seeded from the most linked article."""
    return ranking.personalized_pagerank(read_link_graph(spark, data_dir))


PERSONALIZED_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH}, {sql.DEGREES},
{sql.pagerank_sql(restart=f"id = ({sql.MOST_LINKED_VERTEX})")}
SELECT id, pagerank / count(*) OVER () AS score FROM ranks"""


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank on the valued graph, using only edges with positive weights."""
    graph = read_valued_graph(spark, data_dir).where_edges(col("weight") > 0)
    return ranking.pagerank(graph, weight="weight")


WEIGHTED_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.VALUED_GRAPH},
{sql.pagerank_sql(edges="(SELECT * FROM e WHERE weight > 0)", weight="weight")}
SELECT id, pagerank FROM ranks"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's HITS hub and authority scores."""
    return hits.hubs_and_authorities(read_link_graph(spark, data_dir))


# Odd passes compute authority scores, and even passes compute hub scores.
HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {sql.LINK_GRAPH},
arcs AS (
  SELECT unnest([0, 1]) AS parity, unnest([src, dst]) AS sender, unnest([dst, src]) AS receiver
  FROM e),
scores(pass, id, score) AS (
  SELECT 0, id, 1::DOUBLE FROM v
  UNION ALL
  SELECT pass + 1, receiver, sum(score) / sum(sum(score)) OVER ()
  FROM scores JOIN arcs ON sender = id AND parity = pass % 2
  WHERE pass < 20 GROUP BY pass, receiver)
SELECT id, coalesce(max(score) FILTER (pass = 20), 0) AS hub,
       coalesce(max(score) FILTER (pass = 19), 0) AS authority
FROM scores GROUP BY id"""


def part_sequence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's in-degree and PageRank, linking parts on consecutive order lines."""
    parts = read_table(spark, data_dir, "part").toDF("id")
    order_lines = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS sequence", "l_linenumber AS place", "l_partkey AS id"
    )
    return rank_successors(parts, order_lines)


PART_SEQUENCE_RANKING_SQL = f"""
WITH RECURSIVE v AS (SELECT p_partkey AS id FROM part),
order_lines AS (
  SELECT l_orderkey, l_linenumber, l_partkey, count(*) AS n FROM lineitem GROUP BY ALL),
e AS (
  SELECT a.l_partkey AS src, b.l_partkey AS dst, a.n * b.n AS copies
  FROM order_lines a JOIN order_lines b
    ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber::BIGINT + 1
  WHERE a.l_partkey IN (SELECT id FROM v) AND b.l_partkey IN (SELECT id FROM v)),
{sql.pagerank_sql(weight="copies")}
SELECT id, (SELECT coalesce(sum(copies), 0)::BIGINT FROM e WHERE dst = id) AS in_degree, pagerank
FROM ranks"""


def approx_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate PageRank percentiles that divide articles into relevance tiers."""
    return approx_percentiles(pagerank(spark, data_dir), "pagerank", TIER_PERCENTILES)


def recommend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five new link targets per article, each with a score and reason."""
    return links.recommend_links(read_link_graph(spark, data_dir), k=5)
