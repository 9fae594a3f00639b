"""Social graph queries. Two people are friends if either recorded a friendship."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from graphtables.datasets import read_social_graph
from graphtables.graph import Graph
from graphtables.learning.ages import predict_ages
from graphtables.learning.embeddings import embed_vertices
from graphtables.learning.relationships import predict_relationships
from graphtables.operators import cohesion, social, suggestions
from graphtables.operators.motifs import Edge, find_motif
from graphtables.operators.numbering import VertexIndexer
from graphtables.plans.loops import run_concurrently
from graphtables.plans.scratch import materialize
from graphtables.plans.skew import union_all
from graphtables.queries import sql


def _load_friend_graph(spark: SparkSession, data_dir: str) -> Graph:
    return social.friendship_subgraph(read_social_graph(spark, data_dir))


def follower_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follower count and follower age statistics for each person."""
    return social.follower_age_stats(read_social_graph(spark, data_dir))


FOLLOWER_AGE_STATS_SQL = """
WITH v AS (SELECT id, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age FROM people),
fans AS (
  SELECT DISTINCT src, dst, age FROM relationships JOIN v ON id = src
  WHERE relationship = 'follow' AND src <> dst)
SELECT id, count(src) AS followers, avg(fans.age) AS mean_age,
       first(src ORDER BY fans.age DESC, src) FILTER (fans.age IS NOT NULL) AS oldest,
       CASE WHEN v.age IS NOT NULL THEN count(*) FILTER (fans.age > v.age) END AS older_followers
FROM v LEFT JOIN fans ON dst = id GROUP BY id, v.age"""


def mutual_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with a reciprocal follow or friend relationship."""
    return social.mutual_relationships(read_social_graph(spark, data_dir))


MUTUAL_RELATIONSHIPS_SQL = f"""
WITH v AS (SELECT id FROM people),
e AS (
  SELECT * FROM relationships WHERE relationship IN ('friend', 'follow') AND {sql.VALID_ENDPOINTS_PREDICATE})
SELECT src AS first_id, dst AS second_id, relationship FROM e WHERE src < dst
INTERSECT SELECT dst, src, relationship FROM e"""


def motif_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all distinct matches of the ring and diamond motifs.

    In a `ring`, a follows b, b follows c and c follows a. In a `diamond`, a has friend edges to b
    and c, both follow d, and a has no edge to d.
    """
    is_friend, is_follow = (
        col("relationship") == kind for kind in (social.FRIEND, social.FOLLOW)
    )
    a, b, c = map(col, "abc")
    patterns = {
        "ring": {
            "required": [
                Edge(*endpoints, is_follow) for endpoints in ("ab", "bc", "ca")
            ],
            "conditions": {("a", "b"): a < b, ("a", "c"): a < c},
        },
        "diamond": {
            "required": [Edge(*endpoints, is_friend) for endpoints in ("ab", "ac")]
            + [Edge(*endpoints, is_follow) for endpoints in ("bd", "cd")],
            "forbidden": [Edge("a", "d")],
            "conditions": {("b", "c"): b < c},
        },
    }
    indexer = VertexIndexer(read_social_graph(spark, data_dir), narrow=True)
    graph = indexer.graph.map_edges(materialize)

    def match_pattern(name: str) -> DataFrame:
        matches = find_motif(graph, **patterns[name])
        return indexer.decode(matches, *matches.columns).select(
            lit(name).alias("pattern"), "*"
        )

    return union_all(run_concurrently(spark, match_pattern, list(patterns)))


MOTIF_MATCHES_SQL = f"""
WITH v AS (SELECT id FROM people),
e AS (SELECT DISTINCT * FROM relationships WHERE src <> dst AND {sql.VALID_ENDPOINTS_PREDICATE}),
friend AS (SELECT src, dst FROM e WHERE relationship = 'friend'),
follow AS (SELECT src, dst FROM e WHERE relationship = 'follow'),
sides AS (
  SELECT friend.src AS a, friend.dst AS via, follow.dst AS d
  FROM friend JOIN follow ON follow.src = friend.dst AND follow.dst <> friend.src)
SELECT 'ring' AS pattern, x.src AS a, y.src AS b, z.src AS c, NULL::VARCHAR AS d
FROM follow x JOIN follow y ON y.src = x.dst JOIN follow z ON z.src = y.dst AND z.dst = x.src
WHERE x.src < least(y.src, z.src)
UNION ALL
SELECT 'diamond', a, x.via, y.via, d FROM sides x JOIN sides y USING (a, d)
WHERE x.via < y.via AND NOT EXISTS (SELECT * FROM e WHERE src = x.a AND dst = x.d)"""


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-friends for each person, ranked by mutual friend count."""
    return suggestions.suggest_friends(_load_friend_graph(spark, data_dir), k=10)


FRIEND_SUGGESTIONS_SQL = f"""
WITH {sql.FRIEND_GRAPH},
shared AS (
  SELECT a.src, b.dst, count(*) AS shared_friends FROM e a JOIN e b ON a.dst = b.src
  WHERE a.src <> b.dst GROUP BY ALL)
SELECT src AS id,
       row_number() OVER (PARTITION BY src ORDER BY shared_friends DESC, dst)::INT AS position,
       dst AS candidate, shared_friends
FROM shared ANTI JOIN e USING (src, dst) QUALIFY position <= 10"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's friendship triangle count and local clustering coefficient."""
    counts = cohesion.triangle_counts(_load_friend_graph(spark, data_dir))
    return counts.withColumnRenamed("neighbours", "friends")


TRIANGLE_COUNTS_SQL = f"""
WITH {sql.FRIEND_GRAPH}, {sql.DEGREES},
corners AS (
  SELECT a.src AS id, count(*) AS n
  FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst JOIN e c ON c.src = a.dst AND c.dst = b.dst
  GROUP BY a.src)
SELECT id, out_degree AS friends, coalesce(n, 0) AS triangles,
       triangles / nullif(friends * (friends - 1) / 2, 0) AS clustering
FROM degrees LEFT JOIN corners USING (id)"""


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friend graph with five iterations of label propagation."""
    return cohesion.label_propagation(_load_friend_graph(spark, data_dir), max_iter=5)


FRIEND_COMMUNITIES_SQL = f"""
WITH RECURSIVE {sql.FRIEND_GRAPH},
voters AS (SELECT * FROM (SELECT src, dst FROM e UNION ALL SELECT id, id FROM v)),
votes(iteration, id, community) AS (
  SELECT 0, id, id FROM v
  UNION ALL
  SELECT iteration + 1, dst, community FROM votes JOIN voters ON src = id
  WHERE iteration < 5 GROUP BY iteration, dst, community
  QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1)
SELECT id, community, count(*) OVER (PARTITION BY community) AS size FROM votes WHERE iteration = 5
"""


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number in the friend graph."""
    return cohesion.core_numbers(_load_friend_graph(spark, data_dir))


# For all k at once, iteratively remove vertices with remaining degree below k until convergence.
CORE_NUMBERS_SQL = f"""
WITH RECURSIVE {sql.FRIEND_GRAPH}, {sql.DEGREES},
peeled(k, id, remaining, settled) AS (
  SELECT unnest(generate_series(1, out_degree)), id, 0::BIGINT, false FROM degrees
  UNION ALL
  SELECT a.k, a.id, count(*) OVER (PARTITION BY a.k),
         count(*) OVER (PARTITION BY a.k) = a.remaining
  FROM (SELECT peeled.*, dst FROM peeled JOIN e ON src = id WHERE NOT settled) a
  SEMI JOIN peeled b ON b.id = a.dst AND b.k = a.k
  GROUP BY a.k, a.id, a.remaining HAVING count(*) >= a.k)
SELECT id, coalesce(max(k) FILTER (settled), 0) AS core
FROM v LEFT JOIN peeled USING (id) GROUP BY id"""


def predict_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's age without using their own recorded age."""
    return predict_ages(read_social_graph(spark, data_dir))


def predict_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each related pair's friendship probability without using its recorded type."""
    return predict_relationships(read_social_graph(spark, data_dir))


def person_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each person with a friend as a 16-dimensional unit vector, keeping friends close."""
    return embed_vertices(_load_friend_graph(spark, data_dir), dimensions=16)
