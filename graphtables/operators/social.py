"""Operators for social graphs, where vertices have an `age` and edges have a `relationship`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
    when,
    zeroifnull,
)

from graphtables.graph import Graph
from graphtables.operators.messages import aggregate_messages
from graphtables.operators.structure import drop_orphan_edges

FRIEND, FOLLOW = "friend", "follow"

# Ages outside this range are treated as data entry errors.
MIN_AGE, MAX_AGE = 0, 120


def known_age() -> Column:
    """Return `age` if it is within the valid range, otherwise null."""
    return when(col("age").between(MIN_AGE, MAX_AGE), col("age"))


def friendship_subgraph(graph: Graph) -> Graph:
    """Keep all vertices and only the edges whose `relationship` exactly matches `FRIEND`."""
    return graph.where_edges(col("relationship") == FRIEND)


def mutual_relationships(graph: Graph) -> DataFrame:
    """Return `first_id, second_id, relationship` for reciprocal friendships and follows.

    Grouping by the unordered pair finds both directions without a self-join.
    """
    is_ascending = col("src") < col("dst")
    mutual = (
        graph.edges.filter(col("relationship").isin(FRIEND, FOLLOW))
        .groupBy(least("src", "dst"), greatest("src", "dst"), "relationship")
        .agg(bool_or(is_ascending) & bool_or(~is_ascending))
        .toDF("src", "dst", "relationship", "mutual")
        .filter("mutual")
    )
    return drop_orphan_edges(graph.with_edges(mutual)).edges.select(
        col("src").alias("first_id"), col("dst").alias("second_id"), "relationship"
    )


def follower_age_stats(graph: Graph) -> DataFrame:
    """Return `id, followers, mean_age, oldest, older_followers` for each person.

    Followers are deduplicated and invalid ages are ignored. `oldest` is the oldest follower's id,
    with ties broken by lowest id. `older_followers` is null if the person's own age is unknown.
    """
    people = graph.vertices.select("id", known_age().alias("age"))
    is_follow = (col("relationship") == FOLLOW) & (col("src") != col("dst"))
    follows = graph.edges.filter(is_follow).select("src", "dst").distinct()

    def build_message(follower: Column, _: Column, person: Column) -> Column:
        return follower.withField("older", follower["age"] > person["age"])

    def aggregate_followers(follower: Column) -> Column:
        age = follower["age"]
        age_sort_key = when(age.isNotNull(), struct(-age, follower["id"].alias("id")))
        return struct(
            count("*").alias("followers"),
            avg(age).alias("mean_age"),
            F.min(age_sort_key)["id"].alias("oldest"),
            count_if(follower["older"]).alias("older"),
        )

    stats = aggregate_messages(
        Graph(people, follows), build_message, aggregate_followers
    )
    return people.join(stats, "id", "left").select(
        "id",
        zeroifnull("msg.followers").alias("followers"),
        "msg.mean_age",
        "msg.oldest",
        when(col("age").isNotNull(), zeroifnull("msg.older")).alias("older_followers"),
    )
