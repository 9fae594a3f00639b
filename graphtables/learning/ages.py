"""Predict each person's age from the ages of their neighbours in the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    median,
    struct,
    when,
    zeroifnull,
)

from graphtables.graph import Graph
from graphtables.learning.regression import LinearModels, each_model_but, fold_of
from graphtables.operators.social import FRIEND, MAX_AGE, MIN_AGE, known_age
from graphtables.operators.structure import both_ways
from graphtables.plans.scratch import materialize
from graphtables.plans.skew import skew_join


def predict_ages(graph: Graph, num_folds: int = 3) -> DataFrame:
    """Return `id, known_age, predicted_age` for every person, regressing on their contacts' ages.

    Predictions are out-of-fold, so a person's own age never leaks into their estimate. Each fold's
    model is trained with all ages in that fold excluded from both the labels and the features.
    """
    fold = fold_of(num_folds, "id")
    people = graph.vertices.select(
        "id", known_age().alias("known_age"), fold.alias("fold")
    )
    has_age = col("known_age").isNotNull()
    contacts = (
        both_ways(graph.edges.filter(col("src") != col("dst")))
        .groupBy(col("dst").alias("id"), "src")
        .agg(bool_or(col("relationship").eqNullSafe(FRIEND)).alias("is_friend"))
    )
    contact_ages = skew_join(
        contacts, people.filter(has_age).toDF("src", "age", "fold"), "src"
    )
    # Entry i excludes the contacts in fold i; the extra last entry includes all contacts.
    age_summaries = array(
        *(_age_summary(col("fold") != i) for i in range(num_folds + 1))
    ).alias("views")
    people = materialize(
        people.join(contact_ages.groupBy("id").agg(age_summaries), "id", "left")
    )

    training_df = people.filter(has_age).withColumn(
        "model", each_model_but(col("fold"), num_folds)
    )
    models = LinearModels(_feature_columns(), num_folds)
    models.fit(
        training_df.withColumn("seen", col("views")[col("model")]), col("known_age")
    )

    clamped_age = least(greatest(models.predict(), lit(MIN_AGE)), lit(MAX_AGE))
    scoring_df = people.withColumns(
        {"model": col("fold"), "seen": col("views")[num_folds]}
    )
    return scoring_df.select("id", "known_age", clamped_age.alias("predicted_age"))


def _age_summary(condition: Column) -> Column:
    """Aggregate age statistics for the friends and other contacts that match `condition`.

    The median keeps one count per distinct age, so its buffer is small for any number of friends.
    """
    friend_age = when(condition & col("is_friend"), col("age"))
    other_age = when(condition & ~col("is_friend"), col("age"))
    return struct(
        count(friend_age).alias("friends"),
        median(friend_age).alias("friend_median"),
        avg(friend_age).alias("friend_mean"),
        count(other_age).alias("others"),
        avg(other_age).alias("other_mean"),
    )


def _feature_columns() -> dict[str, Column]:
    """Build age features weighted by contact count; non-friends weigh more when friends are few."""
    num_friends = zeroifnull("seen.friends")
    num_others = zeroifnull("seen.others")
    friend_weight = num_friends / (num_friends + 1)
    other_weight = (1 - friend_weight) * num_others / (num_others + 1)
    return {
        "trust_friends": friend_weight,
        "friend_median": friend_weight * zeroifnull("seen.friend_median"),
        "friend_mean": friend_weight * zeroifnull("seen.friend_mean"),
        "trust_others": other_weight,
        "other_mean": other_weight * zeroifnull("seen.other_mean"),
    }
