"""The top-k vertices per group are selected without a full sort."""

from pyspark.sql.functions import explode, expr, lit

from graphtables.operators import ranking
from tests.support import assert_same_rows, table


def test_top_ranked_sorts_only_candidates_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    sorted_row_counts = []
    original_top_k = ranking.top_k

    def top_k_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_top_k(df, *args)

    monkeypatch.setattr(ranking, "top_k", top_k_spy)
    large_groups_df = spark.range(20_000).withColumn("setting", explode(lit([1, None])))
    small_group_df = table(
        spark, [(5, 2, 0.5), (6, 2, None)], "id bigint, setting int, pagerank double"
    )
    ranks_df = large_groups_df.withColumn("pagerank", expr("double(id div 4)")).union(
        small_group_df
    )
    actual_df = ranking.top_ranked(ranks_df, 3, per=["setting"]).select(
        "setting", "position", "id"
    )
    tied_rows = [
        (setting, n + 1, 19_996 + n) for setting in (1, None) for n in range(3)
    ]
    assert_same_rows(actual_df, [*tied_rows, (2, 1, 5), (2, 2, 6)])
    assert max(sorted_row_counts) < 100
