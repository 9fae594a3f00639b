"""Row-based score propagation along edges, and score normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from graphtables.plans.layout import EdgeLayout, destination_key
from graphtables.plans.scratch import MaterializedTable

# Edge column holding the fraction of the source's rank when it is split evenly across out-edges.
UNIFORM_SHARE_COLUMN = "share"


def scale_to_total(
    ranks: MaterializedTable, column: str, to: float | None = None
) -> Column:
    """Scale `column` to sum to `to` (default: row count). Its current sum must be in the metrics."""
    current_total = ranks.metrics[column]
    target_total = ranks.count if to is None else to
    return col(column) * (target_total / current_total if current_total else 0.0)


def propagate_scores(layout: EdgeLayout, scores: DataFrame) -> DataFrame:
    """Return `id, score`: the sum of source `score` times edge `share` over incoming edges."""
    by_destination = layout.send(scores).groupBy(destination_key())
    return by_destination.agg(F.sum(col("score") * col("share")).alias("score"))
