"""Resolve vertex ids to labels and format results as report lines.

`labels` is a table of unique `id` and `label`. It grows with the graph, so it is always joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from graphtables.functions.text import format_label, format_label_list
from graphtables.graph import VertexId
from graphtables.plans.skew import skew_join

# Report line templates.
MAX_VALUE_TEMPLATE = "%s is the maximum value in the graph"
COST_TEMPLATE = "Minimum cost to get from %s to %s is %s"
ROUTE_TEMPLATE = "%s with cost %s"
UNREACHABLE = "unreachable"


def label_stops(stops: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate distinct `path_id, stop_no, vertex_id` rows into `path_id, labels`.

    The array has one element per stop, in order; the element is null for an unlabelled vertex.
    Each group collects only the data for its single output row.
    """
    label_lookup = labels.select(col("id").alias("vertex_id"), "label")
    sorted_stops = sort_array(collect_list(struct("stop_no", "label")))
    labelled = skew_join(stops, label_lookup, "vertex_id", "left")
    return labelled.groupBy("path_id").agg(sorted_stops["label"].alias("labels"))


def label_paths(paths: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `labels` to rows with a unique `id` and a `path` array of vertex ids."""
    stops = paths.select(
        col("id").alias("path_id"), posexplode("path").alias("stop_no", "vertex_id")
    )
    labelled = label_stops(stops, labels).withColumnRenamed("path_id", "id")
    return paths.join(labelled, "id", "left").withColumn(
        "labels", coalesce("labels", array())
    )


def format_max_value_report(max_value_df: DataFrame) -> DataFrame:
    """Add a `line` column with the report text for `max_value`."""
    return max_value_df.withColumn(
        "line", format_string(MAX_VALUE_TEMPLATE, "max_value")
    )


def cost_report(
    costs: DataFrame, labels: DataFrame, source: VertexId | None
) -> DataFrame:
    """Add a `line` such as "Minimum cost to get from A to D is 9" to each `id, cost`."""
    return _with_report_line(costs, labels, source, col("cost").cast("string"))


def path_report(
    paths: DataFrame, labels: DataFrame, source: VertexId | None
) -> DataFrame:
    """Add a `line` as in `cost_report`, including the `path`: "... is [A, C, E, D] with cost 9".

    The per-stop label lookup is skipped if `shortest_paths` already provided a `labels` column.
    """
    labelled = paths if "labels" in paths.columns else label_paths(paths, labels)
    route = format_string(ROUTE_TEMPLATE, format_label_list(col("labels")), "cost")
    return _with_report_line(labelled, labels, source, route).drop("labels")


def _with_report_line(
    rows: DataFrame, labels: DataFrame, source: VertexId | None, result_text: Column
) -> DataFrame:
    source_label = (
        labels.filter(col("id") == lit(source)).agg(F.min("label")).first()[0]
    )
    line = format_string(
        COST_TEMPLATE,
        format_label(lit(source_label)),
        format_label(col("_label")),
        when(col("cost").isNull(), UNREACHABLE).otherwise(result_text),
    )
    label_lookup = labels.select("id", col("label").alias("_label"))
    return rows.join(label_lookup, "id", "left").select(
        *rows.columns, line.alias("line")
    )
