"""Data quality checks to run before analysing a graph. These accept uncleaned graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from graphtables.functions.scalars import total
from graphtables.graph import Graph
from graphtables.operators.degrees import in_degrees
from graphtables.operators.paths import is_valid_weight
from graphtables.operators.structure import get_endpoint_ids, flag_known_endpoints
from graphtables.plans.scratch import ScratchSpace
from graphtables.plans.skew import skew_join, union_all
from graphtables.session import overridden

_COUNT_COLUMNS = [
    *("vertex_rows", "null_ids", "surplus_ids", "isolated"),
    *(
        "edge_rows",
        "null_ends",
        "orphans",
        "self_loops",
        "surplus_edges",
        "bad_weights",
    ),
]


def integrity_report(graph: Graph, weight: str | None = None) -> DataFrame:
    """Return one row of data quality counts; an input row may contribute to several.

    Vertices: `vertex_rows`, `null_ids`, `surplus_ids` (duplicates of an id) and `isolated` ids.
    Edges: `edge_rows`, `null_ends`, and, among edges with non-null endpoints, `orphans`,
    `self_loops` and `surplus_edges` (duplicates of a pair). `bad_weights` is null unless `weight`
    names a column.
    """
    is_unknown = col("count") == 0
    with ScratchSpace(graph.spark) as scratch:
        defective_ids = scratch.store(
            _find_defective_ids(graph), unknown=count_if(is_unknown)
        )
        with overridden(
            graph.spark, _bloom_filter_settings(defective_ids.metrics["unknown"])
        ):
            orphan_count = scratch.result(
                _count_orphan_edges(
                    graph, defective_ids.rows.filter(is_unknown).select("id")
                )
            )
        vertex_defects = _count_vertex_defects(
            graph, scratch.keep(defective_ids).filter(~is_unknown)
        )
    partial_reports = union_all(
        [vertex_defects, _count_edge_defects(graph, weight), orphan_count]
    )
    return partial_reports.agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))


def find_missing_targets(graph: Graph) -> DataFrame:
    """Return `id, broken_links, referrers, first_referrer` per unknown id that vertices link to."""
    ids = graph.ids().distinct()
    broken_links = graph.edges.select("src", "dst").dropna()
    broken_links = skew_join(broken_links, ids.toDF("dst"), "dst", "left_anti")
    broken_links = skew_join(broken_links, ids.toDF("src"), "src", "left_semi")
    return (
        broken_links.groupBy("src", "dst")
        .count()
        .groupBy(col("dst").alias("id"))
        .agg(
            F.sum("count").alias("broken_links"),
            count("*").alias("referrers"),
            F.min("src").alias("first_referrer"),
        )
    )


def _count_rows_where(condition: Column, less: int = 0) -> Column:
    return total(when(condition, col("count") - less))


def _find_defective_ids(graph: Graph) -> DataFrame:
    """Return `id, count, linked` for ids that lack edges or do not have exactly one vertex row.

    `count` is 0 for an endpoint with no vertex row, and `linked` is null for an isolated vertex.
    """
    endpoint_ids = get_endpoint_ids(graph.edges).withColumn("linked", lit(True))
    id_counts = (
        graph.vertices.groupBy("id")
        .count()
        .join(endpoint_ids, "id", "full")
        .fillna(0, "count")
    )
    return id_counts.filter((col("count") != 1) | col("linked").isNull())


def _count_vertex_defects(graph: Graph, defective_ids: DataFrame) -> DataFrame:
    has_id = col("id").isNotNull()
    defect_counts = defective_ids.agg(
        _count_rows_where(~has_id).alias("null_ids"),
        _count_rows_where(has_id, less=1).alias("surplus_ids"),
        count_if(has_id & col("linked").isNull()).alias("isolated"),
    )
    return union_all(
        [graph.vertices.agg(count("*").alias("vertex_rows")), defect_counts]
    )


def _count_edge_defects(graph: Graph, weight: str | None) -> DataFrame:
    has_invalid_weight = ~is_valid_weight(weight) if weight else lit(False)
    pair_counts = graph.edges.groupBy("src", "dst").agg(
        count("*").alias("count"), count_if(has_invalid_weight).alias("unusable")
    )
    has_endpoints = col("src").isNotNull() & col("dst").isNotNull()
    return pair_counts.agg(
        total("count").alias("edge_rows"),
        _count_rows_where(~has_endpoints).alias("null_ends"),
        _count_rows_where(col("src") == col("dst")).alias("self_loops"),
        _count_rows_where(has_endpoints, less=1).alias("surplus_edges"),
        when(lit(weight is not None), total("unusable")).alias("bad_weights"),
    )


def _count_orphan_edges(graph: Graph, unknown_ids: DataFrame) -> DataFrame:
    """Count the edges with at least one endpoint in `unknown_ids`.

    Edges with an unknown `dst` are aggregated per target, so only those with an unknown `src` need
    a join on both endpoints.
    """
    edges = graph.edges.select("src", "dst").dropna()
    unknown_dst_counts = (
        in_degrees(edges)
        .join(unknown_ids, "id", "left_semi")
        .select("in_degree")
        .toDF("count")
    )
    unknown_src_edges = skew_join(edges, unknown_ids.toDF("src"), "src", "left_semi")
    # The lookup is against the unknown ids, so `dst_known` marks edges already counted above.
    src_only_count = (
        flag_known_endpoints(unknown_src_edges, unknown_ids)
        .filter(~col("dst_known"))
        .groupBy()
        .count()
    )
    return union_all([unknown_dst_counts, src_only_count]).agg(
        total("count").alias("orphans")
    )


def _bloom_filter_settings(keys: int) -> dict[str, str]:
    """Return Spark settings for a runtime Bloom filter sized for `keys` join keys.

    The filter drops unmatched rows before the join's shuffle. By default Spark applies it only to
    scans of at least 10 GB. Its size is capped at 8 MB regardless of the key count; a saturated
    filter passes more false positives to the join, whose result remains exact.
    """
    settings = {
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1g",
        "expectedNumItems": max(keys, 1),
        "numBits": 10 * max(keys, 1),
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{k}": str(v)
        for k, v in settings.items()
    }
