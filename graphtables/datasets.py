"""Readers for the link, valued and social graph datasets."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from graphtables.graph import Graph
from graphtables.operators.paths import drop_invalid_weight_edges
from graphtables.operators.structure import deduplicate_vertices
from graphtables.sources.tables import read_table

# Default value for vertices that appear only in the edge table.
DEFAULT_VALUE = 1


def read_raw_link_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read articles and their links without cleaning."""
    return Graph(
        read_table(spark, input_dir, "articles"), read_table(spark, input_dir, "links")
    )


def read_link_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read all links, and articles deduplicated by id using the minimum title."""
    return deduplicate_vertices(
        read_raw_link_graph(spark, input_dir), title=F.min("title")
    )


def read_raw_valued_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read valued vertices and weighted edges without cleaning."""
    return Graph(
        read_table(spark, input_dir, "valued_vertices"),
        read_table(spark, input_dir, "weighted_edges"),
    )


def read_valued_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read all edges regardless of weight, and vertices deduplicated by id using the max value."""
    return deduplicate_vertices(
        read_raw_valued_graph(spark, input_dir), value=F.max("value")
    )


def read_cost_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read the valued graph, dropping edges whose weight is not a valid path cost."""
    return drop_invalid_weight_edges(read_valued_graph(spark, input_dir))


def read_social_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read people and their relationships without cleaning. Person ids are already unique."""
    return Graph(
        read_table(spark, input_dir, "people"),
        read_table(spark, input_dir, "relationships"),
    )
