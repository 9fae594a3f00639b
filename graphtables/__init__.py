"""Graph analytics on Spark, where a graph is a vertex DataFrame and an edge DataFrame."""

from graphtables.graph import Graph

__all__ = ["Graph"]
