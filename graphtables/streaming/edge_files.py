"""Streaming jobs that consume `line` rows from tab-separated edge files."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtables.graph import Graph
from graphtables.operators.degrees import in_degrees
from graphtables.operators.ranking import (
    MAX_ITER,
    RESET_PROB,
    validate_pagerank_params,
    pagerank,
    top_ranked,
)
from graphtables.operators.structure import get_endpoint_ids
from graphtables.sources.dumps import EDGE_FIELDS, get_malformed_lines, parse_lines
from graphtables.sources.snapshots import Snapshot
from graphtables.streaming.job import IncrementalTable, StreamJob


class EdgeFileJob(StreamJob):
    """Parses each batch into edges and routes lines without a tab to the `malformed` table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.malformed = IncrementalTable(self.store, "malformed_lines", "line string")

    def apply(self, batch: DataFrame, draft: Snapshot) -> None:
        self.malformed.add(draft, get_malformed_lines(batch))
        self.apply_edges(parse_lines(batch, EDGE_FIELDS, "drop"), draft)

    @abstractmethod
    def apply_edges(self, edges: DataFrame, draft: Snapshot) -> None:
        """Apply one batch of `src, dst` rows to its draft snapshot."""


class InDegreeStream(EdgeFileJob):
    """Maintains `id, in_degree` incrementally. Each batch writes only its count deltas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._degrees = IncrementalTable(
            self.store,
            "in_degrees",
            "id string, in_degree bigint",
            lambda df: df.groupBy("id").agg(F.sum("in_degree").alias("in_degree")),
        )

    def apply_edges(self, edges: DataFrame, draft: Snapshot) -> None:
        self._degrees.add(draft, in_degrees(edges))

    def result(self) -> DataFrame:
        return self._degrees.read()


class TopPageRankStream(EdgeFileJob):
    """Maintains `position, id, pagerank` for the top `k` of all edge endpoints seen so far.

    Ranks after a fixed number of iterations depend on their initial values, so each batch
    recomputes PageRank on the full graph. This makes the result independent of file batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 10,
        reset_prob: float = RESET_PROB,
        max_iter: int = MAX_ITER,
    ) -> None:
        super().__init__(spark, folder)
        validate_pagerank_params([reset_prob], [max_iter])
        self._k = k
        self._reset_prob = reset_prob
        self._max_iter = max_iter
        self.edges = IncrementalTable(self.store, "edges", "src string, dst string")
        self._leaders = IncrementalTable(
            self.store, "leaders", "position int, id string, pagerank double"
        )

    def apply_edges(self, edges: DataFrame, draft: Snapshot) -> None:
        self.edges.add(draft, edges)
        all_edges = self.edges.read(draft)
        ranks = pagerank(
            Graph(get_endpoint_ids(all_edges), all_edges),
            self._reset_prob,
            self._max_iter,
        )
        self._leaders.replace(draft, top_ranked(ranks, self._k))

    def result(self) -> DataFrame:
        return self._leaders.read()
