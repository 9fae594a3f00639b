"""Salting that spreads the edges of high-degree vertices (hubs) across partitions."""

import math
from collections import defaultdict
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from graphtables.plans.partitioning import (
    Partitioning,
    get_shuffle_partitions,
    get_task_rows,
)
from graphtables.plans.scratch import MaterializedTable


@dataclass(frozen=True)
class Salting:
    """The `salt` column that assigns edges to shards, and hashed hub ids grouped by shard count."""

    salt: str = "dst"
    hubs: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        edges: MaterializedTable,
        vertex_col: str,
        salt_col: str,
        min_threshold: int | None = None,
    ) -> Self:
        """Detect hubs in the `vertex_col` endpoint of the edges.

        A hub has more edges than an average partition, so there are fewer hubs than partitions.
        Its degree must also exceed `min_threshold`, which defaults to `get_task_rows(spark)`.
        """
        spark = edges.rows.sparkSession
        hubs = defaultdict(list)
        num_partitions = max(
            Partitioning(spark, edges.count).count, get_shuffle_partitions(spark)
        )
        threshold = max(
            min_threshold or get_task_rows(spark), edges.count / num_partitions
        )
        if edges.count > threshold:
            degrees = edges.rows.groupBy(xxhash64(vertex_col)).count()
            for hub_hash, degree in degrees.filter(col("count") > threshold).collect():
                # Shards are hashed to partitions, so keep them well below a partition's size.
                hubs[4 * 2 ** math.ceil(math.log2(degree / threshold))].append(hub_hash)
        return cls(salt_col, dict(hubs))

    def shards(self, vertex_col: str) -> Column:
        """Return the number of shards for the vertex in `vertex_col`."""
        num_shards = lit(1)
        for count, hub_hashes in self.hubs.items():
            num_shards = when(xxhash64(vertex_col).isin(hub_hashes), count).otherwise(
                num_shards
            )
        return num_shards

    def shard(self, vertex_col: str) -> Column:
        """Return an edge's zero-based shard index for the vertex in `vertex_col`."""
        return pmod(xxhash64(self.salt), self.shards(vertex_col)).cast("int")
