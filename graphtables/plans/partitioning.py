"""Pin a table (partition, sort and cache it) so that repeated joins do not reshuffle it."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graphtables.plans.scratch import ScratchSpace

# One task processes this many rows in less time than an extra stage costs. Below this threshold,
# sources are not salted, converged state is not split off, and rows are not partitioned further.
TASK_ROWS_SETTING = "spark.graphtables.taskRows"
DEFAULT_TASK_ROWS = 100_000

_OVERPARTITION_FACTOR = 4

# Maximum planned number of rows per pinned partition.
PARTITION_ROWS = 4_000_000


def get_task_rows(spark: SparkSession) -> int:
    """Return the session's value of `TASK_ROWS_SETTING`."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Partitioning:
    """Partitioning strategy for a pinned table of `row_count` rows.

    Defaults to the session's shuffle partition count, so aggregation output joins the table with no
    extra shuffle. However, adaptive execution cannot coalesce or split pinned partitions. If they
    would be far too many or too large, `count` is derived from the row count instead, and the other
    side is repartitioned to match. A bucketed table supplies its bucket count as `count`.
    """

    def __init__(
        self, spark: SparkSession, row_count: int, count: int | None = None
    ) -> None:
        default_count = get_shuffle_partitions(spark)
        target_count = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(row_count / get_task_rows(spark)),
        )
        min_count = math.ceil(row_count / PARTITION_ROWS)
        self.count = count or max(
            min_count,
            (
                target_count
                if default_count > _OVERPARTITION_FACTOR * target_count
                else default_count
            ),
        )
        self._is_usual = self.count == default_count

    def pin(
        self, scratch: ScratchSpace, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Partition, sort and cache the table so that joins on `keys` do not shuffle or sort it."""
        partitioned = rows.repartition(self.count, *keys).sortWithinPartitions(*keys)
        return scratch.cache(partitioned)

    def align(self, other: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition `other` if needed so that a join on `keys` does not shuffle the pinned table."""
        return other if self._is_usual else other.repartition(self.count, *keys)
