"""Point lookups of a few keys in a large table, without a full scan."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from graphtables.functions.scalars import any_of
from graphtables.plans.partitioning import Partitioning, get_task_rows
from graphtables.plans.scratch import ScratchSpace

# Limit on lookup keys collected to the driver. Each key reads about one Parquet page.
MAX_KEYS = 256
PAGE_ROWS = 1024

# Writing the partitioned copy costs several scans, so defer it until this many were avoidable.
SCANS_BEFORE_FILING = 3

# Approximate extra stages a lookup needs over a scan, and the largest table fraction it may read.
_EXTRA_STAGES, _SHARE = 8, 1 / 8

_BLOCK_COLUMN = "_block"


class RangePartitionedLookup:
    """A sorted copy of `rows`, range-partitioned by `keys`, for lookups on the first key.

    Each range is a partition directory, so a lookup prunes those that cannot contain its keys, and
    Parquet's page index skips pages within the rest. Additional `keys` let a hot key span ranges.
    `few` is the maximum number of keys for which a lookup beats a scan, or 0 for a small table.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        rows: DataFrame,
        keys: Sequence[str],
        row_count: int,
    ) -> None:
        self._scratch = scratch
        self._rows = rows
        self._keys = keys
        self._count = Partitioning(scratch.spark, row_count).count
        self._scans = 0
        self._path = None
        self._ranges = []
        rows_per_stage = (
            get_task_rows(scratch.spark) * scratch.spark.sparkContext.defaultParallelism
        )
        is_large = row_count > _EXTRA_STAGES * rows_per_stage
        self.few = min(MAX_KEYS, int(_SHARE * row_count / PAGE_ROWS)) if is_large else 0

    def read(self, wanted: DataFrame) -> DataFrame | None:
        """Return rows whose key is in the single-column `wanted`, or None if a scan is cheaper."""
        if not self.few:
            return None
        key_rows = wanted.dropna().limit(self.few + 1).collect()
        if len(key_rows) > self.few:
            return None
        if self._scans < SCANS_BEFORE_FILING:
            self._scans += 1
            return None
        if self._path is None:
            self._file()
        values = sorted({value for (value,) in key_rows})
        key = col(self._keys[0])
        blocks = [
            block
            for block, low, high in self._ranges
            if (index := bisect_left(values, low)) < len(values)
            and values[index] <= high
        ]
        # Spark pushes a longer IN list down to Parquet only as a min/max range.
        in_threshold = int(
            self._scratch.spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")
        )
        key_filter = any_of(
            key.isin(*batch) for batch in batched(values, max(in_threshold, 1))
        )
        return self._rows.filter(col(_BLOCK_COLUMN).isin(blocks) & key_filter).drop(
            _BLOCK_COLUMN
        )

    def release(self) -> None:
        """Delete the partitioned copy, if one was written."""
        self._scratch.discard(self._path)

    def _file(self) -> None:
        self._path, key = self._scratch.new_path(), self._keys[0]
        partitioned = self._rows.repartitionByRange(self._count, *self._keys)
        partitioned = partitioned.withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        ).sortWithinPartitions(_BLOCK_COLUMN, key)
        writer = partitioned.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.partitionBy(_BLOCK_COLUMN).parquet(self._path)
        self._rows = self._scratch.spark.read.schema(partitioned.schema).parquet(
            self._path
        )
        self._ranges = (
            self._rows.groupBy(_BLOCK_COLUMN)
            .agg(F.min(key), F.max(key))
            .dropna()
            .collect()
        )
