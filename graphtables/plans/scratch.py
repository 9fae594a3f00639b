"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Iterative algorithms truncate lineage by writing Parquet under `spark.checkpoint.dir`. These tables
survive executor loss. Unlike `DataFrame.checkpoint()`, they also support column pruning and give
the planner their actual size; a checkpoint inherits a size estimate that every join multiplies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphtables.session import overridden, get_checkpoint_dir
from graphtables.sources.folders import HadoopPath

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_temp_dir(spark: SparkSession) -> str:
    """Create a checkpoint subdirectory that is deleted no later than application exit."""
    temp_dir = f"{get_checkpoint_dir(spark)}/graphtables-{uuid4().hex}"
    hadoop_path = HadoopPath(spark, temp_dir)
    hadoop_path.create_temporary_folder()
    if cleanup := _cleanup_stack.get():
        cleanup.callback(hadoop_path.remove)
    return temp_dir


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete all tables that operators materialized in the block, including results.

    A long-running application should compute and write out each result in such a block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@dataclass(frozen=True)
class MaterializedTable:
    """A stored table's path, a DataFrame that reads it, its row count and observed metrics."""

    path: str
    rows: DataFrame
    count: int
    metrics: dict[str, Any]

    def derive(
        self, transform: Callable[[DataFrame], DataFrame], growth: int = 1
    ) -> MaterializedTable:
        """Lazily apply a cheap `transform` that produces `growth` rows per input row."""
        return replace(self, rows=transform(self.rows), count=self.count * growth)

    def plus(self, other: MaterializedTable) -> MaterializedTable:
        """Return the union with `other`, keeping this table's `path` and `metrics`."""
        return replace(
            self, rows=self.rows.unionByName(other.rows), count=self.count + other.count
        )


def write_table(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    **metrics: Column,
) -> MaterializedTable:
    """Write `rows` to a new Parquet directory and evaluate aggregate `metrics` in the same pass.

    The output is partitioned by the columns in `folders`, so each partition can be read separately.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_rows"), *metric_exprs)
    observed_df.write.parquet(path, partitionBy=list(folders) or None)
    metric_values = dict(observation.get)
    row_count = metric_values.pop("_rows")
    return MaterializedTable(
        path, spark.read.schema(rows.schema).parquet(path), row_count, metric_values
    )


class ScratchSpace:
    """Context manager that releases one operator call's temporary tables and caches on exit.

    Spark keeps shuffle files until their plan is garbage-collected. `drop_shuffles` deletes them
    as soon as a table is written, which matters when they are as large as the input.
    """

    def __init__(self, spark: SparkSession, drop_shuffles: bool = False) -> None:
        self.spark = spark
        self._settings = {_SHUFFLE_CLEANUP_SETTING: "true"} if drop_shuffles else {}
        self._folder = create_temp_dir(spark)
        self._disposable: set[str] = set()
        self._cached: dict[DataFrame, DataFrame] = {}
        self._held: set[RDD] = set()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Drop all caches and any tables not retained with `keep`. The instance stays reusable."""
        for cached_df in list(self._cached):
            self.uncache(cached_df)
        for rdd in list(self._held):
            self.let_go(rdd)
        for path in list(self._disposable):
            self.discard(path)

    def store(
        self,
        rows: DataFrame,
        replaces: MaterializedTable | None = None,
        **metrics: Column,
    ) -> MaterializedTable:
        """Materialize `rows`, then delete the `replaces` table unless retained with `keep`."""
        with overridden(self.spark, self._settings):
            table = write_table(self.spark, rows, self.new_path(), **metrics)
        if replaces is not None:
            self.discard(replaces.path)
        return table

    def keep(self, table: MaterializedTable) -> DataFrame:
        """Exclude `table` from this scratch space's cleanup and return its DataFrame."""
        self._disposable.discard(table.path)
        return table.rows

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize and retain `rows` so the result no longer depends on this scratch space."""
        return self.keep(self.store(rows))

    def read_all(self, tables: Sequence[MaterializedTable]) -> DataFrame:
        """Read materialized tables that share a schema in a single scan."""
        paths = [table.path for table in tables]
        return self.spark.read.schema(tables[-1].rows.schema).parquet(*paths)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist `rows` until the context exits, for sort-merge joins that don't reshuffle them.

        The cache is populated eagerly so that the planner knows its partitioning and ordering.
        """
        hinted_df = rows.hint("merge")
        self._cached[hinted_df] = rows.persist()
        rows.write.format("noop").mode("append").save()
        return hinted_df

    def uncache(self, cached_df: DataFrame) -> None:
        """Unpersist a DataFrame returned by `cache` before the context exits."""
        self._cached.pop(cached_df).unpersist()

    def hold(self, rdd: RDD) -> RDD:
        """Lazily persist `rdd` until the context exits."""
        self._held.add(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    def let_go(self, rdd: RDD) -> None:
        """Unpersist an RDD returned by `hold` before the context exits."""
        self._held.remove(rdd.unpersist())

    def new_path(self) -> str:
        """Return a new table path for the caller to write to, deleted when the context exits."""
        path = f"{self._folder}/{uuid4().hex}"
        self._disposable.add(path)
        return path

    def discard(self, path: str | None) -> None:
        """Delete a table now if this scratch space owns it and it was not retained with `keep`."""
        if path in self._disposable:
            self._disposable.remove(path)
            HadoopPath(self.spark, path).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to avoid recomputation in a plan that reads them several times."""
    with ScratchSpace(rows.sparkSession) as scratch:
        return scratch.result(rows)
