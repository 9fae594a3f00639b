"""Read and write bucketed Parquet tables, which can be joined without a shuffle.

Spark only reads bucketing metadata from its catalog, so each function temporarily registers the
directory as an external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from graphtables.session import overridden
from graphtables.sources.folders import HadoopPath

_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"


def write_bucketed_table(
    rows: DataFrame, path: str, keys: Sequence[str], count: int
) -> None:
    """Write `rows` to a new directory, bucketed and sorted by `keys`.

    Produces one file per bucket if the input partitioning matches the bucketing.
    """
    writer = rows.write.format("parquet").bucketBy(count, *keys).sortBy(*keys)
    with _temp_table_name(rows.sparkSession, count) as name:
        writer.option(
            "path", HadoopPath(rows.sparkSession, path).qualified()
        ).saveAsTable(name)


def read_bucketed_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], count: int
) -> DataFrame:
    """Read a table written by `write_bucketed_table` with the same `keys` and `count`."""
    bucket_cols = ", ".join(keys)
    with _temp_table_name(spark, count) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({bucket_cols})"
            f" SORTED BY ({bucket_cols}) INTO {count} BUCKETS LOCATION {{path}}",
            path=HadoopPath(spark, path).qualified(),
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession, buckets: int) -> Iterator[str]:
    name = f"graphtables_{uuid4().hex}"
    with overridden(
        spark,
        {_MAX_BUCKETS_KEY: str(max(buckets, int(spark.conf.get(_MAX_BUCKETS_KEY))))},
    ):
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
