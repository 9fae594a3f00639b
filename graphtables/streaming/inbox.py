"""Streaming file sources and helpers for replaying a stored table through them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from graphtables.plans.scratch import materialize
from graphtables.sources.dumps import restore_files
from graphtables.sources.folders import require_path
from graphtables.streaming.job import StreamJob

FILES_PER_BATCH = 1000
NUM_DELIVERIES = 3


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files recursively from `folder`, with one `line` per row."""
    require_path(spark, folder)
    reader = spark.readStream.schema("line string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(folder, recursiveFileLookup=True)


def stream_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from `folder`."""
    require_path(spark, folder)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_lines(
    lines: DataFrame, job_factory: Callable[[str], StreamJob], folder: str
) -> DataFrame:
    """Backfill a job by replaying a table with `file_name` and `line` columns as text files."""
    return _replay(
        lines,
        restore_files,
        partial(stream_lines, lines.sparkSession),
        job_factory,
        folder,
    )


def replay_rows(
    table: DataFrame, job_factory: Callable[[str], StreamJob], folder: str
) -> DataFrame:
    """Backfill a job by replaying a table as Parquet files."""
    open_stream = partial(stream_rows, table.sparkSession, schema=table.schema)
    return _replay(
        table, lambda df, path: df.write.parquet(path), open_stream, job_factory, folder
    )


def _replay(
    table: DataFrame,
    write_files: Callable[[DataFrame, str], None],
    open_stream: Callable[[str], DataFrame],
    job_factory: Callable[[str], StreamJob],
    folder: str,
) -> DataFrame:
    """Replay every row once across `NUM_DELIVERIES` deliveries and return the job's final result.

    To simulate scheduled runs, `job_factory` recreates the job on the same folder after each
    delivery, and the job processes the available input and stops. Duplicate rows are assigned to
    deliveries independently, so most duplicates arrive after a restart.
    """
    delivery_col = pmod(xxhash64(monotonically_increasing_id()), lit(NUM_DELIVERIES))
    assigned_df = materialize(table.withColumn("_delivery", delivery_col))
    for delivery_id in range(NUM_DELIVERIES):
        delivery_df = assigned_df.filter(col("_delivery") == delivery_id).drop(
            "_delivery"
        )
        write_files(delivery_df, f"{folder}/inbox/delivery-{delivery_id}")
        job = job_factory(f"{folder}/job")
        job.catch_up(open_stream(f"{folder}/inbox"))
    return job.result()
