"""Helpers for building small graphs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphtables import Graph
from graphtables.sources.tables import SCHEMAS, table_schema

LINKS_SCHEMA = table_schema("links")

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from `rows` and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame without starting Python workers."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named input table to `folder` as Parquet and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, table_schema(name)), folder / f"{name}.parquet"
        )
    return str(folder)


def make_graph(
    spark: SparkSession, vertex_ids: Iterable[int], edges: Iterable[Sequence]
) -> Graph:
    """Build a graph with integer vertex ids from `(src, dst)` or `(src, dst, weight)` tuples."""
    weighted_edges = [(*edge, 1)[:3] for edge in edges]
    return Graph(
        table(spark, [(vertex,) for vertex in vertex_ids], "id bigint"),
        table(spark, weighted_edges, "src bigint, dst bigint, weight int"),
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "id") -> dict[Any, Any]:
    """Collect `df` into a dict mapping its unique `key` to a column value or tuple of values."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


@contextmanager
def running_ahead(
    request, spark: SparkSession, folder: str
) -> Iterator[dict[Callable, Future]]:
    """Run the `query` parameters of a module's selected tests concurrently and yield their futures.

    Query planning dominates on tiny tables, so running concurrently saves most of the runtime.
    Streaming queries use a separate single-threaded pool because PySpark cannot start its first
    two streams concurrently.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    queries = dict.fromkeys(
        t.callspec.params["query"] for t in tests if "query" in t.fixturenames
    )
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    pool_by_query = {
        query: stream_pool if "stream" in query.__name__ else batch_pool
        for query in queries
    }
    try:
        yield {
            query: pool.submit(query, spark, folder)
            for query, pool in pool_by_query.items()
        }
    finally:
        batch_pool.shutdown(cancel_futures=True)
        stream_pool.shutdown(cancel_futures=True)


def track_shuffle_rows(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Track shuffle rows written in a `with` block. Call the yielded function afterwards for the total."""
    return stage_totals(spark, "shuffleWriteRecords")


@contextmanager
def stage_totals(spark: SparkSession, usual: str) -> Iterator[Callable[..., int]]:
    """Yield a function that sums a metric (default: `usual`) over the `with` block's stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex

    def sum_metric(metric: str = usual) -> int:
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        ]
        attempts = map(jvm_sc.statusStore().lastStageAttempt, set(stages))
        return sum(getattr(attempt, metric)() for attempt in attempts)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield sum_metric
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def connect_duckdb(
    folder: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each of the `tables` in `folder`."""
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"{row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, sql: str, folder: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that `actual` has the same columns, types and rows as DuckDB's result for `sql`."""
    with connect_duckdb(folder, tables) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
