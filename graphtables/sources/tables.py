"""Schemas for the input tables and a reader that enforces them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from graphtables.graph import require_columns
from graphtables.sources.folders import require_path

_DUMP_LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "line": "string"}

SCHEMAS = {
    "articles": {"id": "string", "title": "string"},
    "links": {"src": "string", "dst": "string"},
    "article_lines": _DUMP_LINES_SCHEMA,
    "link_lines": _DUMP_LINES_SCHEMA,
    "link_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "op": "string",
        "src": "string",
        "dst": "string",
    },
    "valued_vertices": {"id": "bigint", "value": "int"},
    "weighted_edges": {"src": "bigint", "dst": "bigint", "weight": "int"},
    "vertex_labels": {"id": "bigint", "label": "string"},
    "landmarks": {"id": "bigint"},
    "path_stops": {"path_id": "bigint", "stop_no": "int", "vertex_id": "bigint"},
    "people": {"id": "string", "name": "string", "age": "int"},
    "relationships": {"src": "string", "dst": "string", "relationship": "string"},
    "part": {"p_partkey": "bigint"},
    "lineitem": {"l_orderkey": "bigint", "l_linenumber": "int", "l_partkey": "bigint"},
}

# Stored types that the Parquet reader converts losslessly to the expected type.
_COMPATIBLE_TYPES = {"bigint": {"int"}, "timestamp_ntz": {"timestamp"}}


def table_schema(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with exactly the columns in `SCHEMAS[name]`.

    Raises `ValueError` for a missing column or an incompatible type. Applying the schema without
    validation would silently fill a missing column with nulls.
    """
    path = f"{folder}/{name}.parquet"
    expected_types = SCHEMAS[name]
    require_path(spark, path)
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, list(expected_types), f"table {name}")
    actual_types = dict(raw_df.dtypes)
    for column, expected in expected_types.items():
        if actual_types[column] not in {expected, *_COMPATIBLE_TYPES.get(expected, ())}:
            raise ValueError(
                f"{name}.{column} must be {expected}, not {actual_types[column]}"
            )
    return spark.read.schema(table_schema(name)).parquet(path)


def fingerprint_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, str]:
    """Return a content fingerprint for each table, independent of row order and file layout."""
    fingerprints = {}
    for name in names:
        null_flags = [isnull(column) for column in SCHEMAS[name]]
        row_hash = xxhash64(*SCHEMAS[name], *null_flags).cast("decimal(38, 0)")
        row_count, hash_sum = (
            read_table(spark, folder, name).agg(count("*"), F.sum(row_hash)).first()
        )
        fingerprints[name] = f"{row_count} rows, hash sum {hash_sum}"
    return fingerprints
