"""Reading and validating the stored corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from graphtables.graph import require_columns

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "lang"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; raise `ValueError` if it lacks any `REQUIRED_COLUMNS`."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    require_columns(df, REQUIRED_COLUMNS[name], f"table {name}")
    return df
